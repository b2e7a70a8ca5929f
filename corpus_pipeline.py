"""Preparation of a text corpus for training, from documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.  Every row is judged by itself, also
where ids are null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.byte_repeats import remove_repeated_bytes
from airshed.llm.decontamination import contaminated
from airshed.llm.language import UNKNOWN, fold, identify, learn
from airshed.llm.packing import pack_documents
from airshed.llm.simhash import near_duplicates
from airshed.session import checkpoint, release_all_but, staged

PASSAGE_BYTES, PASSAGE_WORDS = 100, 35
"""What a repeated passage has at least."""


def place(docs: DataFrame, name: str) -> str:
    """The name of a column within ``plain(docs)``."""
    return f"c{docs.columns.index(name)}"


def plain(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named by position, so that no further column clashes with the stages' own."""
    return docs.toDF(*(place(docs, x) for x in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; name the language where the label is missing.

    Where no document has a label to learn from, missing labels stay null.
    """
    samples = learn(docs.where(fold() != 2)) or learn(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, lang = identify(plain(docs), samples, text=place(docs, "text")), place(docs, "lang")
    named = found.where(F.col("lang_pred") != UNKNOWN).withColumn(lang, F.coalesce(lang, "lang_pred"))
    return named.drop("lang_pred", "score").toDF(*docs.columns)


def number_rows(docs: DataFrame) -> DataFrame:
    """``plain(docs)`` with a number of each row's own in column row; stored, so that every reader sees the same numbers."""
    return checkpoint(plain(docs).withColumn("row", F.monotonically_increasing_id()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, null ids last."""
    rows, key = number_rows(docs), place(docs, "doc_id")
    order = F.struct(F.col(key).isNull().alias("unnamed"), key, "row")
    copies = near_duplicates(rows.withColumn("order", order), key="order", text=place(docs, "text")).where(F.col("order") != F.col("component_id"))
    return rows.join(copies.select("order.row"), "row", "left_anti").drop("row").toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_WORDS or more that stand in several places; drop documents of which nothing is left."""
    text, size = place(docs, "text"), place(docs, "n_chars")
    cut = remove_repeated_bytes(plain(docs), text=text, window=PASSAGE_BYTES, whole_characters=True, least_words=PASSAGE_WORDS)
    rest = cut.where("n_removed = 0 or length(trim(cast(kept as string))) > 0")
    changed = lambda new, old: F.when(F.col("n_removed") > 0, new).otherwise(F.col(old))
    rest = rest.withColumn(text, changed(F.col("kept").cast("string"), text))
    rest = rest.withColumn(size, changed(F.length(text), size).cast(docs.schema["n_chars"].dataType))
    return rest.drop("kept", "n_bytes", "n_removed", "n_spans").toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows, benchmark = number_rows(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = contaminated(rows.select("row", F.col(place(docs, "text")).alias("text")), benchmark, key="row")
    return rows.join(leaks.select("row"), "row", "left_anti").drop("row").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    others = staged()
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
        release_all_but(others, docs)
    return docs
