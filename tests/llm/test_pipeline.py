"""The stages of the corpus pipeline on invented documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm.language import fold

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def invented(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = invented(random.Random(8), 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


def test_one_copy_of_repeated_rows_stays(spark, benchmark):
    folder, item = benchmark
    draw = random.Random(7)
    twice, unnamed, mixed, alone, shared = (invented(draw, 150) for _ in range(5))
    leaks = [f"{invented(draw, 60)} {item} {invented(draw, 60)}" for _ in range(2)]
    texts = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (None, mixed), (5, mixed), (3, alone), (3, shared), (None, leaks[0]), (3, leaks[1])]
    docs = spark.createDataFrame([(i, text, "xx", len(text)) for i, text in texts], SCHEMA).repartition(3)
    for name, stage in corpus_pipeline.STAGES:
        if name != "packing":
            docs = corpus_pipeline.checkpoint(stage(spark, docs, folder))
    found = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert found == sorted([(1, twice), (0, unnamed), (5, mixed), (3, alone), (3, shared)])
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == 5


def test_documents_stay_without_labels_to_learn_from(spark):
    draw = random.Random(9)
    texts = [*(invented(draw, 20) for _ in range(20)), "12 !", "", None]
    docs = spark.createDataFrame([(i, text, None, 0) for i, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(i, None) for i in range(20)}
    held_out = docs.withColumn("lang", F.when(fold() == 2, "xx"))
    kept = corpus_pipeline.keep_known_languages(spark, held_out, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(i, "xx") for i in range(20)}


def test_short_words_of_a_shared_passage_and_columns_of_any_name(spark, benchmark):
    folder, _ = benchmark
    draw = random.Random(12)
    passage = " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 3))) for _ in range(51))
    own = [(invented(draw, 80), invented(draw, 80)) for _ in range(6)]
    texts = [f"{a} {passage if i < 2 else ''} {b}" for i, (a, b) in enumerate(own)]
    extra = "row long, kept string, n_removed int, found_language string, c1 int, order int, text_ int"
    docs = spark.createDataFrame([(i, text, None, len(text), 10 + i, "k", 3, "f", 4, 5, 6) for i, text in enumerate(texts)], f"{SCHEMA}, {extra}")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.checkpoint(stage(spark, docs, folder))
        assert docs.columns == before, name
    found = docs.orderBy("doc_id").collect()
    assert [tuple(r)[4:] for r in found] == [(10 + i, "k", 3, "f", 4, 5, 6) for i in range(6)]
    assert [(r.text.split(), r.n_chars) for r in found] == [([*a.split(), *b.split()], len(r.text)) for (a, b), r in zip(own, found)]
    assert corpus_pipeline.pack_sequences(spark, docs, folder).where("piece = 0").count() == 6
