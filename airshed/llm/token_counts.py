"""Token counts of texts under a unigram vocabulary.

A word's segmentation is the one with the largest sum of piece scores.  Distinct
words are taken in sorted order, which walks their trie depth first: the best
scores of all prefixes that a word shares with the one before it are already on
the path and are not computed again.  The count at the end of each word is kept,
and a text costs one look-up a word.

Words are separated by white space and begin with the vocabulary's space mark.
A character that no piece covers counts as its UTF-8 bytes.  Among equal scores
the segmentation with the longest last piece wins.  Null and empty texts have no
tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from airshed.llm.blocks import with_fields
from airshed.llm.hashing import slices

SPACE = "▁"
BYTE_SCORE = -30.0
KNOWN_WORDS = 1_000_000
"""Counted words that a task remembers before it starts anew."""


def ranked_scores(path: str) -> dict[str, float]:
    """Log-probabilities of a sentencepiece vocabulary in order of rank, by Zipf's law: p falls as 1 / rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(pieces)}


def count_pieces(words: list[str], scores: dict[str, float]) -> Iterator[int]:
    """Number of pieces of each of the sorted ``words``."""
    longest = max(map(len, scores), default=1)
    best, count, before = [0.0], [0], ""
    for word in words:
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, pieces = best[end - 1] + size * BYTE_SCORE, count[end - 1] + size
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score >= top:
                    top, pieces = best[start] + score, count[start] + 1
            best.append(top)
            count.append(pieces)
        before = word
        yield count[-1]


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``documents`` with two more columns, n_words and n_tokens; ``vocabulary`` is the path of a sentencepiece model."""
    scores = documents.sparkSession.sparkContext.broadcast(ranked_scores(vocabulary))
    plain = documents.toDF(*(f"c{i}" for i in range(len(documents.columns))))
    at = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, f"c{at}", 4 << 20):
                texts = [(x.as_py() or "").split() for x in part.column(at)]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = sorted({word for words in texts for word in words} - known.keys())
                known.update(zip(new, count_pieces([SPACE + x for x in new], scores.value)))
                totals = pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(map(len, texts), pa.int64()), totals], [*part.schema.names, "n_words", "n_tokens"])

    return plain.mapInArrow(run, with_fields(plain, n_words="long", n_tokens="long")).toDF(*documents.columns, "n_words", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, by the vocabulary in TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(documents.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_words", "n_tokens")
