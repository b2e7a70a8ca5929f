"""Removal of long word sequences that occur more than once in a corpus.

A *window* is ``window`` consecutive words of one document.  Every word in a
window whose word sequence also starts anywhere else goes, whichever document
holds the other copy.

Anchors stand at difference-cover positions: with the cover D modulo v, any two
places i and j have a shift d < v that brings both i + d and j + d onto D.  So
of two equal windows, at least one shorter stretch of ``window - v + 1`` words
is hashed at the same place in both, though only |D| of v positions are hashed
at all.  Anchors that occur once settle most of the text; around the others,
matches are extended to whole windows, which are compared by their own hashes.

Words are runs of characters other than space and tab to carriage return, and
compare exactly.  Null and empty texts have no words; a document shorter than a
window keeps all of them; rows with null or repeated ids are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import blocks as B
from airshed.llm.hashing import BYTE_VALUES, PrefixHash, text_bytes

COVER, PERIOD = (0, 1, 4, 14, 16), 21
"""A perfect difference set: every difference modulo 21 occurs among its members."""


class Words:
    """The words of a batch of texts: places, hashes, and the first word of each row."""

    def __init__(self, column: pa.Array):
        self.bytes, offsets = text_bytes(column)
        solid = ~((self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13)))
        edge = np.zeros(len(solid) + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate([[False], solid])
        after = np.concatenate([solid, [False]])
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        self.row = np.searchsorted(self.start, offsets)
        self.hash = PrefixHash(BYTE_VALUES[self.bytes]).stretches(self.start, self.end)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words by first word, and which of them lie in one row."""
        hashes = PrefixHash(self.hash).windows(length)
        last = np.repeat(self.row[1:], np.diff(self.row))[: len(hashes)]
        return hashes, np.arange(len(hashes)) + length <= last


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, whole = words.windows(window - PERIOD + 1)
    places = np.flatnonzero(whole & np.isin(np.arange(len(hashes)) % PERIOD, COVER))
    return places, hashes[places]


def _candidates(words: Words, window: int, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that hold an anchor which occurs elsewhere."""
    places, hashes = _anchors(words, window)
    repeated = _repeated(hashes, answers)
    hashes, whole = words.windows(window)
    near = np.zeros(len(words.hash) + 1, dtype=np.int64)
    near[places[repeated] + 1] = 1
    near = np.cumsum(near)
    first = np.flatnonzero(whole)
    first = first[near[first + PERIOD] > near[first]]
    return first, hashes[first]


def _repeated(hashes: np.ndarray, answers: dict[int, bytes]) -> np.ndarray:
    """Of each hash, whether it occurs twice in this block or in another one too."""
    _, inverse, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return ((count > 1) | (B.joined(answers) > 0))[inverse] if len(hashes) else np.zeros(0, dtype=bool)


def remove_repeated_words(documents: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """``documents`` with three more columns: kept_text, n_words and n_removed.

    kept_text joins the remaining words by single spaces.  ``window`` is at
    least 25 words, so that anchors have five words or more.
    """
    if window < PERIOD + 4:
        raise ValueError(f"window must be at least {PERIOD + 4} words")
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    column = names.index(text)
    stored = B.pack(plain, f"c{column}")
    parts = B.part_count(stored)
    question = "part int, block long, keys binary"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, _ in B.each_block(batches):
            yield B.deal(block, np.unique(_anchors(Words(rows.column(column)), window)[1]), parts)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, answers in B.each_block(batches):
            _, hashes = _candidates(Words(rows.column(column)), window, answers["anchors"])
            yield B.deal(block, np.unique(hashes), parts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, answers in B.each_block(batches):
            words = Words(rows.column(column))
            first, hashes = _candidates(words, window, answers["anchors"])
            gone = B.covered(first[_repeated(hashes, answers["windows"])], window, len(words.hash))
            data, kept = words.bytes.tobytes(), []
            for a, b in zip(words.row[:-1], words.row[1:]):
                keep = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([data[s:e] for s, e in zip(words.start[keep].tolist(), words.end[keep].tolist())]))
            total = np.concatenate([[0], np.cumsum(gone)])[words.row]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(words.row), pa.int64()), pa.array(np.diff(total), pa.int64())],
                [*rows.schema.names, "kept_text", "n_words", "n_removed"],
            )

    known = stored.join(B.ask(stored.mapInArrow(anchors, question), B.held_elsewhere).withColumnRenamed("answers", "anchors"), "block", "left")
    both = known.join(B.ask(known.mapInArrow(windows, question), B.held_elsewhere).withColumnRenamed("answers", "windows"), "block", "left")
    return both.mapInArrow(remove, B.with_fields(plain, kept_text="string", n_words="long", n_removed="long")).toDF(*names, "kept_text", "n_words", "n_removed")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in repeated 35-word windows, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
