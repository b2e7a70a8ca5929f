"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a sample of its
words.  A text is cut greedily into the longest phrases that the automaton
knows; a language that resembles the text needs few.  The estimate of the cross
entropy per letter is phrases x log2(sample letters) / letters, which makes
samples of different sizes comparable, and the smallest one wins (ties: the
first name).  The score is the margin to the runner-up, from 0 (no evidence) to
1.

Phrases end at word ends, so each distinct word is parsed once per task and a
text costs one look-up a word.  Only letters count, in lower case.  Null texts
and texts without a letter are ``und`` with score 0, and so is everything when no
labelled text was given.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.blocks import with_fields

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
SAMPLE_TEXTS, SAMPLE_LETTERS = 60, 80_000
"""Bounds of the sample that a language is learnt from."""
KNOWN_WORDS = 400_000
"""Parsed words that a task remembers before it starts anew."""


class SuffixAutomaton:
    """All substrings of a text, as transitions from state 0."""

    def __init__(self, text: str):
        self.next, link, length, last = [{}], [-1], [0], 0
        for letter in text:
            state, at = len(self.next), last
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and letter not in self.next[at]:
                self.next[at][letter] = state
                at = link[at]
            if at >= 0:
                target = self.next[at][letter]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = len(self.next)
                    self.next.append(self.next[target].copy())
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.next[at].get(letter) == target:
                        self.next[at][letter] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            last = state

    def phrases(self, text: str) -> int:
        """Number of longest known phrases that ``text`` falls into; an unknown letter is one of its own."""
        count, state, follow = 0, 0, self.next
        for letter in text:
            onward = follow[state].get(letter)
            if onward is None:
                count += 1
                onward = follow[0].get(letter, 0) if state else 0
            state = onward
        return count + (state > 0)


class WordCosts(dict):
    """Word to row number; ``costs`` has the bits of each language and the letters of a word in that row."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.parsers = [(SuffixAutomaton(samples[x]), math.log2(len(samples[x]) + 1)) for x in self.languages]
        self.costs = np.zeros((1024, len(samples) + 1))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        if letters := "".join(filter(str.isalpha, word)):
            self.costs[row] = [*(parser.phrases(f" {letters} ") * bits for parser, bits in self.parsers), len(letters)]
        return row

    def best(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall(text.lower()) if text else []
        if len(self) > KNOWN_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        *bits, letters = self.costs[rows].sum(axis=0).tolist()
        if not letters or not bits:
            return UNKNOWN, 0.0
        first, second = min(bits), sorted(bits)[1] if len(bits) > 1 else math.inf
        return self.languages[bits.index(first)], 1 - first / second


_learnt: dict[int, WordCosts] = {}


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, str]:
    """A sample of distinct words for each language, from labelled rows chosen by a hash of their key.

    At most SAMPLE_TEXTS texts and SAMPLE_LETTERS letters a language reach the
    driver's memory at once; rows without a label or a text teach nothing.
    """
    rows = labelled.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and id is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS)
    texts = rows.join(F.broadcast(chosen), ["id", "lang"]).where(F.length("text") <= SAMPLE_LETTERS).orderBy("lang", "place")
    words: dict[str, dict[str, None]] = {}
    letters: dict[str, int] = {}
    for row in texts.select("lang", "text").toLocalIterator():
        known = words.setdefault(row.lang, {})
        for word in LETTERS.findall(row.text.lower()):
            if word not in known and letters.get(row.lang, 0) < SAMPLE_LETTERS:
                known[word] = None
                letters[row.lang] = letters.get(row.lang, 0) + len(word) + 1
    return {name: f" {' '.join(known)} " for name, known in words.items() if known}


def identify(documents: DataFrame, samples: dict[str, str], text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with the predicted language and its score in two more columns, ``names``."""
    model = documents.sparkSession.sparkContext.broadcast(samples)
    at = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = _learnt.get(model_id := hash(tuple(sorted(model.value.items()))))
        if costs is None:
            _learnt.clear()
            costs = _learnt[model_id] = WordCosts(model.value)
        for batch in batches:
            found = [costs.best(x.as_py()) for x in batch.column(at)]
            best, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())], [*batch.schema.names, *names])

    plain = documents.toDF(*(f"c{i}" for i in range(len(documents.columns))))
    return plain.mapInArrow(run, with_fields(plain, **dict(zip(names, ("string", "double"))))).toDF(*documents.columns, *names)


def fold(key: str = "doc_id") -> Column:
    """One of four folds that a row falls into by its key; fold 2 is held out of learning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of learning, its language as read from the text alone, and the margin."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    samples = learn(documents.where(fold() != 2))
    found = identify(documents.select("doc_id", "text"), samples)
    return found.select("doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
