"""Repeated words and bytes, compared with a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from airshed.llm.byte_repeats import remove_repeated_bytes, shared_windows
from airshed.llm.word_repeats import remove_repeated_words


def texts() -> list[str | None]:
    """Invented texts with shared passages, copies, one long text and odd rows."""
    draw = random.Random(5)
    words = lambda n: " ".join(draw.choice("abcdefgh") * draw.randint(1, 4) + draw.choice("äxyz") for _ in range(n))
    passage, copy = words(60), words(90)
    rows = [words(draw.randint(1, 120)) for _ in range(20)]
    rows += [f"{words(5)} {passage}\n{words(7)}", f"{words(9)}  {passage}", passage, copy, copy, copy[:-3] + "!", f"{words(40)} {copy} {words(3)} {copy}"]
    return [*rows, None, "", "  \t", "a " * 3000, "é" * 700]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i % 30, text, 1) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed int").repartition(3)


def covered(symbols, window: int, count: Counter) -> list[bool]:
    gone = [False] * len(symbols)
    for i in range(len(symbols) - window + 1):
        if count[tuple(symbols[i : i + window])] > 1:
            gone[i : i + window] = [True] * window
    return gone


def expected(split, window: int) -> Counter:
    parts = [split(text or "") for text in texts()]
    count = Counter(tuple(x[i : i + window]) for x in parts for i in range(len(x) - window + 1))
    return Counter((len(x), tuple(y for y, gone in zip(x, covered(x, window, count)) if not gone)) for x in parts)


def test_repeated_words(documents):
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    found = remove_repeated_words(documents.drop("n_removed"), window=35).collect()
    assert Counter((r.n_words, tuple(split(r.kept_text))) for r in found) == expected(split, 35)


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_bytes(documents, crowd):
    found = remove_repeated_bytes(documents.drop("n_removed"), window=100, crowd=crowd).collect()
    assert Counter((r.n_bytes, tuple(r.kept)) for r in found) == expected(lambda text: tuple(text.encode()), 100)


def test_whole_characters_stay_valid(documents):
    for row in remove_repeated_bytes(documents.drop("n_removed"), window=101, whole_characters=True).collect():
        row.kept.decode("utf-8")


def test_spans_of_few_words_stay(spark):
    draw = random.Random(8)
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    short, long = words(20), words(40)
    rows = [(f"{words(9)} {x} {words(9)}",) for x in (short, short, long, long)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "text string"), window=100, least_words=35).collect()
    assert sorted(r.n_spans for r in found) == [0, 0, 1, 1]
    assert all((r.n_removed >= len(long)) == (long in r.text) for r in found)


def test_default_window_on_stored_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    count = Counter(text[i : i + 400] for _, text in texts for i in range(len(text) - 399))
    rest = {}
    for key, text in texts:
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - 399):
            if count[text[i : i + 400]] > 1:
                gone[i] += 1
                gone[i + 400 if i + 400 < len(text) else len(text)] -= 1
        rest[key] = bytes(x for x, depth in zip(text, np.cumsum(gone)) if not depth)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(documents).collect()} == rest


def test_no_rows(documents):
    assert remove_repeated_words(documents.drop("n_removed").limit(0)).count() == 0
    assert remove_repeated_bytes(documents.drop("n_removed").limit(0)).count() == 0


def test_shared_windows_of_aligned_rows():
    draw = np.random.default_rng(3)
    columns, group = draw.integers(0, 2, (40, 12)), np.repeat([0, 1, 2], [1, 14, 25])
    present = np.arange(12) >= draw.integers(0, 4, 40)[:, None]
    found = shared_windows(group, columns, present, 5)
    for i in range(40):
        for at in range(8):
            same = lambda j: j != i and group[i] == group[j] and present[[i, j], at : at + 5].all() and (columns[i, at : at + 5] == columns[j, at : at + 5]).all()
            assert found[i, at] == any(map(same, range(40)))
