"""Phrases, compared with a plain count of all of them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from airshed.llm.phrases import collocations


def rows() -> list[tuple]:
    draw = random.Random(3)
    common = "a b c d e The the été x-1".split()
    texts = [" ".join(draw.choices(common, weights=range(9, 0, -1), k=draw.randint(1, 60))) for _ in range(150)]
    texts = [text.replace(" e ", draw.choice([", ", "\t e ", "\n", " e. "])) + " in  New York City." * (i % 3) for i, text in enumerate(texts)]
    odd = [None, "", " \t ", "...", "a" * 30_000, "b c d " * 2_000]
    return [(text, draw.choice(["one", "two", None, "und"]), i) for i, text in enumerate(texts + odd + texts[:20])]


def expected(least: int, longest: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang, _ in rows():
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(x for phrase, x in f.items() if len(phrase) == 1)
        candidates = [x for x in f if len(x) > 1 and f[x] >= least]
        inside = lambda x, y: len(x) < len(y) and any(y[i : i + len(x)] == x for i in range(len(y)))
        for x in candidates:
            if not any(inside(x, y) and 100 * f[y] >= 80 * f[x] for y in candidates):
                score, k = min((2_000_000 * f[x] // (f[x[:k]] + f[x[k:]]), k) for k in range(1, len(x)))
                out.add((lang, " ".join(x), f[x], f[x[:k]], f[x[k:]], n, score))
    return out


@pytest.mark.parametrize("trie_phrases", [1 << 20, 40])
def test_phrases_of_all_lengths(spark, trie_phrases):
    documents = spark.createDataFrame(rows(), "text string, lang string, count int").repartition(3)
    found = [tuple(r) for r in collocations(documents, least=12, trie_phrases=trie_phrases).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(12, 4)
    assert any(x[1] == "in new york city" for x in found)


def test_no_texts(spark):
    documents = spark.createDataFrame([(None, None), ("rare words", "one")], "text string, lang string")
    assert collocations(documents).count() == 0
    assert collocations(documents.limit(0)).count() == 0
