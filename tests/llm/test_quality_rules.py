"""Quality counts against a plain version, and the classifier on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from airshed.llm import quality_rules as quality


def texts() -> list[str | None]:
    draw = random.Random(1)
    pieces = "a b the größe 北京 #* <b> x| $5 & | \n \n \n \t \r \x1c a,b".split(" ")
    rows = [" ".join(draw.choices(pieces, k=draw.randint(1, 80))) for _ in range(80)]
    return [None, "", "\n\n", "a\n", "a\na", *rows, "a b c a b c", "x " * 5000, "é" * 9000, "line\nline\r\nline\n" * 3]


def plain_counts(text: str | None) -> dict[str, int]:
    text, lines = text or "", Counter()
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines[line] += 1
    triples = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return dict(zip(quality.MEASURES, (len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated))))


def test_counts():
    found = quality.measures(pa.array(texts()))
    for i, text in enumerate(texts()):
        assert {name: int(x[i]) for name, x in found.items()} == plain_counts(text), repr(text)


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented prose; made-up insults mark the toxic rows and symbols the poor ones."""
    draw, rows = random.Random(5), []
    known = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    for i in range(900):
        words, good, toxic = draw.choices(known, k=draw.randint(60, 200)), draw.random() < 0.7, draw.random() < 0.3
        if not good:
            words = [f"{x}###" for x in words]
        for at in range(0, len(words), 20) if toxic else ():
            words[at] = draw.choice(["Blorgface,", "snarkwit"])
        rows.append((i, " ".join(words), int(good), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, n_words string").repartition(3)


def test_held_out_accuracy(corpus):
    model = quality.learn(corpus.where("doc_id % 3 > 0").select("doc_id", "text"), corpus.select("doc_id", "quality", "toxic"))
    found = quality.judge(corpus.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.p_quality >= 0.5) == (r.quality == 1) for r in found) >= 0.97 * len(found)
    assert sum((r.p_toxic >= 0.5) == (r.toxic == 1) for r in found) >= 0.95 * len(found)
    assert abs(sum(r.p_toxic for r in found) - sum(r.toxic for r in found)) < 0.05 * len(found)


def test_labels_that_teach_nothing(spark, corpus):
    documents = corpus.select("doc_id", "text").limit(50)
    labels = spark.createDataFrame([(i, 1, None) for i in range(50)] + [(None, 0, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.learn(documents, labels) == {}
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "a b " * 60), (2, " ".join(map(str, range(60))))], "doc_id long, text string")
    assert sorted(r.base_failed for r in quality.judge(odd, {}).collect()) == [False, True, True, True]
    assert quality.learn(documents.limit(0), labels.limit(0)) == {}
    assert quality.judge(odd.limit(0), {}).count() == 0
