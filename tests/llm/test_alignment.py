"""Tokenizer alignment, compared with a plain walk over the bytes of each text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from airshed.llm.alignment import align_tokenizers

FIRST, SECOND = (f"{os.environ['TOKENIZER_DIR']}/{x}" for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def texts() -> list[str | None]:
    draw = random.Random(2)
    words = "the theorem's dual-use naïve  größe\n 北京 12345 x=1; <|endoftext|> ﬁn \t\t 　 🙂 ▁ \x1c supercalifragilistic".split(" ")
    rows = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    return [*rows, None, "", " ", "\n", "a" * 900, "北" * 400, " ".join(["word"] * 300), *rows[:5]]


def byte_of(character: str) -> int:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return ord(character) if ord(character) in plain else [x for x in range(256) if x not in plain][ord(character) - 256]


def expected() -> dict[int, tuple]:
    one, two = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    one.encode_special_tokens = True
    piece = lambda i: bytes([int(two.id_to_piece(i)[1:-1], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
    out, links = {}, {}
    for row, text in enumerate(texts()):
        a, b = one.encode(f" {text or ''}", add_special_tokens=False).ids, two.encode(text or "")
        spelt = [bytes(map(byte_of, one.id_to_token(x))) for x in a], [piece(x) for x in b]
        if not text or any(b"".join(x) != f" {text}".encode() for x in spelt):
            out[row] = (0, 0, 0, 0, "")
            continue
        owner = [[i for i, x in enumerate(side) for _ in x] for side in spelt]
        links[row] = [(a[i], b[j]) for i, j in sorted(set(zip(*owner)))]
        groups, used = [], [0, 0]
        for i, j, k, l in zip(*owner, owner[0][1:] + [-1], owner[1][1:] + [-1]):
            if i != k and j != l:
                groups.append(",".join(map(str, a[used[0] : i + 1])) + "|" + ",".join(map(str, b[used[1] : j + 1])))
                used = [i + 1, j + 1]
        out[row] = (len(a), len(b), len(groups), len(links[row]), ";".join(groups))
    count = Counter(pair for x in links.values() for pair in set(x))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    totals = {row: (sum(count[x] == best[x[0]] for x in links.get(row, [])), sum(count[x] for x in links.get(row, []))) for row in out}
    return {row: (*x[:4], *totals[row], hashlib.sha256(x[4].encode()).hexdigest() if x[4] else "", x[4]) for row, x in out.items()}


@pytest.mark.parametrize("stretch", [1 << 20, 12])
def test_alignment_of_whole_and_cut_texts(spark, stretch):
    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts())], "doc_id long, text string, n_a int").repartition(3)
    found = align_tokenizers(documents, FIRST, SECOND, stretch=stretch, with_groups=True).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected()
    assert len(found) == len(texts())


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND).count() == 0
