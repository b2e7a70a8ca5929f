"""Operators on single documents and on pairs of them, compared with plain versions on invented rows."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import decontamination, fixity, html_text, language, neighbours, packing, simhash, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n ", "a", "!!! ...", "x" * 20_000]


def test_covering_masks_lose_no_pair():
    masks = simhash.covering_masks(2)
    for places in itertools.combinations(range(64), 2):
        assert any(int(mask) & sum(1 << p for p in places) == 0 for mask in masks)


def test_near_duplicates(spark):
    draw = random.Random(1)
    base = [draw.choice("abcdefghij") * draw.randint(1, 9) for _ in range(800)]
    rows = [" ".join(base[:i] + ["new"] + base[i:]) for i in (10, 300, 700)] + [" ".join(draw.sample(base, 300)) for _ in range(5)] + ODD + ODD
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if (found[i][0] ^ found[j][0]).bit_count() <= 4:
                root[i] = root[j] = min(root[i], root[j])
    assert [found[i][1] for i in range(len(rows))] == root
    assert found[8][0] == 0
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_neighbours_are_exact_with_full_reach(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 8)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:140] = vectors[99]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, reach=1.0).orderBy("query_id", "rank").collect()
    expected = []
    for i in range(0, 1500, 20):
        scores = [(-round(float(vectors[i] @ x), 9), j) for j, x in enumerate(vectors) if j != i]
        expected += [(i, rank + 1, j) for rank, (_, j) in enumerate(sorted(scores)[:5])]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected


def test_neighbours_are_exact_by_default_with_uneven_lengths(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(4000, 16)) + 3 * draw.normal(size=(40, 16))[np.arange(4000) % 40]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 4
    vectors[2000:] *= draw.lognormal(sigma=0.5, size=(2000, 1)).clip(max=4)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 40 = 0"), k=10).collect()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    assert {(r.query_id, r.vec_id) for r in found} == {(40 * i, j) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :10].tolist()) for j in row}


def test_equal_scores_rank_by_id(spark):
    vectors = np.random.default_rng(4).integers(-2, 3, (3000, 6)).astype(float)
    vectors[:, 0] += vectors.any(axis=1) == 0
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert [r.vec_id for r in found] == best.ravel().tolist()


def test_token_counts_match_every_segmentation():
    scores = {"▁a": -2.0, "▁": -3.0, "a": -2.5, "b": -2.5, "ab": -3.0, "▁aba": -6.0, "ba": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        ends = [(scores[word[i:]] + best(word[:i])[0], 1 + best(word[:i])[1]) for i in range(len(word)) if word[i:] in scores]
        return max(ends, default=(-99.0, 0), key=lambda x: x[0])

    words = sorted("▁" + "".join(x) for n in range(1, 6) for x in itertools.product("ab", repeat=n))
    assert list(token_counts.count_pieces(words, scores)) == [best(x)[1] for x in words]


def test_token_counts_of_odd_texts(spark):
    documents = spark.createDataFrame([(x, 1) for x in ODD], "text string, n int")
    found = token_counts.count_tokens(documents, f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    assert [r.n_words for r in found] == [0, 0, 0, 1, 2, 1]


def test_packing_keeps_every_token(spark):
    texts = [*ODD, "one two  three\n", "<|endoftext|> end"] + ["some words to pack " * n for n in range(1, 60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(documents, f"{TOKENIZERS}/byte_bpe_50k.json", size=64, with_ids=True).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == i]
        assert [x for r in mine for x in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in mine[1:])
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.1 * sum(filled.values()) / 64 + 1


def test_language_of_held_out_texts(spark):
    draw = random.Random(4)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=4)) for _ in range(40))
    labelled = spark.createDataFrame([(i, text("abcde" if i % 2 else "defgh"), "one" if i % 2 else "two") for i in range(40)], "doc_id long, text string, lang string")
    samples = language.learn(labelled)
    found = language.identify(spark.createDataFrame([(text("abcde"),), (text("defgh"),), *((x,) for x in ODD[:3]), ("12 !",)], "text string"), samples).collect()
    assert [r.lang_pred for r in found] == ["one", "two", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_phrases_are_the_longest_known():
    parser = language.SuffixAutomaton("banana band")
    assert [parser.phrases(x) for x in ("banana", "nanab", "xan", "", "bandana")] == [1, 2, 2, 0, 2]


def test_contaminated_documents(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(3000)]
    items = [draw.sample(words, n) for n in (12, 30, 70)]
    changed = [x if i % 6 else "other" for i, x in enumerate(items[1])]
    texts = [draw.sample(words, 100) + x + draw.sample(words, 50) for x in (items[0], items[2], changed, [])]
    documents = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(texts)), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark).collect()} == {(0, 0), (1, 2), (2, 1)}
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


def test_reworded_copies_are_found_in_the_latent_space(spark):
    draw = random.Random(13)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(2000)]
    items = [draw.sample(words, 30) for _ in range(20)] + [["six", "words", "in", "this", "short", "one"]]
    reworded = [[x if i % 5 < 4 else "other" for i, x in enumerate(item)] for item in items[:20]]
    texts = [draw.sample(words, 60) + x + draw.sample(words, 60) for x in [*reworded, items[20], items[20][:5]]]
    documents = spark.createDataFrame([(i, "_".join(x).upper()) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark).collect()}
    assert found == {(i, i) for i in range(21)}
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark, cosine=2).collect()}
    assert found == {(20, 20)}


def test_copies_of_an_item_made_of_common_words(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(600)]
    common, rare = words[:15], words[15:]
    items = [common, *(rare[i : i + 30] for i in range(0, 300, 30))]
    texts = [draw.sample(rare[:300], 40) + (common if i % 3 == 0 else []) + draw.sample(rare[:300], 40) for i in range(300)]
    documents = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(documents, benchmark).where("item_id = 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(0, 300, 3))


def test_damage_is_located(spark):
    pages = spark.range(600).select((F.col("id") / 200).cast("int").alias("volume"), F.col("id").alias("key"), fixity.response_record(F.lit("u"), F.repeat(F.lit("x"), 900)).alias("record"))
    index = fixity.index_records(pages)
    replica = index.where("key != 7").withColumn("digest", F.when(F.col("key") == 450, "0").otherwise(F.col("digest")))
    assert {(r.key, r.status) for r in fixity.damaged_records(index, replica).collect()} == {(7, "missing"), (450, "changed")}
    unnamed = lambda rows: rows.withColumn("volume", F.when(F.col("volume") != 2, F.col("volume")))
    found = fixity.damaged_records(unnamed(index), unnamed(replica)).collect()
    assert {(r.volume, r.key, r.status) for r in found} == {(0, 7, "missing"), (None, 450, "changed")}


def test_a_lost_record_is_one_finding(spark):
    pages = spark.range(600).select((F.col("id") / 300).cast("int").alias("volume"), F.col("id").alias("key"), F.encode(F.repeat(F.md5(F.col("id").cast("string")), 30), "UTF-8").alias("record"))
    rewritten = fixity.index_records(pages.where("key != 40"))
    found = fixity.damaged_records(fixity.index_records(pages), rewritten).collect()
    assert [(r.volume, r.key, r.status) for r in found] == [(0, 40, "missing")]
    found = fixity.damaged_records(rewritten, fixity.index_records(pages)).collect()
    assert [(r.volume, r.key, r.status) for r in found] == [(0, 40, "extra")]
    assert fixity.damaged_records(rewritten.limit(0), rewritten.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<!", "<a '", '<a "x', "<p><b <", "</"])
def test_broken_markup_takes_linear_time(part):
    begin = time.process_time()
    html_text.visible_text(part * (1_000_000 // len(part)))
    html_text.visible_text(part * 200_000 + '">')
    assert time.process_time() - begin < 5


def test_pages_with_a_column_of_the_new_name(spark, scratch):
    pages = spark.createDataFrame([("<p>one", "old", 1), (None, "old", 2), ("", None, 3)], "html string, visible_text string, page_id int")
    html_text.extract_text(pages).write.parquet(f"{scratch}/texts")
    assert {(r.page_id, r.visible_text) for r in spark.read.parquet(f"{scratch}/texts").collect()} == {(1, "one"), (2, None), (3, "")}
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>One <b>two</b><p>three<br>four", "One two\n\nthree\nfour"),
        ("<ul><li>a<li>b<ol><li>x</ol></ul>", "- a\n- b\n  1. x"),
        ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name       N\nlong name  1"),
        ("<script>var t='</p>'</script>a<span hidden>b</span><i style='display: none'>c</i> &amp; d<!-- e -->", "a & d"),
        ("</p></div>x<", "x<"),
        ("a < 5 <b title='never closed>bold</b> <i>end", "a < 5 bold end"),
        ("<b>" * 5000 + "deep", "deep"),
        ("", ""),
        ("<html><head><meta charset=utf-8><title>t</title>\n<style>p {}</style><h1>One</h1><p>two", "One\n\ntwo"),
        ("<head><title>t</title> bare text <p>more", "bare text\n\nmore"),
        ("<head><noscript><img src=x> none</noscript><title>t</title></head><body>seen", "seen"),
        ("""<p title="the hidden valley">a<p alt='display: none'>b<p aria-hidden="true">c<p data-hidden=1 style="--display: none; display:block">d""", "a\n\nb\n\nc\n\nd"),
        ("""a<b HIDDEN="">1</b><b id=x hidden>2</b><b style=display:none>3</b><b style="color: red; Visibility : hidden !important">4</b><b title="x"hidden>5</b>""", "a"),
    ],
)
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text
