"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted level by level, from single words to ``longest`` words:

1. The phrases found frequent so far go out as double-array tries: the child of
   state s by word c is state base[s] + c if check there names s.
2. In every task all text positions move through the trie at once, one word a
   step.  A position is a candidate for the next level if it is accepted and the
   phrase that begins one word later is frequent too, as no phrase is more frequent
   than its parts.
3. Each shard of text counts the accepted states by their next word, and the sums
   over all shards decide which phrases stay.

A trie holds at most TRIE_PHRASES phrases, by their first word; more take further
passes over the text, so what is broadcast has a fixed bound.  The phrases that
begin one word later are looked up in a bitmap of fixed size, which may let a rare one
through but loses none.

Languages are counted apart.  A null language is ``und``; null and empty texts
have no words; a repeated row counts each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.hashing import BYTE_VALUES, PrefixHash, mix, slices, text_bytes
from airshed.session import checkpoint

TRIE_PHRASES = 1 << 20
SLOT_BITS, PAGE_BITS = 24, 16
SLICE_BYTES = 2 << 20
DIGIT_BITS = 11
DIGITS = 1 << DIGIT_BITS
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
"""Bytes that no phrase reaches across."""
GAPS = ENDS | np.isin(np.arange(256), list(b" \t"))


class Words:
    """Words of a batch (lang, text): where they stand, a hash of language and word, and the number of their piece of text."""

    def __init__(self, batch: pa.RecordBatch):
        raw, offsets = text_bytes(batch.column("text"))
        self.bytes = LOWER[raw]
        solid = ~GAPS[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[offsets] = True
        before, after = np.append(False, solid), np.append(solid, False)
        self.start, self.end = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.piece = np.cumsum(ENDS[raw])[self.start] + self.row
        names, ends = text_bytes(batch.column("lang"))
        language = PrefixHash(BYTE_VALUES[names]).stretches(ends[:-1], ends[1:])
        self.hash = mix(PrefixHash(BYTE_VALUES[self.bytes]).stretches(self.start, self.end) ^ mix(language)[self.row])


class DoubleArray:
    """A trie of phrases of one length, given as rows of word hashes.

    A word is two steps of DIGIT_BITS bits of its number, so that the children of a
    state lie close together and states pack tightly.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases)
        symbols = np.searchsorted(self.words, phrases) + 1
        self.base, self.check = np.zeros(1 << 16, dtype=np.int32), np.full(1 << 16, -1, dtype=np.int32)
        self.check[0], self.top, state = 0, 1, np.zeros(len(phrases), dtype=np.int64)
        for word in symbols.T:
            for digit in (word >> DIGIT_BITS & DIGITS - 1, word & DIGITS - 1):
                edges, place = np.unique(state * DIGITS + digit, return_inverse=True)
                state = self._place(edges // DIGITS, edges % DIGITS)[place]
        self._grow(0)

    def _grow(self, states: int) -> None:
        """Make room for ``states`` behind those in use, and for a step out of any of them."""
        if (more := self.top + states + 2 * DIGITS - len(self.base)) > 0:
            more = max(more, len(self.base))
            self.base, self.check = np.append(self.base, np.zeros(more, np.int32)), np.append(self.check, np.full(more, -1, np.int32))

    def _place(self, parent: np.ndarray, child: np.ndarray) -> np.ndarray:
        """Give sorted edges their states: large families first, then single children into the gaps between them."""
        begin = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        count = np.diff(np.append(begin, len(parent)))
        out, low = np.empty(len(parent), dtype=np.int64), 1
        for i in np.argsort(-count, kind="stable")[: int((count > 1).sum())].tolist():
            family = child[begin[i] : begin[i] + count[i]]
            self._grow(DIGITS)
            free = low + np.flatnonzero(self.check[low : low + 512] < 0)[:64]
            bases = free[free > family[0]] - family[0]
            fits = np.flatnonzero((self.check[bases[:, None] + family] < 0).all(axis=1))
            if not len(fits):
                low = min(self.top, low + 512)
            base = bases[fits[0]] if len(fits) else self.top
            out[begin[i] : begin[i] + count[i]] = states = base + family
            self.base[parent[begin[i]]], self.check[states] = base, parent[begin[i]]
            self.top = max(self.top, int(states[-1]) + 1)
        single = begin[count == 1]
        self._grow(len(single) + DIGITS)
        states = DIGITS + np.flatnonzero(self.check[DIGITS : self.top + len(single) + DIGITS] < 0)[: len(single)]
        out[single] = states
        self.base[parent[single]], self.check[states] = states - child[single], parent[single]
        self.top = max(self.top, int(states.max(initial=0)) + 1)
        return out

    def accepted(self, hashes: np.ndarray, piece: np.ndarray, length: int) -> np.ndarray:
        """The state that the ``length`` words from each position lead to, 0 for none; all positions step together."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        symbols = np.where(self.words[place] == hashes, place + 1, 0)
        at = np.flatnonzero(symbols)
        state = np.zeros(len(at), dtype=np.int64)
        for step in range(length):
            at, state = at[inside := at + step < len(hashes)], state[inside]
            goes = (symbols[at + step] > 0) & (piece[at + step] == piece[at])
            at, state = at[goes], state[goes]
            for shift in (DIGIT_BITS, 0):
                onward = self.base[state] + (symbols[at + step] >> shift & DIGITS - 1)
                goes = self.check[onward] == state
                at, state = at[goes], onward[goes]
        out = np.zeros(len(hashes), dtype=np.int64)
        out[at] = state
        return out


def _slots(columns: list[np.ndarray]) -> np.ndarray:
    """Place of a phrase in the bitmap, the same as ``_slot`` gives."""
    mixed = reduce(np.bitwise_xor, [x >> np.uint64(9 * i) for i, x in enumerate(columns)])
    return (mixed & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _slot(phrase, length: int):
    mixed = reduce(lambda a, b: a.bitwiseXOR(b), [F.shiftrightunsigned(phrase[i], 9 * i) for i in range(length)])
    return mixed.bitwiseAND(F.lit((1 << SLOT_BITS) - 1))


def _bitmap(frequent: DataFrame, length: int) -> np.ndarray:
    """Which slots hold a frequent phrase, a bit each; made in pages by the tasks."""

    def page(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PAGE_BITS, dtype=bool)
        bits[table.column("slot").to_numpy() & ((1 << PAGE_BITS) - 1)] = True
        return pa.table({"page": table.column("page")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    slots = frequent.select(_slot(F.col("phrase"), length).alias("slot")).distinct().withColumn("page", F.shiftright("slot", PAGE_BITS).cast("int"))
    out = np.zeros((1 << SLOT_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), dtype=np.uint8)
    for row in slots.groupBy("page").applyInArrow(page, "page int, bits binary").collect():
        out[row.page] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _word_counts(texts: DataFrame) -> DataFrame:
    """Every word of every language: lang, word, hash and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = Words(part)
                hashes, first, count = np.unique(words.hash, return_index=True, return_counts=True)
                data = words.bytes.tobytes()
                found = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(words.row[first])), pa.array(found, pa.binary()).cast(pa.string()), pa.array(hashes.view(np.int64)), pa.array(count)],
                    ["lang", "word", "hash", "count"],
                )

    found = texts.mapInArrow(run, "lang string, word string, hash long, count long")
    return found.groupBy("lang", "word", "hash").agg(F.sum("count").alias("count"))


def _longer(texts: DataFrame, frequent: DataFrame, length: int, least: int, trie_phrases: int) -> DataFrame:
    """Frequent phrases of ``length`` words, from those with one word less: phrase (word hashes) and count."""
    context = texts.sparkSession.sparkContext
    listed, columns = context.broadcast(_bitmap(frequent, length - 1)), [f"w{i}" for i in range(length)]

    def pass_over(trie) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    words = Words(part)
                    state = trie.value.accepted(words.hash, words.piece, length - 1)[: max(0, len(words.hash) - length + 1)]
                    at = np.flatnonzero(state)
                    at = at[words.piece[at + length - 1] == words.piece[at]]
                    slots = _slots([words.hash[at + i] for i in range(1, length)])
                    at = at[(listed.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)]
                    last = words.hash[at + length - 1]
                    _, first, place = np.unique(mix(state[at].astype(np.uint64)) ^ last, return_index=True, return_inverse=True)
                    count = np.bincount(place, minlength=len(first))
                    spelt = [pa.array(words.hash[at[first] + i].view(np.int64)) for i in range(length)]
                    yield pa.RecordBatch.from_arrays([*spelt, pa.array(count, pa.int64())], [*columns, "count"])

        return texts.mapInArrow(run, ", ".join(f"{x} long" for x in [*columns, "count"]))

    passes = frequent.count() // trie_phrases + 1
    found = []
    for i in range(passes):
        known = frequent.where(F.pmod(F.col("phrase")[0], F.lit(passes)) == i).select("phrase").toArrow().column(0).combine_chunks()
        if len(known):
            trie = DoubleArray(pc.list_flatten(known).to_numpy().view(np.uint64).reshape(-1, length - 1))
            found.append(pass_over(context.broadcast(trie)))
    if not found:
        return frequent.limit(0)
    counted = reduce(DataFrame.unionAll, found).groupBy(*columns).agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return counted.select(F.array(*columns).alias("phrase"), "count")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, absorbed: int = 80, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times: lang, phrase, a, l, r, n and score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut,
    ``n`` all words of the language; score is 2,000,000 a / (l + r), rounded down.
    A phrase goes if a longer one that holds it has ``absorbed`` percent of its
    occurrences.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = checkpoint(_word_counts(texts))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    names = words.where(F.col("count") >= least)
    levels = [names.select(F.array("hash").alias("phrase"), "count")]
    for length in range(2, longest + 1):
        levels.append(checkpoint(_longer(texts, levels[-1], length, least, trie_phrases)))
    known = reduce(DataFrame.unionByName, levels)
    found = reduce(DataFrame.unionByName, levels[1:]).withColumnRenamed("count", "a")
    size = F.size("phrase")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("head", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("tail", F.slice("phrase", F.col("k") + 1, size - F.col("k")))
    part = lambda name, count: known.select(F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("head", "l"), "head").join(part("tail", "r"), "tail")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").cast("long")
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))")
    within = found.where(size > 2).select("a", F.explode(inner).alias("phrase")).groupBy("phrase").agg(F.max("a").alias("outer"))
    kept = scored.join(within, "phrase", "left").where(F.col("outer").isNull() | (F.col("outer") * 100 < F.col("a") * absorbed))

    spelt = kept.select("phrase", "a", "cut", F.posexplode("phrase").alias("at", "hash")).join(names.select("hash", "lang", "word"), "hash")
    spelt = spelt.groupBy("phrase", "a", "cut").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    return spelt.join(totals, "lang").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    found = collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where("rank <= 2000")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
