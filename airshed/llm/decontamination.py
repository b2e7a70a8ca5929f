"""Detection of benchmark items, copied or paraphrased, in a training corpus.

1. Words of the benchmark are weighted by how few corpus documents hold them.
2. A randomised singular value decomposition of the benchmark's TF-IDF passages,
   with half as many dimensions as passages up to RANK, gives a space in which
   passages with the same meaning-bearing words lie close.
3. Every document is cut into overlapping passages; those whose cosine to a
   benchmark passage reaches ``cosine`` are candidates.  So are those that hold
   RUN words of an item in a row: common words weigh little, and a copy of an item
   made of them would be lost beside rarer words.
4. A candidate counts if the longest common subsequence of words covers
   ``coverage`` of the item, and ``answer_share`` of its answer: the words after
   which a reader knows the solution, by default the item's last five.

Words are runs of letters and digits in lower case.  Null and empty documents
match nothing.  Items with fewer than ``MIN_WORDS`` words must be there in full, and
those with fewer than RUN cannot be told from chance and match nothing; repeated
items are reported under each of their ids.  The benchmark is taken in groups of about
GROUP_LETTERS letters, each with a pass over the corpus, and the space has RANK
dimensions at most, so what is broadcast stays small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from airshed.llm.blocks import with_fields
from airshed.llm.hashing import slices

WORD = re.compile(r"\w+")
STRIDE, PASSAGE = 16, 32
MIN_WORDS, ITEM_WORDS, GROUP_LETTERS = 8, 2_000, 1_000_000
RANK = 128
"""Most dimensions of the latent space."""
LEAST_WEIGHT = 0.4
"""A passage whose benchmark words weigh less than this share of the lightest benchmark passage cannot hold one."""
RUN, RUN_BITS = 5, 20
"""Words in a row that make a candidate, and the size of the table that rules out most others."""
SPARE, ROUNDS = 16, 3
"""Extra dimensions and repetitions of the randomised decomposition."""


class CommonSubsequence:
    """Length of the longest common subsequence with a fixed list of words, one big-integer step a word."""

    def __init__(self, words: list[str]):
        self.size, self.places, self.times = len(words), {}, Counter(words)
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def at_most(self, words: set[str]) -> int:
        """Bound of the length for any order of ``words``."""
        return sum(self.times[x] for x in self.times.keys() & words)

    def length(self, words: list[str]) -> int:
        full = (1 << self.size) - 1
        rest = full
        for word in words:
            if hit := rest & self.places.get(word, 0):
                rest = ((rest + hit) | (rest - hit)) & full
        return self.size - rest.bit_count()


def _runs(numbers: np.ndarray) -> np.ndarray:
    """A hash of the RUN words that begin at each place but the last few."""
    values, count = numbers.astype(np.uint64) + np.uint64(1), max(0, len(numbers) - RUN + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(RUN):
        out = (out + values[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _words(text: str | None) -> list[str]:
    return WORD.findall(text.lower().replace("_", " ")) if text else []


def _parts(words: list[str]) -> list[list[str]]:
    """A long item in parts of ITEM_WORDS words, the last of which takes a short rest too."""
    heads = range(0, max(1, len(words) - MIN_WORDS + 1), ITEM_WORDS)
    return [words[a : b or None] for a, b in zip(heads, [*heads[1:], 0])]


def _passages(words: list[str]) -> list[list[str]]:
    return [words[i : i + PASSAGE] for i in range(0, max(1, len(words) - STRIDE), STRIDE)]


def document_frequency(documents: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """In how many rows of ``documents`` (one text column) each word occurs."""
    place = documents.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                count.update(place.value.keys() & set(_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array([place.value[x] for x in count], pa.int32()), "n": pa.array(count.values(), pa.int64())})

    out = np.zeros(len(vocabulary))
    for row in documents.mapInArrow(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.word] = row.n
    return out


def latent_basis(passages: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of unit TF-IDF rows (a column of word-number lists), as words x rank.

    Randomised subspace iteration: each task multiplies its rows' part of A'A
    with the current sketch, and the products are summed by range of words.
    """
    sketch = np.random.default_rng(1).normal(size=(len(weights), rank + SPARE))
    ranges = np.array_split(np.arange(len(weights)), 16)
    for _ in range(ROUNDS + 1):
        current = passages.sparkSession.sparkContext.broadcast(np.linalg.qr(sketch)[0])

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(current.value)
            for batch in batches:
                for words in batch.column(0):
                    words = np.array(words.as_py(), dtype=np.int64)
                    row = weights[words] / np.sqrt(weights[words] @ weights[words])
                    np.add.at(total, words, row[:, None] * (row @ current.value[words]))
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(16), pa.int32()), "sums": [total[x].tobytes() for x in ranges]})

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_buffer()) for x in table.column("sums"))
            return pa.table({"part": table.column("part")[:1], "sums": [total.tobytes()]})

        sums = passages.mapInArrow(multiply, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary")
        found = {row.part: np.frombuffer(row.sums) for row in sums.collect()}
        sketch = np.concatenate([found[i] for i in range(16)]).reshape(sketch.shape)
    vectors, values, _ = np.linalg.svd(sketch, full_matrices=False)
    return vectors[:, : min(rank, int((values > 1e-9 * values[0]).sum()))]


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    answer: str | None = None,
    cosine: float = 0.6,
    coverage: float = 0.7,
    answer_share: float = 0.5,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``key``, ``item``, covered share and first word of the match's region."""
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
    items = items.where(F.length("text") > 0)
    groups = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_LETTERS + 1
    kinds = T.StructType([*with_fields(rows.select("id")).fields, *with_fields(items.select("item"), covered="double", first_word="long").fields])
    found = []
    for group in range(groups):
        # A long item is taken by its parts, so that an item's words are bounded too.
        known = []
        for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).toLocalIterator():
            for part in _parts(_words(row.text)):
                if len(part) >= RUN:
                    known.append((row.item, part, _words(row.answer) or part[-5:]))
        if known:
            found.append(_search(spark, rows, known, kinds, cosine, coverage, answer_share))
    result = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], kinds)
    best = result.groupBy("id", "item").agg(F.max_by(F.struct("covered", "first_word"), "covered").alias("best"))
    return best.select(F.col("id").alias(key), F.col("item").alias(item), "best.*")


def _search(spark: SparkSession, rows: DataFrame, known: list, kinds: T.StructType, cosine: float, coverage: float, answer_share: float) -> DataFrame:
    vocabulary = sorted({word for _, words, _ in known for word in words})
    number = {word: i for i, word in enumerate(vocabulary)}
    frequency = document_frequency(rows.select("text"), vocabulary)
    weights = np.log((frequency.max() + 2) / (frequency + 1))
    passages = [(i, [number[x] for x in part]) for i, (_, words, _) in enumerate(known) for part in _passages(words)]
    basis = latent_basis(spark.createDataFrame([(x,) for _, x in passages], "words array<int>"), weights, min(RANK, len(passages) // 2 + 1))
    space = (basis * weights[:, None]).astype(np.float32)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    wanted = unit(np.stack([space[x].sum(axis=0) for _, x in passages])).T
    owner = np.array([i for i, _ in passages])
    lightest = LEAST_WEIGHT * min(weights[x].sum() for _, x in passages)
    # Words outside the benchmark have number -1: no weight, and no place in the space.
    weights, space = np.append(weights, 0.0), np.append(space, np.zeros_like(space[:1]), axis=0)
    item_type = to_arrow_type(kinds["item"].dataType)
    runs = [_runs(np.array([number[x] for x in words])) for _, words, _ in known]
    run_hash, run_owner = np.unique(np.stack([np.concatenate(runs), np.repeat(np.arange(len(runs)), [len(x) for x in runs]).astype(np.uint64)]), axis=1)
    shared = spark.sparkContext.broadcast((number, weights, space, wanted, owner, known, run_hash, run_owner.astype(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, weights, space, wanted, owner, known, run_hash, run_owner = shared.value
        listed = np.zeros(1 << RUN_BITS, dtype=bool)
        listed[run_hash >> np.uint64(64 - RUN_BITS)] = True
        checks = [(CommonSubsequence(words), CommonSubsequence(answer)) for _, words, answer in known]
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                texts = [_words(x.as_py()) for x in part.column(1)]
                numbers = np.fromiter(map(number.get, chain.from_iterable(texts), repeat(-1)), np.int64, sum(map(len, texts)))
                begin = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
                heads = np.concatenate([np.arange(a, b, STRIDE) for a, b in zip(begin[:-1], begin[1:])])
                if not len(heads):
                    continue
                row = np.searchsorted(begin, heads, "right") - 1
                goes_on = np.append(row[1:] == row[:-1], False)
                weight = np.add.reduceat(weights[numbers], heads)
                weight[:-1] += weight[1:] * goes_on[:-1]
                hashes = _runs(numbers)
                begins = np.flatnonzero(listed[hashes >> np.uint64(64 - RUN_BITS)])
                low, high = (np.searchsorted(run_hash, hashes[begins], side) for side in ("left", "right"))
                times = high - low
                holds = np.repeat(np.searchsorted(heads, begins, "right") - 1, times)
                held = run_owner[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
                candidates = set(zip(holds.tolist(), held.tolist()))
                full = weight >= lightest
                if full.any():
                    used = full | np.append(False, (full & goes_on)[:-1])
                    start, length = heads[used], np.diff(np.append(heads, len(numbers)))[used]
                    halves = np.zeros((len(start), space.shape[1]), dtype=np.float32)
                    for i in range(STRIDE):
                        halves += space[np.where(i < length, numbers[np.minimum(start + i, len(numbers) - 1)], -1)]
                    at = np.cumsum(used) - 1
                    both = halves[at[full]]
                    both[goes_on[full]] += halves[at[full & goes_on] + 1]
                    place, passage = np.nonzero(unit(both) @ wanted >= cosine)
                    place = np.flatnonzero(full)[place]
                    candidates.update(zip(place.tolist(), owner[passage].tolist()))
                out: dict[tuple[int, int], tuple[float, int]] = {}
                for at, i in sorted(candidates):
                    (whole, solution), doc = checks[i], int(row[at])
                    first = max(0, int(heads[at] - begin[doc]) - whole.size)
                    region = texts[doc][first : int(heads[at] - begin[doc]) + PASSAGE + whole.size]
                    needed = coverage if whole.size >= MIN_WORDS else 1
                    if whole.at_most(set(region)) < needed * whole.size:
                        continue
                    share = whole.length(region) / whole.size
                    if share >= needed and solution.length(region) >= answer_share * solution.size and share > out.get((doc, i), (0,))[0]:
                        out[doc, i] = (share, first)
                source = part.column(0).take(pa.array([doc for doc, _ in out], pa.int64()))
                names = pa.array([known[i][0] for _, i in out], item_type)
                yield pa.RecordBatch.from_arrays([source, names, pa.array([x for x, _ in out.values()], pa.float64()), pa.array([x for _, x in out.values()], pa.int64())], ["id", "item", "covered", "first_word"])

    return rows.mapInArrow(run, kinds)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with how much of it."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
