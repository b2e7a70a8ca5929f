"""Alignment of two tokenizers' tokens, text by text and over a whole corpus.

Tokens of the same text are grouped between the byte offsets at which both
tokenizers end a token.  A stretch of a text gives a *fragment*: tokens before the
first such offset (open prefix), closed groups, and tokens after the last one (open
suffix).  Fragments of neighbouring stretches join by closing what lies between
them, and joining is associative: a long text is cut into stretches that tasks
tokenise apart, and their fragments are joined in a tree.

Stretches begin where a tokenizer starts anew in any case, which is for each of the two
before a space that follows something else.  They need not begin at the same place
for both.

Two tokens are linked if they share bytes.  A link counts as many documents as hold
its pair of token ids; the counts of all pairs are joined back to blocks of texts,
each of which asks for a pair once.

Null and empty texts have no tokens, nor do texts that a tokenizer alters.  Rows
with null or repeated ids are separate documents.  Further columns are left out.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.blocks import unpack, with_fields
from airshed.llm.hashing import slices
from airshed.llm.packing import encoder
from airshed.session import checkpoint

ID_BITS = 17
MOST_IDS = 1 << ID_BITS
"""Size of the largest vocabulary."""
BRANCHES = 16
BLOCK_BYTES = 4 << 20
FIRST_CUT = re.compile(r"(?<=\S)(?= \S)")
SECOND_CUT = re.compile(r"(?<=[^ ▁])(?= +[^ ])")
COUNTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long"}


@dataclass
class Tokens:
    """Ids and end offsets of the tokens of both tokenizers in one stretch."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and not after ``high``."""
        (i, j), (k, l) = (np.searchsorted(x, (low, high), "right") for x in (self.a_end, self.b_end))
        return Tokens(self.a[i:j], self.a_end[i:j], self.b[k:l], self.b_end[k:l])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(x) for x in zip(self.parts(), other.parts())))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_end, self.b, self.b_end


@dataclass
class Groups:
    """Closed groups: how many, their text, and the linked pairs of ids with their times."""

    size: int
    text: str
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        if not self.size or not other.size:
            return self if self.size else other
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(place, weights=np.concatenate([self.times, other.times])).astype(np.int64)
        return Groups(self.size + other.size, self.text + other.text, pairs, times)


NOTHING = Groups(0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Fragment:
    """A stretch of text; without a common offset in it, ``closed`` is None and all tokens are in ``prefix``."""

    prefix: Tokens
    closed: Groups | None
    suffix: Tokens
    sound: bool = True
    n_a: int = 0
    n_b: int = 0

    def __add__(self, other: Fragment) -> Fragment:
        middle = fragment((self.suffix if self.closed else self.prefix) + other.prefix, 0 if self.closed else None)
        closed = [x.closed for x in (self, middle, other) if x.closed]
        return Fragment(
            self.prefix if self.closed else middle.prefix,
            reduce(Groups.__add__, closed) if closed else None,
            other.suffix if other.closed else middle.suffix,
            self.sound and other.sound,
            self.n_a + other.n_a,
            self.n_b + other.n_b,
        )


@lru_cache
def _spelling() -> list[str]:
    """Each id as text with what follows it: at twice the id within a side of a group, one further at its end."""
    return [x for side in "|;" for i in range(MOST_IDS) for x in (f"{i},", f"{i}{side}")]


def _close(tokens: Tokens, ends: np.ndarray) -> Groups:
    """Groups between common offsets, the last of which ends the tokens."""
    a_start, b_start = np.append(-1, tokens.a_end[:-1]), np.append(-1, tokens.b_end[:-1])
    low, high = np.searchsorted(tokens.b_end, a_start, "right"), np.searchsorted(tokens.b_end, tokens.a_end, "left") + 1
    times = high - low
    partner = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    pairs, times = np.unique(np.repeat(tokens.a, times) << ID_BITS | tokens.b[partner], return_counts=True)
    # The n-th group's ids of one tokenizer stand before those of the other.
    a_last, b_last = (np.searchsorted(x, ends) for x in (tokens.a_end, tokens.b_end))
    codes = np.empty(len(tokens.a) + len(tokens.b), dtype=np.int64)
    a_group, b_group = (np.repeat(np.arange(len(ends)), np.diff(x, prepend=-1)) for x in (a_last, b_last))
    a_place, b_place = np.arange(len(tokens.a)) + np.append(0, b_last + 1)[a_group], np.arange(len(tokens.b)) + a_last[b_group] + 1
    codes[a_place], codes[b_place] = tokens.a * 2, (tokens.b + MOST_IDS) * 2
    codes[a_place[a_last]] += 1
    codes[b_place[b_last]] += 1
    return Groups(len(ends), "".join(map(_spelling().__getitem__, codes.tolist())), pairs, times)


def fragment(tokens: Tokens, start: int | None = None) -> Fragment:
    """Close what can be closed; ``start`` says that both tokenizers end a token just before the first one here."""
    ends = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    none = tokens.between(0, -1)
    if start is None and not len(ends):
        return Fragment(tokens, None, none)
    first, last = (-1 if start is not None else ends[0]), (ends[-1] if len(ends) else -1)
    inner = tokens.between(first, last) if len(ends) else none
    ends = ends[ends > first]
    prefix = none if start is not None else tokens.between(-1, first)
    return Fragment(prefix, _close(inner, ends) if len(ends) else NOTHING, tokens.between(last, np.iinfo(np.int64).max))


class Tokenizers:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, first: str, second: str):
        self.first, self.second = encoder(first), sentencepiece.SentencePieceProcessor(model_file=second)
        self.first_bytes = [self._bytes(i) for i in range(self.first.n_vocab)]
        piece = self.second.id_to_piece
        self.second_bytes = [bytes([int(piece(i)[1:-1], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.second.get_piece_size())]
        if max(len(self.first_bytes), len(self.second_bytes)) > MOST_IDS:
            raise ValueError(f"a vocabulary has more than {MOST_IDS} tokens")
        self.first_length, self.second_length = (np.array(list(map(len, x))) for x in (self.first_bytes, self.second_bytes))

    def _bytes(self, token: int) -> bytes:
        try:
            return self.first.decode_single_token_bytes(token)
        except KeyError:  # an id that the vocabulary leaves free
            return b""

    def fragments(self, first: list[str], second: list[str], starts: list[tuple[int, int]]) -> Iterator[Fragment]:
        """Fragments of stretches, given for each tokenizer as text that begins with a space, and where they start."""
        for one, two, (i, j), b in zip(first, second, starts, self.second.encode([x[1:] for x in second], num_threads=1)):
            a = self.first.encode_ordinary(one)
            b = b if two else []
            sound = b"".join(map(self.first_bytes.__getitem__, a)) == one.encode() and b"".join(map(self.second_bytes.__getitem__, b)) == two.encode()
            a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
            if sound:
                found = fragment(Tokens(a, i + np.cumsum(self.first_length[a]), b, j + np.cumsum(self.second_length[b])), i if i == j else None)
            else:
                found = fragment(Tokens(*[a[:0]] * 4))
            found.sound, found.n_a, found.n_b = sound, len(a), len(b)
            yield found


_loaded: dict[tuple[str, str], Tokenizers] = {}


def tokenizers(first: str, second: str) -> Tokenizers:
    if (first, second) not in _loaded:
        _loaded[first, second] = Tokenizers(first, second)
    return _loaded[first, second]


def _cuts(text: str, size: int, place: re.Pattern) -> list[int]:
    """Where the stretches of about ``size`` characters begin, and the end of the text."""
    cuts = [0]
    for target in range(size, len(text), size):
        if cuts[-1] < target:
            found = place.search(text, target)
            cuts.append(found.start() if found else len(text))
        else:
            cuts.append(cuts[-1])
    return [*cuts, len(text)]


def _stretches(text: str, size: int) -> Iterator[tuple[str, str, int, int]]:
    """Stretches of a text for both tokenizers, and the byte offsets at which they start."""
    text, at = f" {text}", [0, 0]
    for (a, b), (c, d) in zip(*(zip(x, x[1:]) for x in (_cuts(text, size, FIRST_CUT), _cuts(text, size, SECOND_CUT)))):
        yield text[a:b], text[c:d], *at
        at[0] += len(text[a:b].encode())
        at[1] += len(text[c:d].encode())


def _block(number: int, ids: pa.Array, found: list[Fragment], with_groups: bool) -> pa.RecordBatch:
    """Results of some texts as one row: what is known of each, and all their pairs with the number of texts that hold them."""
    closed = [x.closed if x.sound and x.closed else NOTHING for x in found]
    known = [x if y.size else None for x, y in zip(found, closed)]
    pairs, place = np.unique(np.concatenate([NOTHING.pairs, *(x.pairs for x in closed)]), return_inverse=True)
    ends = pa.array(np.append(0, np.cumsum([len(x.pairs) for x in closed])), pa.int32())
    nested = lambda x: pa.ListArray.from_arrays(ends, pa.array(x, pa.int32()))
    column = lambda values: pa.array(list(values), pa.int64())
    groups = [x.text[:-1] for x in closed]
    columns = {
        "id": ids,
        "n_a": column(x.n_a if x else 0 for x in known),
        "n_b": column(x.n_b if x else 0 for x in known),
        "n_groups": column(x.size for x in closed),
        "n_links": column(int(x.times.sum()) for x in closed),
        "groups_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]),
        **({"groups": pa.array(groups)} if with_groups else {}),
        "place": nested(place),
        "times": nested(np.concatenate([NOTHING.times, *(x.times for x in closed)])),
    }
    rows, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    texts = np.bincount(place, minlength=len(pairs))
    return pa.RecordBatch.from_pydict({"block": [number], "data": [sink.getvalue().to_pybytes()], "pairs": [pairs], "texts": [texts]}, BLOCK)


BLOCK = pa.schema([("block", pa.int64()), ("data", pa.binary()), ("pairs", pa.list_(pa.int64())), ("texts", pa.list_(pa.int64()))])
BLOCK_SCHEMA = "block long, data binary, pairs array<long>, texts array<long>"


def _whole_texts(rows: DataFrame, first: str, second: str, with_groups: bool) -> DataFrame:
    """Blocks of texts that are each aligned at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                texts = [f" {x.as_py() or ''}" for x in part.column("text")]
                yield _block(number, part.column("id"), list(tokenizers(first, second).fragments(texts, texts, [(0, 0)] * len(texts))), with_groups)
                number += 1

    return rows.mapInArrow(run, BLOCK_SCHEMA)


def _long_texts(rows: DataFrame, first: str, second: str, stretch: int, with_groups: bool) -> DataFrame | None:
    """Blocks of one text each, whose stretches are aligned by different tasks and joined in a tree."""
    kinds = {"row": "long", "part": "long"}
    name = lambda *columns: with_fields(rows.select("id"), **kinds, **dict(columns))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(batch.num_rows):
                for part, (a, b, a_start, b_start) in enumerate(_stretches(batch.column("text")[i].as_py(), stretch)):
                    values = [pa.array([x]) for x in (row, part, a, b, a_start, b_start)]
                    yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, 1), *values], ["id", *kinds, "a", "b", "a_start", "b_start"])
                row += 1

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, *starts = (batch.column(x).to_pylist() for x in ("a", "b", "a_start", "b_start"))
            found = [pickle.dumps(x) for x in tokenizers(first, second).fragments(a, b, list(zip(*starts)))]
            yield pa.RecordBatch.from_arrays([*batch.select(["id", *kinds]).columns, pa.array(found, pa.binary())], ["id", *kinds, "fragment"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        whole = reduce(Fragment.__add__, (pickle.loads(x.as_py()) for x in table.column("fragment")))
        return table.slice(0, 1).set_column(2, "part", [[table.column("part")[0].as_py() // BRANCHES]]).set_column(3, "fragment", [[pickle.dumps(whole)]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                whole = pickle.loads(batch.column("fragment")[i].as_py())
                yield _block(-1 - batch.column("row")[i].as_py(), batch.column("id").slice(i, 1), [whole], with_groups)

    stretches = checkpoint(rows.mapInArrow(cut, name(("a", "string"), ("b", "string"), ("a_start", "long"), ("b_start", "long"))))
    last = stretches.agg(F.max("part")).first()[0]
    if last is None:
        return None
    found = stretches.repartition("row", "part").mapInArrow(align, name(("fragment", "binary")))
    while last:
        found = found.groupBy("row", F.floor(F.col("part") / BRANCHES).alias("branch")).applyInArrow(join, found.schema)
        last //= BRANCHES
    return found.mapInArrow(finish, BLOCK_SCHEMA)


def align_tokenizers(documents: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text", stretch: int = 1 << 20, with_groups: bool = False) -> DataFrame:
    """Per document: ``key``, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256; with its groups if wanted.

    ``first`` is the path of a byte-level ``tokenizers`` file, which gets each text
    after a space, and ``second`` that of a sentencepiece model, which adds one.
    ``count_sum`` adds up the links' counts, and ``n_best`` says how many links have
    the highest count of their first id.  Groups are written as ``a1,a2|b1;a3|b2``.
    Texts of more than ``stretch`` characters are cut.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    blocks = _whole_texts(rows.where(F.coalesce(F.length("text"), F.lit(0)) <= stretch), first, second, with_groups)
    cut = _long_texts(rows.where(F.length("text") > stretch), first, second, stretch, with_groups)
    stored = checkpoint(blocks.unionAll(cut) if cut else blocks)
    counts = stored.select(F.inline(F.arrays_zip("pairs", "texts"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("texts").alias("count"))
    counts = checkpoint(counts.withColumn("a", F.shiftright("pair", ID_BITS)))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    known = checkpoint(counts.join(best, "a").select("pair", (F.col("count") * 2 + (F.col("count") == F.col("best")).cast("long")).alias("value")))
    asked = stored.select("block", F.posexplode("pairs").alias("at", "pair")).join(known, "pair")
    answers = asked.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("values"))
    added = COUNTS | {"n_best": "long", "count_sum": "long", "groups_sha256": "string"} | ({"groups": "string"} if with_groups else {})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts, values = unpack(batch.column("data")[i]), np.array(batch.column("values")[i].as_py() or [], dtype=np.int64)
                place, times = (texts.column(x).values.to_numpy() for x in ("place", "times"))
                ends = texts.column("place").offsets.to_numpy()
                total = lambda x: pa.array(np.diff(np.append(0, np.cumsum(x * times))[ends]), pa.int64())
                found = {"n_best": total(values[place] & 1), "count_sum": total(values[place] >> 1)}
                yield pa.RecordBatch.from_arrays([texts.column("id"), *(found[x] if x in found else texts.column(x) for x in added)], ["id", *added])

    named = stored.select("block", "data").join(answers, "block", "left").mapInArrow(finish, with_fields(rows.select("id"), **added))
    return named.withColumnRenamed("id", key)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies in TOKENIZER_DIR correspond in every document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), first, second)
