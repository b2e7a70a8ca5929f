"""Packing of tokenised documents into fixed-length training sequences.

Each document is its token ids and one end id.  Only a document longer than a
sequence is cut, into pieces of exactly the sequence length after a first piece
that takes the remainder.  Pieces are placed by the sum-of-squares rule: a piece
goes where the squared numbers of open sequences for each remaining gap add up to
the least, which keeps gaps varied and so useful for the pieces to come.

Tokenising is spread over all tasks; the packing shuffles only lengths, in groups
of a bounded number of pieces that each fill their own sequences.

Null texts count as empty (a single end id).  Rows with null or repeated ids are
separate documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.blocks import with_fields

from airshed.session import checkpoint

END = 0
GROUP_PIECES = 100_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level tokenizer splits text before it merges bytes."""

_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a ``tokenizers`` JSON file, whose byte-level vocabulary gives the merge ranks."""
    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Byte-level files write a byte as itself if it is printable, else as the next free character from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
        special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        _encoders[path] = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text and the end id after them; names of special tokens in a text count as those tokens."""
    special = any(x in text for x in encoding.special_tokens_set) if text else False
    ids = encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text or "")
    return np.array([*ids, END], dtype="<u4")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the order given."""
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, dtype=np.int64)  # open sequences by gap; a full or an unused one counts as none
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(count[n:]) + n
        change = 2 * (count[gaps - n] - count[gaps] + 1)
        change[gaps == n] = 1 - 2 * count[n]
        fresh = 2 * count[size - n] + 1 if n < size else 0
        if len(gaps) and (least := int(np.argmin(change)), change[least] <= fresh)[1]:
            gap = int(gaps[least])
            sequence[i] = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence[i], used = size, used, used + 1
        offset[i] = size - gap
        if gap > n:
            open_by_gap[gap - n].append(int(sequence[i]))
            count[gap - n] += 1
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``key``, piece, start, length, ids_crc32, sequence_id and offset; with its ids if wanted.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file, the same on all
    executors.  ``start`` counts the ids of the document before the piece.
    """
    kinds = {"row": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"} | ({"ids": "array<int>"} if with_ids else {})

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, row = encoder(tokenizer), TaskContext.get().partitionId() << 36
        for batch in batches:
            pieces: dict[str, list] = {name: [] for name in kinds}
            source = []
            for i, value in enumerate(batch.column(1)):
                ids = token_ids(encoding, value.as_py())
                ends = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size) if piece else 0
                    found = ids[start:end]
                    source.append(i)
                    for name, x in zip(kinds, (row, piece, start, end - start, zlib.crc32(found.tobytes()), found.astype(np.int32))):
                        pieces[name].append(x)
                row += 1
            columns = [pa.array(x, pa.list_(pa.int32()) if name == "ids" else pa.int32() if name == "piece" else pa.int64()) for name, x in pieces.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *columns], ["id", *kinds])

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), size)
        group = table.column("group")[0].as_py()
        placed = [pa.array(sequence + (group << 32)), pa.array(offset)]
        return pa.table([*(table.column(x) for x in ("row", "piece")), *placed], names=["row", "piece", "sequence_id", "offset"])

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    pieces = checkpoint(rows.mapInArrow(tokenise, with_fields(rows.select("id"), **kinds)))
    groups = pieces.count() // GROUP_PIECES + 1
    lengths = pieces.select("row", "piece", "length", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group"))
    placed = lengths.groupBy("group").applyInArrow(place, "row long, piece int, sequence_id long, offset long")
    return pieces.join(placed, ["row", "piece"]).select(F.col("id").alias(key), *list(kinds)[1:], "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, by the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
