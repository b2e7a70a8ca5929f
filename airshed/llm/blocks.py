"""Texts packed in blocks, and questions that blocks ask the whole corpus.

Finding text that repeats elsewhere needs, for every place in a corpus, one bit
that depends on all other texts.  A *block* is a compressed group of rows of a
few MB.  A job hashes stretches of each block (*keys*), and ``ask`` tells every
block which of its keys other blocks hold too:

* a block sends each distinct key once, so a text copied a million times costs
  one key per block and no task gathers its copies;
* keys go out sorted, so the answers come back as bare bits in the same order
  and neither document ids nor positions travel.

Blocks are stored once and read again by each step, so that a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm.hashing import slices
from airshed.session import checkpoint

BLOCK_BYTES = 4 << 20


def pack(rows: DataFrame, text: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """Store ``rows`` in blocks of about ``limit`` bytes of ``text`` (a longer text has its own): block, data."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text, limit):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_pydict({"block": [number], "data": [sink.getvalue().to_pybytes()]})
                number += 1

    return checkpoint(rows.mapInArrow(run, "block long, data binary"))


def unpack(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, dict[str, dict[int, bytes]]]]:
    """Of each stored block: its number, its rows, and for each answer column the answers by part."""
    for batch in batches:
        for row in range(batch.num_rows):
            answers = {
                name: {x["part"]: x["answer"] for x in batch.column(name)[row].as_py() or ()}
                for name in batch.schema.names[2:]
            }
            yield batch.column("block")[row].as_py(), unpack(batch.column("data")[row]), answers


def deal(block: int, keys: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Questions of a block: its sorted keys (with aligned columns) cut into parts by range of key."""
    ends = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    columns = {"keys": keys, **columns}
    return pa.RecordBatch.from_pydict(
        {"part": pa.array(full, pa.int32()), "block": pa.array(np.full(len(full), block), pa.int64())}
        | {name: pa.array([x[ends[p] : ends[p + 1]].tobytes() for p in full], pa.binary()) for name, x in columns.items()}
    )


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def ask(questions: DataFrame, answer: Callable[..., np.ndarray]) -> DataFrame:
    """Answer all blocks' questions, part by part: block, answers.

    ``answer(keys, *columns, block=...)`` gets the keys of one part from all
    blocks and returns one byte for each.
    """
    names = questions.columns[2:]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        columns = [[np.frombuffer(x.as_buffer(), np.uint64) for x in table.column(name)] for name in names]
        sizes = [len(x) for x in columns[0]]
        block = np.repeat(np.arange(len(sizes)), sizes)
        codes = np.split(answer(*map(np.concatenate, columns), block=block), np.cumsum(sizes)[:-1])
        return pa.table(
            {"block": table.column("block"), "part": table.column("part"), "answer": pa.array([x.astype(np.uint8).tobytes() for x in codes], pa.binary())}
        )

    return by_block(questions.groupBy("part").applyInArrow(run, "block long, part int, answer binary"))


def by_block(answers: DataFrame) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))


def joined(answers: dict[int, bytes]) -> np.ndarray:
    """The answers of a block in the order of its keys."""
    return np.frombuffer(b"".join(answers[p] for p in sorted(answers)), np.uint8)


def held_elsewhere(keys: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Whether each key occurs in another block too (each block sends a key once)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    out = np.empty(len(keys), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def part_count(stored: DataFrame) -> int:
    """Parts to deal the keys of stored blocks into: one for a few blocks, and some for each shuffle partition."""
    return max(4 * int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), stored.count() // 4)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mask of ``size`` places: those in a window of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + length + 1, dtype=np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change, out=change)[:size] > 0


def with_fields(rows: DataFrame, **kinds: str) -> T.StructType:
    """The schema of ``rows`` and further columns of simple types."""
    return T.StructType([*rows.schema.fields, *(T.StructField(name, T._parse_datatype_string(kind)) for name, kind in kinds.items())])
