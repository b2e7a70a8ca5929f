"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it.  Fingerprints that differ in few bits are linked, and
linked documents form a component.

Hashing with random bit samples would miss some pairs.  Here every bit position
gets a non-zero vector of r + 1 bits, and each of the 2**(r + 1) - 1 non-zero
vectors v of that length makes a table keyed by the positions whose vector has an
odd product with v.  Any r differing positions leave some v orthogonal to all of
them, so two fingerprints within r bits agree on the key of at least one table:
no link is lost.

Copies with one fingerprint are merged before the search, and a table's bucket
yields a spanning forest of its links, not all pairs.

A text without words, an empty one and a null one have fingerprint zero and link
like any other.  Rows with a null id take part and keep their null id; a
component's id is its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm.components import connected_components, local_roots
from airshed.llm.hashing import mix, slices
from airshed.session import checkpoint

SEED = 42


def fingerprints(column: pa.Array, words: int) -> np.ndarray:
    """SimHash of each text: lower-cased ASCII letters, shingles of ``words`` words hashed by XXH64."""
    hashes, ends = [], [0]
    digest = xxhash.xxh64_intdigest
    for text in pc.fill_null(column.cast(pa.binary()), b"").to_pylist():
        found = text.lower().split()
        if found:
            line = b" ".join(found)
            end = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
            start = np.concatenate([[0], end[:-1] + 1])[: max(1, len(found) - words + 1)].tolist()
            hashes.extend([digest(line[a:b], SEED) for a, b in zip(start, end[min(words, len(found)) - 1 :].tolist())])
        ends.append(len(hashes))
    ends = np.array(ends)
    out, full = np.zeros(len(column), dtype=np.uint64), np.flatnonzero(np.diff(ends))
    if len(full):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        many = np.add.reduceat(bits, ends[full], axis=0, dtype=np.int32) * 2 > np.diff(ends)[full, None]
        out[full] = np.packbits(many, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def covering_masks(radius: int) -> np.ndarray:
    """Masks of 64 bits such that any ``radius`` positions lie outside at least one of them."""
    kinds = 2 ** (radius + 1) - 1
    position = np.random.default_rng(SEED).permutation(np.arange(64) % kinds) + 1
    odd = np.bitwise_count(position[None, :] & np.arange(1, kinds + 1)[:, None]) % 2
    return (odd.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def close_forest(prints: np.ndarray, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of a bucket that are within ``radius`` bits, directly or by others."""
    order = np.lexsort((prints, keys))
    prints, keys = prints[order], keys[order]
    names, number = np.unique(prints, return_inverse=True)
    left = np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1  # members of the bucket after each one
    found, count, shift = [], 0, 1
    at = np.flatnonzero(left >= shift)
    root = np.arange(len(names))
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= radius]
        found.append((number[near], number[near + shift]))
        count, shift = count + len(near), shift + 1
        at = at[left[at] >= shift]
        if count > 1_000_000 or not len(at):
            a, b = (np.concatenate(x) for x in zip(*found))
            root = local_roots(a, b, len(names))
            moved = np.flatnonzero(root != np.arange(len(names)))
            found, count = [(moved, root[moved])], 0
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[moved], names[root[moved]]


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``key``, fingerprint (signed 64-bit) and component_id of each row of ``documents``."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fingerprints(part.column("text"), words).view(np.int64))], ["id", "print"])

    schema = T.StructType([T.StructField("id", documents.schema[key].dataType), T.StructField("print", T.LongType())])
    rows = checkpoint(documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(prints, schema))
    distinct = rows.groupBy("print").agg(F.min("id").alias("least"))
    masks, parts = covering_masks(radius), 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            keys = mix((values[None, :] & masks[:, None]) ^ mix(np.arange(len(masks), dtype=np.uint64) + np.uint64(1))[:, None]).ravel()
            order = np.argsort(part := (keys % np.uint64(parts)).astype(np.int32))
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            values = np.tile(values, len(masks))
            full = np.flatnonzero(np.diff(ends))
            cut = lambda x: pa.array([x[order[ends[p] : ends[p + 1]]].tobytes() for p in full], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), cut(keys), cut(values)], ["part", "keys", "prints"])

    def links(table: pa.Table) -> pa.Table:
        keys, values = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column(c)]) for c in ("keys", "prints"))
        a, b = close_forest(values, keys, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    near = distinct.select("print").mapInArrow(buckets, "part int, keys binary, prints binary").groupBy("part").applyInArrow(links, "a long, b long")
    roots = connected_components(near)
    classes = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(smallest, "root").select("print", "component_id")
    return rows.join(named, "print").select(F.col("id").alias(key), F.col("print").alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the component of near-duplicates it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
