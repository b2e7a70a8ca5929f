"""Nearest vectors by inner product, with vantage-point trees.

All vectors get one more component that lifts them to a common length; the
nearest lifted vectors by Euclidean distance are then those with the largest
inner product, and the triangle inequality holds.  Vectors are dealt into shards
by id, queries into blocks, and each pair of a shard and a block is a task of
bounded size: it builds the shard's tree and searches it for the block.

A branch is skipped if its nearest possible point is farther than ``reach`` times
the distance of the k-th neighbour found so far.  One, the default, gives exact
results; less skips more branches and may miss neighbours, most of them where
lengths differ, as the lift then makes up much of every distance.

Vectors that are null, zero or hold null or non-finite components take no part,
nor do rows with a null id.  All others have one length.  Equal scores rank by
smaller id; identical vectors are stored once in a tree with their smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS, LEAF_ROWS = 16_384, 512
SPARE, SLACK = 8, 1e-7
"""Further neighbours that a search keeps, and a share of the vectors' length by which it looks farther, as sums are rounded."""


class VantagePointTree:
    """Points of a shard, split again and again by their distance to one of them."""

    def __init__(self, points: np.ndarray):
        self.points, self.squares = points, np.einsum("ij,ij->i", points, points)
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = int(rows[0])
        distance = self._distance(self.points[vantage : vantage + 1], rows)[0]
        order, half = np.argsort(distance, kind="stable"), len(rows) // 2
        near, far = order[:half], order[half:]
        return vantage, distance[near[-1]], distance[far[0]], self._build(rows[near]), self._build(rows[far])

    def _distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        squares = np.einsum("ij,ij->i", queries, queries)[:, None] + self.squares[rows] - 2 * queries @ self.points[rows].T
        return np.sqrt(np.maximum(squares, 0))

    def search(self, queries: np.ndarray, k: int, reach: float) -> np.ndarray:
        """Rows of the ``k`` nearest points of each query, -1 where there are fewer; equal ones rank by row."""
        best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        size = np.einsum("ij,ij->i", queries, queries) + self.squares.max()

        def visit(node, some: np.ndarray) -> None:
            if not len(some):
                return
            if isinstance(node, np.ndarray):
                score = np.concatenate([best[some], queries[some] @ self.points[node].T], axis=1)
                found = np.concatenate([rows[some], np.broadcast_to(node, (len(some), len(node)))], axis=1)
                keep = _largest(score, found, k)
                best[some], rows[some] = np.take_along_axis(score, keep, 1), np.take_along_axis(found, keep, 1)
                return
            vantage, inner, outer, near, far = node
            distance = self._distance(queries[some], np.array([vantage]))[:, 0]
            inside = distance <= (inner + outer) / 2
            limit = lambda: reach * np.sqrt(np.maximum(size[some] - 2 * best[some].min(axis=1), 0)) + SLACK * np.sqrt(size[some])
            visit(near, some[inside])
            visit(far, some[inside & (outer - distance <= limit())])
            visit(far, some[~inside])
            visit(near, some[~inside & (distance - inner <= limit())])

        visit(self.root, np.arange(len(queries)))
        return rows


def _largest(score: np.ndarray, number: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores in each row; of equal ones those with the smallest numbers."""
    keep = np.argpartition(-score, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(score, keep, 1).min(axis=1)
    tied = np.flatnonzero((score >= least[:, None]).sum(axis=1) > k)
    keep[tied] = np.lexsort((number[tied], -score[tied]))[:, :k]
    return keep


def _search(vectors: pa.Table, queries: pa.Table, k: int, reach: float, longest: float) -> pa.Table:
    matrix = lambda table: np.stack(table.column("vector").to_numpy()).astype(np.float64) if len(table) else np.zeros((0, 1))
    points, wanted, ids, names = matrix(vectors), matrix(queries), vectors.column("id").to_numpy(), queries.column("id").to_numpy()
    if not len(points) or not len(wanted):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    _, first, inverse = np.unique(points.view(f"V{points.shape[1] * 8}")[:, 0], return_index=True, return_inverse=True)
    by_id = np.argsort(first)
    first, inverse = first[by_id], np.argsort(by_id)[inverse]
    by_point = np.argsort(inverse, kind="stable")
    begin = np.searchsorted(inverse[by_point], np.arange(len(first) + 1))
    lift = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", points[first], points[first]), 0))
    tree = VantagePointTree(np.c_[points[first], lift])
    rows = tree.search(np.c_[wanted, np.zeros(len(wanted))], min(k + 1 + SPARE, len(first)), reach)
    query, point = np.repeat(np.arange(len(rows)), rows.shape[1]), rows.ravel()
    query, point = query[point >= 0], point[point >= 0]
    copies = np.minimum(np.diff(begin)[point], k + 1)
    place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    query, row = np.repeat(query, copies), by_point[np.repeat(begin[point], copies) + place]
    other = ids[row] != names[query]
    query, row = query[other], row[other]
    score = np.einsum("ij,ij->i", wanted[query], points[row])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table({"query_id": names[query[top]], "vec_id": ids[row[top]], "score": score[top]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = 1.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` but itself: query_id, rank, vec_id, score."""

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.where(F.col("id").isNotNull() & sound)

    points, wanted = usable(vectors), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = points.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0))).first()
    shards, blocks = count // SHARD_ROWS + 1, wanted.count() // SHARD_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = points.select("id", "vector", part(shards).alias("shard"), every(blocks).alias("block")).groupBy("shard", "block")
    right = wanted.select("id", "vector", part(blocks).alias("block"), every(shards).alias("shard")).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(lambda a, b: _search(a, b, k, reach, longest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
