"""Connected components of a graph given as links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import checkpoint, release


def local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each node's component, for links between nodes 0 to size - 1."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes that have links (columns a and b, no nulls), each with the smallest node it can reach: node, root.

    Alternates two steps until nothing changes.  Each points a node's neighbours
    to the smallest node among them: first the larger neighbours, then the
    smaller ones.  The number of links never grows and distances shrink by half
    or more, so long chains take few rounds.  A node's minimum is aggregated
    before the shuffle and its links are joined to it, which splits hot nodes.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.join(least, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where("a > b").distinct()

    digest = lambda edges: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
    edges = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, now = None, digest(edges)
    while now != before:
        following = checkpoint(star(star(edges, larger=True), larger=False))
        release(edges)
        edges, before, now = following, now, digest(following)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
