"""Fixity audit of replicated web archives (WARC) with Merkle trees.

An archive volume is a sequence of records at known offsets.  The digests of the
records that begin in one range of offsets make a leaf; 256 neighbouring
ranges make the node above it, up to a root for each volume.  Two replicas
compare roots first and descend only where digests differ, so a sound volume costs
one comparison and a damaged one a few nodes for each level.

Records are hashed where they are read; only digests are shuffled.  A record with
a null body counts as empty.  A volume that only one replica has is reported record by
record.  Within damaged ranges, records are matched by their digests, in place first
and then wherever they stand, so a lost record that shifts all others is one finding.  What is left is
matched by key; damaged records of one key in a volume are one finding.  Records
without a volume form one of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import checkpoint

LEAF_BITS, FANOUT_BITS, LEVELS = 16, 8, 3
"""Leaves cover 64 KiB of offsets and roots 1 TiB."""


def response_record(url: Column, body: Column) -> Column:
    """A WARC response record for a page, as bytes."""
    payload = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(url, F.lit(""))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.length(payload).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), payload, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def index_records(records: DataFrame) -> DataFrame:
    """Index of an archive (volume, key, record): volume, key, offset, length and digest.

    Records follow each other in order of key; a volume has a bounded number of them.
    """
    digests = records.select("volume", "key", F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("volume").orderBy("key", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return digests.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def merkle_tree(index: DataFrame) -> DataFrame:
    """Nodes of all volumes' trees: volume, level (0 for leaves), range (number among its level) and digest."""

    def join(children: DataFrame, order: str, number: Column) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(order, "digest")))
        text = F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x[order].cast("string"), x["digest"])), ",")
        return children.groupBy("volume", number.alias("range")).agg(F.sha2(text, 256).alias("digest"))

    level = checkpoint(join(index, "offset", F.shiftright("offset", LEAF_BITS)))
    nodes = level.withColumn("level", F.lit(0))
    for height in range(1, LEVELS + 1):
        level = join(level, "range", F.shiftright("range", FANOUT_BITS))
        nodes = nodes.unionByName(level.withColumn("level", F.lit(height)))
    return nodes


def damaged_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records on which two archives' indexes differ: volume, offset, key and status.

    status is ``changed``, ``missing`` (from the replica) or ``extra`` (only there).
    """
    # Joins do not match null volumes, but do match structs that hold a null.
    ours, theirs = (checkpoint(x.withColumn("volume", F.struct("volume"))) for x in (primary, replica))
    trees = [checkpoint(merkle_tree(x)) for x in (ours, theirs)]
    suspect = None
    for level in range(LEVELS, -1, -1):
        a, b = (tree.where(F.col("level") == level).select("volume", "range", F.col("digest").alias(name)) for tree, name in zip(trees, "ab"))
        if suspect is not None:
            above = suspect.select("volume", F.col("range").alias("above"))
            under = lambda nodes: nodes.withColumn("above", F.shiftright("range", FANOUT_BITS)).join(above, ["volume", "above"], "left_semi").drop("above")
            a, b = under(a), under(b)
        suspect = a.join(b, ["volume", "range"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("volume", "range")
    ranges = checkpoint(suspect)

    def inside(index: DataFrame) -> DataFrame:
        found = index.withColumn("range", F.shiftright("offset", LEAF_BITS)).join(ranges, ["volume", "range"], "left_semi")
        return checkpoint(found.select("volume", F.struct("key").alias("key"), "offset", "digest"))

    def unmatched(rows: DataFrame, others: DataFrame, *columns: str) -> DataFrame:
        return rows.join(others, ["volume", "digest", *columns], "left_anti")

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("volume", "digest").orderBy("offset")))

    a, b = inside(ours), inside(theirs)
    a, b = numbered(unmatched(a, b, "offset")), numbered(unmatched(b, a, "offset"))
    lost, new = unmatched(a, b, "copy"), unmatched(b, a, "copy")
    side = lambda rows, name: rows.groupBy("volume", "key").agg(F.min("offset").alias(name))
    both = side(lost, "a").join(side(new, "b"), ["volume", "key"], "full")
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return both.select("volume.volume", F.coalesce("a", "b").alias("offset"), "key.key", status.alias("status"))
