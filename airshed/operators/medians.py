"""Exact and approximate medians over weighted value histograms.

The imputation medians are taken over a multiset in which a value can occur
many times (every reading of a station-day repeats that day's weather).  The
multiset is never materialised: callers describe it as rows of
``(name, value, weight)`` and ``weighted_medians`` works on the histogram of
distinct values per name.

Each column is selected in two levels, so that no task holds all of its
distinct values:

1. The distinct values of each column are cut into ``buckets`` value ranges
   with ``percentile_approx`` (a mergeable sketch), and the total weight per
   bucket is aggregated.  That table has at most ``buckets`` rows per column.
2. A running sum over the bucket totals finds the bucket holding each middle
   rank; only the distinct values of those (at most two) buckets are ranked
   exactly, in a window partitioned by column and bucket.

The median is the mean of the values at the two middle ranks (the same value
when the count is odd) and null when a column has no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import checkpoint

DEFAULT_BUCKETS = 1024


def histogram(values: DataFrame, materialize: bool = True) -> DataFrame:
    """Collapse ``(name, value, weight)`` rows into one row per distinct value.

    The histogram is read several times by the selection, so by default it
    is checkpointed to the shared checkpoint folder: the inputs are scanned
    once and the selection plans start from the small stored table.
    """
    hist = (
        values.where(F.col("value").isNotNull())
        .groupBy("name", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    return checkpoint(hist) if materialize else hist


def _pick_middle(ranked: DataFrame, lower: bool = False) -> DataFrame:
    """Per name, the mean of the values whose rank range [lo, hi) holds k1 and k2; with ``lower``, the first of them."""
    at_k1 = F.max(F.when((F.col("lo") <= F.col("k1")) & (F.col("k1") < F.col("hi")), F.col("value")))
    at_k2 = F.max(F.when((F.col("lo") <= F.col("k2")) & (F.col("k2") < F.col("hi")), F.col("value")))
    return ranked.groupBy("name").agg((at_k1 if lower else (at_k1 + at_k2) / 2).alias("median"))


def _one_row(per_name: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row, one column per requested name; names without values give null."""
    wanted = per_name.where(F.col("name").isin(list(names)))
    return wanted.groupBy().agg(
        *[F.max(F.when(F.col("name") == n, F.col("median"))).alias(f"median_{n}") for n in names]
    )


def weighted_medians(
    hist: DataFrame, names: Sequence[str], buckets: int = DEFAULT_BUCKETS, lower: bool = False
) -> DataFrame:
    """One row with a ``median_<name>`` column per name, exact; with ``lower``, always a value that occurs.

    ``hist`` is a ``histogram``: columns ``name`` (string), ``value``
    (double, not null) and ``weight`` (long, > 0).
    """
    return _one_row(bucketed_medians(hist, buckets, lower), names)


def bucketed_medians(hist: DataFrame, buckets: int = DEFAULT_BUCKETS, lower: bool = False) -> DataFrame:
    """Per name, the exact median by range buckets, then ranks inside the middle buckets."""

    # Level 1: bucket boundaries over the distinct values of each column.
    pcts = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy("name").agg(
        F.percentile_approx("value", pcts, 10 * buckets).alias("bounds"),
        F.sum("weight").alias("n"),
    )
    # The bucket of a value is the number of boundaries strictly below it.
    bucketed = hist.join(F.broadcast(bounds), "name").withColumn(
        "bucket", F.size(F.filter("bounds", lambda b: b < F.col("value")))
    )
    totals = bucketed.groupBy("name", "n", "bucket").agg(F.sum("weight").alias("bucket_weight"))
    by_bucket = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.floor(F.col("n") / 2)
    totals = (
        totals.withColumn("cum", F.sum("bucket_weight").over(by_bucket))
        .withColumn("before", F.col("cum") - F.col("bucket_weight"))
        .withColumn("k1", k1)
        .withColumn("k2", k2)
        .where(
            ((F.col("before") <= F.col("k1")) & (F.col("k1") < F.col("cum")))
            | ((F.col("before") <= F.col("k2")) & (F.col("k2") < F.col("cum")))
        )
        .select("name", "bucket", "before", "k1", "k2")
    )

    # Level 2: exact ranks inside the buckets that hold a middle rank.
    inside = bucketed.join(F.broadcast(totals), ["name", "bucket"])
    by_value = (
        Window.partitionBy("name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = inside.withColumn("hi", F.col("before") + F.sum("weight").over(by_value)).withColumn(
        "lo", F.col("hi") - F.col("weight")
    )
    return _pick_middle(ranked, lower)
