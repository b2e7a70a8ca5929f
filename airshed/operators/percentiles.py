"""Percentiles over any period from stored daily summaries.

A summary is a KLL quantile sketch of one station and day.  Sketches merge, so a period
costs one small row for each station and day, whatever the number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.filters import in_window

SKETCH_SIZE = 2048
"""Keeps the rank error near 0.2 % of the values; up to this many values are kept exactly."""
PERCENTS = (50, 90, 98)


def daily_summaries(readings: DataFrame, value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per station and day with values: station_id, date and the sketch of ``value``.

    Rows with equal reading_id are copies and count once.
    """
    known = readings.where(F.col("station_id").isNotNull() & F.col("date").isNotNull() & F.col(value).isNotNull())
    once = known.select("reading_id", "station_id", "date", value).dropDuplicates(["reading_id"])
    return once.groupBy("station_id", "date").agg(F.kll_sketch_agg_double(value, size).alias("summary"))


def period_percentiles(summaries: DataFrame, start: dt.date | str | None, end: dt.date | str | None, size: int = SKETCH_SIZE) -> DataFrame:
    """Per station the number of values in the inclusive period, and their percentiles p50, p90 and p98."""
    merged = in_window(summaries, start, end).groupBy("station_id").agg(F.kll_merge_agg_double("summary", size).alias("summary"))
    found = (F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTS)
    return merged.select("station_id", F.kll_sketch_get_n_double("summary").alias("n_values"), *found)
