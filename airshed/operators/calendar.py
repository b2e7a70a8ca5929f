"""Calendar operators: date bounds, day spines, station-day grids and gaps.

Days are generated with ``explode(sequence(start, end))`` next to each
station row, so a grid is built where the station rows already live, without
a join between two data-sized sides.  The bounds are a one-row aggregate and
are attached with a broadcast of that single row.  Counting gaps needs no
grid at all: missing = stations x days - present pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, col: str = "date") -> DataFrame:
    """One row: earliest and latest non-null day (both null when none)."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def days_between(start: Column, end: Column) -> Column:
    """Array of every day from start to end inclusive; null when start > end or either is null."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def date_spine(df: DataFrame, col: str = "date") -> DataFrame:
    """Every calendar day between the earliest and latest non-null day."""
    b = date_bounds(df, col)
    return b.select(F.explode(days_between(F.col("min_date"), F.col("max_date"))).alias("date"))


def _lit_date(d: dt.date | str | None) -> Column:
    if d is None:
        return F.lit(None).cast("date")
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station ids (exact text) of the registry."""
    return stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def station_date_grid(stations: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every distinct station with every day from start to end inclusive."""
    days = days_between(_lit_date(start), _lit_date(end))
    return station_ids(stations).select("station_id", F.explode(days).alias("date"))


def station_days(df: DataFrame) -> DataFrame:
    """Distinct (station_id, date) pairs with both present."""
    return df.select("station_id", "date").where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).distinct()


def missing_station_day_pairs(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Registered station-days, between the first and last weather day, with no weather row."""
    bounds = date_bounds(weather)
    grid = station_ids(stations).crossJoin(F.broadcast(bounds)).select(
        "station_id", F.explode(days_between(F.col("min_date"), F.col("max_date"))).alias("date")
    )
    return grid.join(station_days(weather), ["station_id", "date"], "left_anti")


def missing_days_per_station(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per registered station: days with weather and days without, in the weather's range."""
    bounds = date_bounds(weather).select(
        F.coalesce(F.datediff("max_date", "min_date") + 1, F.lit(0)).cast("long").alias("n_days")
    )
    present = station_days(weather).groupBy("station_id").agg(F.count(F.lit(1)).alias("present_days"))
    out = station_ids(stations).join(present, "station_id", "left").crossJoin(F.broadcast(bounds))
    present_days = F.coalesce(F.col("present_days"), F.lit(0)).cast("long")
    return out.select(
        "station_id",
        present_days.alias("present_days"),
        (F.col("n_days") - present_days).alias("missing_days"),
    )


def missing_station_days_count(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """One row: registered station-days in the weather's range without weather."""
    per_station = missing_days_per_station(stations, weather)
    return per_station.agg(F.coalesce(F.sum("missing_days"), F.lit(0)).cast("long").alias("missing_pairs"))


def completeness(stations: DataFrame, readings: DataFrame, weather: DataFrame, start, end) -> DataFrame:
    """Per registered station and day of the window: has a reading? has weather?"""
    grid = station_date_grid(stations, start, end)
    lo, hi = _lit_date(start), _lit_date(end)

    def flagged(df: DataFrame, name: str) -> DataFrame:
        days = station_days(df.where(F.col("date").between(lo, hi)))
        return days.withColumn(name, F.lit(True))

    out = grid.join(flagged(readings, "has_reading"), ["station_id", "date"], "left").join(
        flagged(weather, "has_weather"), ["station_id", "date"], "left"
    )
    return out.select(
        "station_id",
        "date",
        F.coalesce("has_reading", F.lit(False)).alias("has_reading"),
        F.coalesce("has_weather", F.lit(False)).alias("has_weather"),
    )
