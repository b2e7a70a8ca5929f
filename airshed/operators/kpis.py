"""KPI tables derived from enriched station-days.

* ``daily_city``     -- mean AQI and CO2 per city and day, a seven-row rolling
  CO2 mean and its change from the previous row
* ``aqi_categories`` -- station-days per city and AQI category
* ``alignment``      -- per city, the latest day's mean AQI against the share
* ``daily_alignment``-- the same flag for every city and day
* ``attach_daily``   -- the daily KPIs joined back onto each station-day

The rolling window is partitioned by city over the already aggregated
city-day table, whose size is bounded by cities x days rather than by the
number of readings, so a city holding a large share of all readings does not
make a large window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.measures import aqi_bucket, alignment_flag

ROLLING_ROWS = 7
DAILY_COLUMNS = ["city", "date", "avg_aqi", "avg_co2_ppm", "co2_7d_ma", "co2_7d_delta"]
ATTACHED = ["avg_aqi", "co2_7d_ma", "co2_7d_delta"]


def daily_city(enriched: DataFrame, rolling_rows: int = ROLLING_ROWS) -> DataFrame:
    """One row per (city, date) with a non-null date.

    ``co2_7d_ma`` averages the non-null ``avg_co2_ppm`` of this row and the
    ``rolling_rows - 1`` rows before it (rows, not calendar days);
    ``co2_7d_delta`` is its change from the previous row, 0.0 on a city's
    first row or when either side is null.
    """
    daily = (
        enriched.where(F.col("date").isNotNull())
        .groupBy("city", "date")
        .agg(F.avg("aqi").alias("avg_aqi"), F.avg("co2_ppm").alias("avg_co2_ppm"))
    )
    by_city = Window.partitionBy("city").orderBy("date")
    frame = by_city.rowsBetween(-(rolling_rows - 1), Window.currentRow)
    daily = daily.withColumn("co2_7d_ma", F.avg("avg_co2_ppm").over(frame))
    delta = F.col("co2_7d_ma") - F.lag("co2_7d_ma").over(by_city)
    return daily.withColumn("co2_7d_delta", F.coalesce(delta, F.lit(0.0))).select(*DAILY_COLUMNS)


def aqi_categories(enriched: DataFrame) -> DataFrame:
    """Station-day rows per (city, AQI category); a missing AQI counts as 'Unhealthy+'."""
    return (
        enriched.groupBy("city", aqi_bucket("aqi").alias("aqi_bucket"))
        .agg(F.count(F.lit(1)).alias("days_in_bucket"))
        .select("city", "aqi_bucket", "days_in_bucket")
    )


def city_shares(enriched: DataFrame) -> DataFrame:
    """The renewable share carried by each city's enriched rows (constant per city)."""
    return enriched.groupBy("city").agg(F.min("renewable_share").alias("renewable_share"))


def alignment(daily: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per city of ``daily``: its latest day's ``avg_aqi`` (null kept), share and flag."""
    latest = daily.groupBy("city").agg(F.max_by("avg_aqi", "date").alias("avg_aqi"))
    out = latest.join(city_shares(enriched), "city", "left")
    return out.select(
        "city",
        "avg_aqi",
        "renewable_share",
        alignment_flag("renewable_share", "avg_aqi").alias("clean_energy_alignment"),
    )


def daily_alignment(daily: DataFrame, enriched: DataFrame) -> DataFrame:
    """The alignment flag for every (city, date) of ``daily``."""
    out = daily.select("city", "date", "avg_aqi").join(city_shares(enriched), "city", "left")
    return out.select(
        "city",
        "date",
        "avg_aqi",
        "renewable_share",
        alignment_flag("renewable_share", "avg_aqi").alias("clean_energy_alignment"),
    )


def attach_daily(enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Each enriched row once, with its city-day's avg_aqi, co2_7d_ma and co2_7d_delta.

    The join is on (city, date) with plain equality, so rows with a null date
    get null KPIs.  ``daily`` has one row per key, so no row is repeated.
    """
    return enriched.join(daily.select("city", "date", *ATTACHED), ["city", "date"], "left").select(
        *enriched.columns, *ATTACHED
    )


def compute_kpis(enriched: DataFrame, daily: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three KPI tables over one enriched frame; ``daily`` is its ``daily_city`` where that is stored already."""
    daily = daily or daily_city(enriched)
    return {
        "daily_city": daily,
        "aqi_categories": aqi_categories(enriched),
        "alignment": alignment(daily, enriched),
    }
