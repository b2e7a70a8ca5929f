"""Data-quality, registry and calendar jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import audits as A
from airshed.operators import calendar as C
from airshed.operators.enrich import KEYS, UNKNOWN_CITY
from airshed.operators.dedup import join_null_safe, keep_first
from airshed.operators.history import placed_readings, registry_history
from airshed.plans.batch import store
from airshed.sources import tables

DEFAULT_GRID_START = "2025-01-01"
DEFAULT_GRID_END = "2025-01-31"


# Calendar and gaps ---------------------------------------------------------


def weather_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last weather day."""
    return C.date_bounds(tables.typed_weather(spark, data_dir))


def weather_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day between the first and last weather day."""
    return C.date_spine(tables.typed_weather(spark, data_dir))


def weather_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null cities named in weather (exact text)."""
    w = tables.read_table(spark, data_dir, "weather")
    return w.select("city").where(F.col("city").isNotNull()).distinct().orderBy("city")


def station_date_grid(
    spark: SparkSession, data_dir: str, start: dt.date | str = DEFAULT_GRID_START, end: dt.date | str = DEFAULT_GRID_END
) -> DataFrame:
    """Every registered station paired with every day of the window."""
    return C.station_date_grid(tables.stations(spark, data_dir), start, end)


def station_day_completeness(
    spark: SparkSession, data_dir: str, start: dt.date | str = DEFAULT_GRID_START, end: dt.date | str = DEFAULT_GRID_END
) -> DataFrame:
    """Per registered station and day of the window: readings present? weather present?"""
    return C.completeness(
        tables.stations(spark, data_dir),
        tables.typed_readings(spark, data_dir),
        tables.typed_weather(spark, data_dir),
        start,
        end,
    )


def missing_station_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered station-days without weather, between the first and last weather day."""
    return C.missing_station_day_pairs(tables.stations(spark, data_dir), tables.typed_weather(spark, data_dir))


def missing_days_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered station: days with and without weather."""
    return C.missing_days_per_station(tables.stations(spark, data_dir), tables.typed_weather(spark, data_dir))


def missing_station_days_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many registered station-days lack weather."""
    return C.missing_station_days_count(tables.stations(spark, data_dir), tables.typed_weather(spark, data_dir))


# Duplicates, joins and registry ------------------------------------------


def station_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with several readings, the rows keep-first discards."""
    return A.station_day_duplicates(tables.typed_readings(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days where the reading-weather join multiplies rows."""
    return A.join_fanout(tables.typed_readings(spark, data_dir), tables.typed_weather(spark, data_dir))


def weather_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days delivered more than once in weather."""
    return A.weather_duplicate_days(tables.typed_weather(spark, data_dir))


def readings_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: reading days that found no weather row."""
    return A.readings_without_weather(tables.typed_readings(spark, data_dir), tables.typed_weather(spark, data_dir))


def unregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids in readings or weather that the registry lacks."""
    return A.unregistered_stations(
        tables.read_table(spark, data_dir, "air_quality"),
        tables.read_table(spark, data_dir, "weather"),
        tables.stations(spark, data_dir),
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations registered more than once, and how the registrations differ."""
    return A.registry_conflicts(tables.stations(spark, data_dir))


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest registration of each station."""
    return A.current_stations(tables.stations(spark, data_dir))


def readings_with_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with city and position from the station registry."""
    return A.readings_with_station_info(tables.read_table(spark, data_dir, "air_quality"), tables.stations(spark, data_dir))


# Values --------------------------------------------------------------------


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure values outside their physical or documented range."""
    return A.range_violations(
        tables.typed_readings(spark, data_dir),
        tables.typed_weather(spark, data_dir),
        tables.renewable_shares(spark, data_dir),
    )


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows whose stored Fahrenheit disagrees with the Celsius one."""
    return A.unit_mismatches(tables.typed_weather(spark, data_dir))


def celsius_to_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather temperature converted to Fahrenheit, one decimal."""
    return A.fahrenheit_from_celsius(tables.typed_weather(spark, data_dir))


def late_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings that arrived more than 48 hours after their day ended."""
    return A.late_readings(tables.typed_readings(spark, data_dir))


def quarantine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings whose date or AQI text is present but unusable."""
    flagged = A.flag_bad_readings(tables.read_table(spark, data_dir, "air_quality"))
    return flagged.where(F.col("bad_date") | F.col("bad_aqi")).dropDuplicates(["reading_id"])


def city_share_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched city: share rows in the sheet, valid ones, and whether the share was imputed."""
    readings = tables.typed_readings(spark, data_dir)
    weather = tables.typed_weather(spark, data_dir)
    shares = tables.renewable_shares(spark, data_dir)
    reading_keys = readings.select(*KEYS).distinct()
    first_city = keep_first(weather, KEYS, ["weather_id"], ["city"])
    cities = (
        join_null_safe(reading_keys, first_city, KEYS, "left")
        .select(F.coalesce("city", F.lit(UNKNOWN_CITY)).alias("city"))
        .distinct()
    )
    per_city = (
        shares.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n_share_rows"),
            F.count("renewable_share").alias("n_valid_shares"),
            F.min_by("renewable_share", "line_no").alias("_first_share"),
        )
    )
    out = cities.join(per_city, "city", "left")
    return out.select(
        "city",
        F.coalesce("n_share_rows", F.lit(0)).cast("long").alias("n_share_rows"),
        F.coalesce("n_valid_shares", F.lit(0)).cast("long").alias("n_valid_shares"),
        (F.col("n_share_rows").isNull() | F.col("_first_share").isNull()).alias("imputed"),
    )


def weather_by_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather row per station-day: the first delivered (not stored)."""
    return A.weather_by_station(tables.typed_weather(spark, data_dir))


def station_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station seen in weather (not stored)."""
    return A.station_dimension(tables.typed_weather(spark, data_dir))


def weather_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing Celsius and Fahrenheit values in the per-station daily weather."""
    return A.weather_null_audit(weather_by_station_rows(spark, data_dir))


def readings_with_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry's history; readings with the city and position their station had on that day."""
    history = store(spark, data_dir, registry_history(tables.stations(spark, data_dir)), "station_history")
    return placed_readings(tables.typed_readings(spark, data_dir), history)
