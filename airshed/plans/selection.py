"""Jobs that restrict readings before enrichment, keep first readings, merge late
corrections and API weather, and find weather for days that lack it."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed.functions.measures import celsius_to_fahrenheit
from airshed.functions.parsing import parse_list
from airshed.operators import enrich as E
from airshed.operators import filters as FL
from airshed.operators import kpis as K
from airshed.operators import upsert as U
from airshed.operators.audits import current_stations, weather_by_station
from airshed.operators.dedup import keep_first
from airshed.operators.nearest import nearest_weather
from airshed.plans.batch import store
from airshed.sources import tables
from airshed.sources.payloads import dated_weather

log = logging.getLogger("airshed")

READING_COLUMNS = ["reading_id", "station_id", "date", "aqi", "co2_ppm", "pm25", "pm10", "o3", "received_at"]


def readings_for_stations(spark: SparkSession, data_dir: str, stations: str = FL.DEFAULT_STATIONS) -> DataFrame:
    """Typed readings of the listed stations (comma-separated text, exact ids)."""
    return FL.for_stations(tables.typed_readings(spark, data_dir), parse_list(stations))


def readings_in_window(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str | None = FL.DEFAULT_START,
    end: dt.date | str | None = FL.DEFAULT_END,
) -> DataFrame:
    """Typed readings whose day lies in the inclusive window."""
    return FL.in_window(tables.typed_readings(spark, data_dir), start, end)


def window_inputs(
    spark: SparkSession, data_dir: str, stations: str, start, end
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Inputs restricted before enrichment: readings by station and day, weather by day."""
    readings = FL.in_window(FL.for_stations(tables.typed_readings(spark, data_dir), parse_list(stations)), start, end)
    weather = FL.in_window(tables.typed_weather(spark, data_dir), start, end)
    return readings, weather, tables.renewable_shares(spark, data_dir)


def station_window_kpis(
    spark: SparkSession,
    data_dir: str,
    stations: str = FL.DEFAULT_STATIONS,
    start: dt.date | str | None = FL.DEFAULT_START,
    end: dt.date | str | None = FL.DEFAULT_END,
) -> DataFrame:
    """Daily city KPIs computed only from the chosen stations and window."""
    return K.daily_city(E.enrich(*window_inputs(spark, data_dir, stations, start, end), fill_gaps=False))


def city_bucket_counts_for_window(
    spark: SparkSession,
    data_dir: str,
    stations: str = FL.DEFAULT_STATIONS,
    start: dt.date | str | None = FL.DEFAULT_START,
    end: dt.date | str | None = FL.DEFAULT_END,
) -> DataFrame:
    """AQI category counts computed only from the chosen stations and window."""
    return K.aqi_categories(E.enrich(*window_inputs(spark, data_dir, stations, start, end), fill_gaps=False))


def first_readings(readings: DataFrame) -> DataFrame:
    """Per station-day (null equal to null), the reading with the smallest reading_id."""
    cols = [c for c in READING_COLUMNS if c not in ("station_id", "date")]
    return keep_first(readings, ["station_id", "date"], ["reading_id"], cols).select(*E.KEYS, *cols)


def first_reading_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived reading of each station-day."""
    return first_readings(tables.typed_readings(spark, data_dir))


def upsert_station_day_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the station-day table with late corrections merged, one row per key, and return it."""
    return store(spark, data_dir, merged_corrections(spark, data_dir), "station_day_corrected")


def merged_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First readings per station-day with the newest late correction applied."""
    target = first_reading_per_station_day(spark, data_dir).select("station_id", "date", "aqi", "co2_ppm")
    return U.upsert(target, tables.typed_corrections(spark, data_dir))


def corrected_readings(merged: DataFrame) -> DataFrame:
    """Merged station-days shaped as readings for the enrichment (one per key)."""
    return merged.select(
        "station_id",
        "date",
        "aqi",
        "co2_ppm",
        *[F.lit(None).cast("double").alias(c) for c in ("pm25", "pm10", "o3")],
    )


def kpis_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily city KPIs recomputed after corrections are merged."""
    readings = corrected_readings(merged_corrections(spark, data_dir))
    weather = tables.typed_weather(spark, data_dir)
    shares = tables.renewable_shares(spark, data_dir)
    return K.daily_city(E.enrich(readings, weather, shares, reading_order=(), fill_gaps=False))


def upsert_weather_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the station-day weather with landed API responses merged in, and return it.

    Records without a station or a date of their own are left out and counted.
    """
    order = {"fetched_at": "timestamp", "payload_id": "long", "pos": "int"}
    stored = weather_by_station(tables.typed_weather(spark, data_dir)).withColumns(
        {"source": F.lit("stored"), **{c: F.lit(None).cast(t) for c, t in order.items()}}
    )
    usable = F.col("station_id").isNotNull() & F.col("own_date") & F.col("date").isNotNull()
    seen = Observation("api_records")
    records = dated_weather(tables.payloads(spark, data_dir)).observe(
        seen, F.count(F.lit(1)).alias("records"), F.count_if(~usable).alias("left_out")
    )
    records = records.where(usable).withColumns({"source": F.lit("api"), "temp_f": celsius_to_fahrenheit("temp_c")})
    merged = store(spark, data_dir, U.merge_weather(stored, records), "station_day_weather")
    log.info({"event": "weather_merged", **seen.get})
    return merged.select(*U.KEYS, *U.WEATHER_MEASURES, "source")


def weather_from_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For station-days with readings but no weather, that day's weather at the nearest station."""
    weather = tables.typed_weather(spark, data_dir)
    days = tables.typed_readings(spark, data_dir).where("station_id is not null and date is not null")
    gaps = days.select(*U.KEYS).distinct().join(weather.select(*U.KEYS), U.KEYS, "left_anti")
    return nearest_weather(gaps, current_stations(tables.stations(spark, data_dir)), weather_by_station(weather))
