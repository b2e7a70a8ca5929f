"""Jobs over a station's time line: weather known at arrival, whole daily series, level shifts, percentiles,
stations that move together, days to fetch again, and ids traced back so that a line is whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.asof import known_weather
from airshed.operators.audits import current_stations, weather_by_station
from airshed.operators.fetches import unanswered_days
from airshed.operators.neighbours import nearby_correlations
from airshed.operators.percentiles import daily_summaries, period_percentiles
from airshed.operators.repair import id_repairs, repaired
from airshed.operators.series import filled_temperatures, level_shifts
from airshed.plans.batch import store
from airshed.session import checkpoint, spread
from airshed.sources import payloads as PL
from airshed.sources import tables

PERIOD_START = "2025-01-01"
PERIOD_END = "2025-12-31"


def readings_with_known_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the latest weather fetched before it arrived, so that models never see later knowledge."""
    weather = checkpoint(PL.dated_weather(tables.payloads(spark, data_dir)))  # read twice; responses are parsed once
    found = known_weather(tables.read_table(spark, data_dir, "air_quality"), weather)
    return found.select("reading_id", "station_id", "received_at", "fetched_at", F.col("date").alias("weather_date"), "temp_c", "humidity", "precip_mm")


def daily_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A temperature for every station and day; short gaps interpolated, long ones marked as missing."""
    return filled_temperatures(weather_by_station(tables.typed_weather(spark, data_dir)))


def station_co2_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each station's CO2 level changed most: a recalibrated, moved or failing sensor."""
    return level_shifts(_daily_means(spark, data_dir, "co2_ppm", "co2_ppm > 0"), "co2_ppm")


def _daily_means(spark: SparkSession, data_dir: str, value: str, usable: str) -> DataFrame:
    readings = tables.typed_readings(spark, data_dir)
    known = readings.where("station_id is not null and date is not null").where(usable).select("reading_id", "station_id", "date", value)
    # Copies of a reading share its station and day, so that one shuffle serves both steps.
    once = spread(known, readings.count(), "station_id", "date").distinct()
    return once.groupBy("station_id", "date").agg(F.avg(value).alias(value))


def stations_polluting_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of nearby stations' daily AQI: shared sources, and stations that disagree with their neighbours."""
    days = checkpoint(_daily_means(spark, data_dir, "aqi", "aqi is not null"))  # read several times
    return nearby_correlations(days, current_stations(tables.stations(spark, data_dir)), "aqi")


def aqi_percentiles_for_period(
    spark: SparkSession, data_dir: str, start: dt.date | str | None = PERIOD_START, end: dt.date | str | None = PERIOD_END
) -> DataFrame:
    """Store the daily AQI summaries; percentiles per station over a period, from the stored summaries alone."""
    summaries = store(spark, data_dir, daily_summaries(tables.typed_readings(spark, data_dir), "aqi"), "station_day_aqi_summaries")
    return period_percentiles(summaries, start, end)


def weather_days_to_fetch_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that were requested from a weather provider and never answered usably."""
    return unanswered_days(PL.answered_windows(tables.payloads(spark, data_dir)))


def station_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace ids written in another way to the registry; store readings and weather under the repaired ids."""
    sources = {name: tables.read_table(spark, data_dir, name) for name in ("air_quality", "weather")}
    repairs = checkpoint(id_repairs(*sources.values(), tables.stations(spark, data_dir)))
    for name, rows in sources.items():
        store(spark, data_dir, repaired(rows, repairs), f"{name}_repaired")
    return repairs
