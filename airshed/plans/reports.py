"""Reports over readings, weather and corrections: trends, coverage, impact and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.measures import aqi_bucket
from airshed.operators import enrich as E
from airshed.operators import kpis as K
from airshed.operators.dedup import keep_first
from airshed.plans.batch import store
from airshed.plans.enrichment import daily_city_kpis, inputs
from airshed.plans.selection import kpis_after_corrections
from airshed.session import checkpoint
from airshed.sources import payloads as PL
from airshed.sources import tables

DAY_KEYS = ["station_id", "date"]
UNHEALTHY_AQI = 100


def _reading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.typed_readings(spark, data_dir).where("station_id is not null and date is not null")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily city KPIs before and after late corrections, side by side."""
    keys = ["city", "date"]
    before, after = (
        kpis.select(*keys, *(F.col(c).alias(f"{c}_{when}") for c in kpis.columns if c not in keys))
        for kpis, when in ((daily_city_kpis(spark, data_dir), "before"), (kpis_after_corrections(spark, data_dir), "after"))
    )
    names = [c.replace("_after", when) for c in after.columns[2:] for when in ("_before", "_after")]
    same = F.col("a.city").eqNullSafe(F.col("b.city")) & F.col("a.date").eqNullSafe(F.col("b.date"))
    both = after.alias("a").join(before.alias("b"), same, "full")
    return both.select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys), *names)


def station_day_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days with readings, and how many of them have weather."""
    days = _reading_days(spark, data_dir).select(DAY_KEYS).distinct()
    weather = tables.typed_weather(spark, data_dir).select(DAY_KEYS).distinct().withColumn("found", F.lit(1))
    months = days.join(weather, DAY_KEYS, "left").groupBy("station_id", F.trunc("date", "month").alias("month"))
    counted = months.agg(F.count(F.lit(1)).alias("reading_days"), F.count("found").alias("days_with_weather"))
    return counted.withColumn("coverage", F.col("days_with_weather") / F.col("reading_days"))


def city_monthly_aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: the mean daily AQI, and station-days in each AQI category."""
    days = checkpoint(E.enrich(*inputs(spark, data_dir), fill_gaps=False).select("city", "date", "aqi", "co2_ppm"))
    month = F.trunc("date", "month").alias("month")
    means = K.daily_city(days).where("date is not null").groupBy("city", month).agg(F.avg("avg_aqi").alias("mean_daily_aqi"))
    labels = {"days_good": "Good", "days_moderate": "Moderate", "days_unhealthy_sg": "Unhealthy for SG", "days_unhealthy_plus": "Unhealthy+"}
    counts = days.where("date is not null").groupBy("city", month).agg(*(F.count(F.when(aqi_bucket("aqi") == label, 1)).alias(name) for name, label in labels.items()))
    return means.join(counts, ["city", "month"])


def payload_vs_stored_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days that API responses and stored weather both describe, and how their temperatures differ."""
    known = "station_id is not null and date is not null"
    api = keep_first(PL.weather_from_payloads(tables.payloads(spark, data_dir)).where(known), DAY_KEYS, ["payload_id", "pos"], ["temp_c"])
    stored = keep_first(tables.typed_weather(spark, data_dir).where(known), DAY_KEYS, ["weather_id"], ["temp_c"])
    both = api.withColumnRenamed("temp_c", "api_temp_c").join(stored.withColumnRenamed("temp_c", "stored_temp_c"), DAY_KEYS)
    return both.withColumn("temp_c_diff", F.col("api_temp_c") - F.col("stored_temp_c"))


def station_day_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the air-quality table, daily means per station with the AQI category, and return it."""
    measures = ["aqi", "co2_ppm", "pm25", "pm10", "o3"]
    once = _reading_days(spark, data_dir).groupBy("reading_id").agg(*(F.first(c).alias(c) for c in [*DAY_KEYS, *measures]))
    days = once.groupBy(DAY_KEYS).agg(F.count(F.lit(1)).alias("n_readings"), *(F.avg(c).alias(c) for c in measures))
    return store(spark, data_dir, days.withColumn("category", aqi_bucket("aqi")), "station_day_air_quality")


LEVELS = {3: "station", 5: "city", 6: "month", 7: "total"}
"""Levels by the grouping id of station, city and month: a bit for each column that does not count."""


def air_quality_report_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line for each station, city and month and one for everything, all from a single pass over station-days."""
    keys = ["station_id", "city", "month"]
    days = E.enrich(*inputs(spark, data_dir), fill_gaps=False).withColumn("month", F.trunc("date", "month"))
    measures = [
        F.count(F.lit(1)).alias("station_days"),
        F.count_if(F.col("aqi") > UNHEALTHY_AQI).alias("days_above_limit"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg("co2_ppm").alias("mean_co2_ppm"),
    ]
    grouped = days.groupingSets([[F.col(k)] for k in keys] + [[]], *keys).agg(F.grouping_id().alias("grouping"), *measures)
    level = F.create_map(*(F.lit(x) for pair in LEVELS.items() for x in pair))[F.col("grouping").cast("int")]
    return grouped.select(level.alias("level"), *keys, *(x for x in grouped.columns if x not in [*keys, "grouping"]))


def unhealthy_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of consecutive days on which a city's mean AQI was above the healthy limit."""
    days = daily_city_kpis(spark, data_dir).where((F.col("avg_aqi") > UNHEALTHY_AQI) & F.col("date").isNotNull())
    # Within a spell, the day number and the place in the city's list of unhealthy days rise together.
    spell = F.unix_date("date") - F.row_number().over(Window.partitionBy("city").orderBy("date"))
    return (
        days.withColumn("spell", spell)
        .groupBy("city", "spell")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"), F.max("avg_aqi").alias("peak_aqi"))
        .drop("spell")
    )
