"""Jobs over landed weather API responses (the job's online mode)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed.operators import enrich as E
from airshed.session import checkpoint
from airshed.sources import payloads as PL
from airshed.sources import tables


PROVIDER_LIMIT = 5000
"""Records of a response that these jobs take, as the provider's terms allow."""


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every response's record list, as JSON text."""
    return PL.payload_records(tables.payloads(spark, data_dir))


def payload_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: its shape and the records it gives, keeps and drops."""
    return PL.shape_audit(tables.payloads(spark, data_dir), PROVIDER_LIMIT)


def weather_from_payloads(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Weather rows parsed from the responses' object records (first 5,000 per response)."""
    return PL.weather_from_payloads(tables.payloads(spark, data_dir), PROVIDER_LIMIT, observation or Observation("weather_payloads"))


def payload_weather_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days described by more than one API record."""
    rows = weather_from_payloads(spark, data_dir).where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    return (
        rows.groupBy("station_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("payload_id").alias("n_payloads"),
            F.countDistinct("temp_c").alias("n_distinct_temp_c"),
        )
        .where(F.col("n_records") > 1)
    )


def payload_weather(rows: DataFrame) -> DataFrame:
    """API weather rows shaped as the enrichment's weather input (no stored temp_f)."""
    return rows.withColumn("temp_f", F.lit(None).cast("double"))


def online_inputs(
    spark: SparkSession, data_dir: str, observation: Observation | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    readings = tables.typed_readings(spark, data_dir)
    weather = payload_weather(weather_from_payloads(spark, data_dir, observation))
    shares = tables.renewable_shares(spark, data_dir)
    return readings, weather, shares


def online_enriched_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings enriched with API weather; Fahrenheit from the filled Celsius."""
    readings, weather, shares = online_inputs(spark, data_dir)
    weather = checkpoint(weather)  # the enrichment reads it several times; responses are parsed once
    return E.enrich(readings, weather, shares, weather_order=("payload_id", "pos"), add_fahrenheit=True)
