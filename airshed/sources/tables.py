"""Readers for the input tables and their typed views.

A data folder holds one Parquet table per input, named ``<table>.parquet``.
``read_table`` checks the stored schema against the declared one (footers
only) and then reads with the declared schema, so only declared columns are
scanned and later projections prune further.

The typed views turn raw text into typed columns with built-in expressions:

* ``typed_readings``  -- reading day from the date text, numeric AQI, NaN as null
* ``typed_weather``   -- day from the date text, NaN measures as null
* ``renewable_shares``-- share text to number, never rescaled
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.parsing import nan_to_null, parse_day, parse_decimal
from airshed.session import configure
from airshed.sources.schemas import DECLARED, check_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, after checking it."""
    path = table_path(data_dir, name)
    declared = DECLARED[name]
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def type_readings(raw: DataFrame) -> DataFrame:
    """Typed air-quality readings, one row per raw row (replays included)."""
    return raw.select(
        "reading_id",
        "station_id",
        parse_day("date").alias("date"),
        parse_decimal("aqi").alias("aqi"),
        nan_to_null("co2_ppm").alias("co2_ppm"),
        nan_to_null("pm25").alias("pm25"),
        nan_to_null("pm10").alias("pm10"),
        nan_to_null("o3").alias("o3"),
        "received_at",
    )


def type_weather(raw: DataFrame) -> DataFrame:
    """Typed station-day weather, one row per raw row; ids and city unchanged."""
    return raw.select(
        "weather_id",
        "station_id",
        "city",
        nan_to_null("lat").alias("lat"),
        nan_to_null("lon").alias("lon"),
        parse_day("date").alias("date"),
        nan_to_null("temp_c").alias("temp_c"),
        nan_to_null("temp_f").alias("temp_f"),
        nan_to_null("humidity").alias("humidity"),
        nan_to_null("precip_mm").alias("precip_mm"),
    )


def type_renewables(raw: DataFrame) -> DataFrame:
    """Share sheet with a numeric share; repeated cities stay separate rows."""
    return raw.select("line_no", "city", parse_decimal("renewable_share").alias("renewable_share"))


def type_known(raw: DataFrame) -> DataFrame:
    """Type the columns that the jobs know, as far as they are there; leave all others as they are."""
    rules = {"date": parse_day, "aqi": parse_decimal, "renewable_share": parse_decimal}
    measures = ["co2_ppm", "pm25", "pm10", "o3", "lat", "lon", "temp_c", "temp_f", "humidity", "precip_mm"]
    rules |= dict.fromkeys(measures, nan_to_null)
    return raw.withColumns({c: rule(c) for c, rule in rules.items() if c in raw.columns})


def type_corrections(raw: DataFrame) -> DataFrame:
    """Corrections with NaN measures as null."""
    return raw.select(
        "correction_id",
        "station_id",
        "date",
        nan_to_null("aqi").alias("aqi"),
        nan_to_null("co2_ppm").alias("co2_ppm"),
        "corrected_at",
        "reason",
    )


def counted(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, counted as they are read; query listeners get the number as metric ``<name>_rows_read``."""
    return rows.observe(f"{name}_rows_read", F.count(F.lit(1)).alias("rows_read"))


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings read with the declared schema and typed."""
    return type_readings(read_table(spark, data_dir, "air_quality"))


def typed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day weather read with the declared schema and typed."""
    return type_weather(read_table(spark, data_dir, "weather"))


def renewable_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share sheet, bound by column name, with numeric shares."""
    return type_renewables(read_table(spark, data_dir, "renewables"))


def typed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late corrections of station-day readings, NaN as null."""
    return type_corrections(read_table(spark, data_dir, "aq_corrections"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry as stored."""
    return read_table(spark, data_dir, "stations").select(
        "station_id",
        "station_name",
        "city",
        nan_to_null("lat").alias("lat"),
        nan_to_null("lon").alias("lon"),
        "installed_on",
        "status",
    )


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather API responses as stored."""
    configure(spark)
    return read_table(spark, data_dir, "weather_payloads")


def renewable_shares_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The share sheet from a CSV file with a header; columns are found by name and empty fields are null."""
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue="")
    missing = [c for c in ("line_no", "city", "renewable_share") if c not in rows.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return counted(type_renewables(rows.withColumn("line_no", F.col("line_no").cast("long"))), "renewables_csv")
