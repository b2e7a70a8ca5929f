"""Jobs over a data folder: typed inputs, enrichment and the KPI tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the data
folder holds ``air_quality``, ``weather`` and ``renewables`` (and the other
inputs) as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import enrich as E
from airshed.operators import kpis as K
from airshed.sources import tables


def inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed readings, typed weather and numeric shares."""
    return (
        tables.typed_readings(spark, data_dir),
        tables.typed_weather(spark, data_dir),
        tables.renewable_shares(spark, data_dir),
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with the declared schema, typed: day, numeric AQI, NaN as null."""
    return tables.counted(tables.typed_readings(spark, data_dir), "air_quality")


def typed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day weather with the declared schema, typed: day, NaN as null."""
    return tables.typed_weather(spark, data_dir)


def renewable_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share sheet bound by column name, share as a number (never rescaled)."""
    return tables.counted(tables.renewable_shares(spark, data_dir), "renewables")


def joined_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact imputation medians over all joined rows before deduplication."""
    return E.joined_medians(*inputs(spark, data_dir))


def approx_joined_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputation medians that are values of the joined rows (the lower middle ones)."""
    return E.approx_joined_medians(*inputs(spark, data_dir))


def enriched_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to weather and shares, imputed, one row per station-day."""
    return E.enrich(*inputs(spark, data_dir))


def enriched_from_sources(readings: DataFrame, weather: DataFrame, shares: DataFrame) -> DataFrame:
    """Enrich raw sources whose optional columns may be missing, carrying unknown columns along."""
    return E.enrich_sources(*(tables.type_known(source) for source in (readings, weather, shares)))


def enriched_with_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """As enriched_station_days, filled with values that occur in the joined rows."""
    readings, weather, shares = inputs(spark, data_dir)
    medians = E.approx_joined_medians(readings, weather, shares)
    return E.enrich(readings, weather, shares, medians=medians)


def daily_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AQI and CO2 per city-day with the seven-row rolling CO2 mean and change.

    Daily means read only city, date, AQI and CO2, so the imputation is skipped.
    """
    return K.daily_city(E.enrich(*inputs(spark, data_dir), fill_gaps=False))


def aqi_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days per city and AQI category (imputation skipped: buckets read AQI only)."""
    return K.aqi_categories(E.enrich(*inputs(spark, data_dir), fill_gaps=False))


def clean_energy_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: latest daily mean AQI, share and the alignment flag."""
    enriched = enriched_station_days(spark, data_dir)
    return K.alignment(K.daily_city(enriched), enriched)


def daily_alignment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment flag for every city and day."""
    enriched = enriched_station_days(spark, data_dir)
    return K.daily_alignment(K.daily_city(enriched), enriched)
