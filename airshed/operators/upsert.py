"""Idempotent upserts: late corrections into station-day air quality, API records into station-day weather.

The merge keeps, per ``(station_id, date)``, the correction that is newest by
``(corrected_at, correction_id)``.  Taking that maximum is commutative,
associative and idempotent, so applying the same corrections again, in
several batches or in any order, yields the same table.  The merged table
keeps the winning correction's ordering columns, so a later batch can be
merged into it without rereading earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["station_id", "date"]
SOURCE_CORRECTION = "correction"
SOURCE_READING = "reading"
MERGED_COLUMNS = ["station_id", "date", "aqi", "co2_ppm", "source"]


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per key, the newest correction (null measures kept), with its ordering columns."""
    order = F.struct("corrected_at", "correction_id")
    return corrections.groupBy(*KEYS).agg(
        F.max_by(F.struct("aqi", "co2_ppm", "corrected_at", "correction_id"), order).alias("c")
    ).select(*KEYS, "c.aqi", "c.co2_ppm", "c.corrected_at", "c.correction_id")


def merge_corrections(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of corrections into the per-key winners (same columns as latest_corrections)."""
    cols = [*KEYS, "aqi", "co2_ppm", "corrected_at", "correction_id"]
    return latest_corrections(state.select(*cols).unionByName(batch.select(*cols)))


def apply_corrections(target: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per key of the target or the corrections; a correction replaces the reading.

    Keys match as exact text.  Target rows with a null key match nothing and
    stay as they are.
    """
    t = target.select(*KEYS, F.col("aqi").alias("_t_aqi"), F.col("co2_ppm").alias("_t_co2"))
    w = winners.select(*KEYS, F.col("aqi").alias("_c_aqi"), F.col("co2_ppm").alias("_c_co2"), F.lit(True).alias("_hit"))
    out = t.join(w, KEYS, "full_outer")
    hit = F.col("_hit").isNotNull()
    return out.select(
        *KEYS,
        F.when(hit, F.col("_c_aqi")).otherwise(F.col("_t_aqi")).alias("aqi"),
        F.when(hit, F.col("_c_co2")).otherwise(F.col("_t_co2")).alias("co2_ppm"),
        F.when(hit, F.lit(SOURCE_CORRECTION)).otherwise(F.lit(SOURCE_READING)).alias("source"),
    )


def upsert(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Target station-days with the newest correction of each key applied."""
    return apply_corrections(target, latest_corrections(corrections))


API_ORDER = ["fetched_at", "payload_id", "pos"]
WEATHER_MEASURES = ["city", "lat", "lon", "temp_c", "temp_f", "humidity", "precip_mm"]


def merge_weather(table: DataFrame, records: DataFrame) -> DataFrame:
    """Station-day weather in which the latest API record of a day replaces its whole row.

    Both inputs carry the keys, WEATHER_MEASURES, ``source`` and API_ORDER, null in
    stored rows; so does the result, which later batches can be merged into.  Repeated
    or reordered batches give the same table.  Rows with a null key match nothing and
    stay as they are.
    """
    columns = [*WEATHER_MEASURES, "source", *API_ORDER]
    keyed = F.col("station_id").isNotNull() & F.col("date").isNotNull()
    both = table.where(keyed).select(*KEYS, *columns).unionByName(records.where(keyed).select(*KEYS, *columns))
    latest = both.groupBy(*KEYS).agg(F.max_by(F.struct(*columns), F.struct(*API_ORDER)).alias("row"))
    return latest.select(*KEYS, "row.*").unionByName(table.where(~keyed).select(*KEYS, *columns))
