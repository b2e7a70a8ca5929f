"""Incremental refresh of the main job as readings and weather land.

A file stream tracks which reading files are new.  Each of its batches appends the row
count and first reading of every station-day it holds, so readings, the largest input,
are read once ever.  A refresh then recomputes medians, enrichment and KPIs over all
station-days and all weather: medians cover all input, not only new rows.

Outputs of a refresh go to folders of their own.  The final dataset is written last, as
one partition that appears at once, and readers take the newest one.  A refresh stopped
midway leaves nothing visible, and the next one redoes its outputs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators import enrich as E
from airshed.operators import kpis as K
from airshed.plans.batch import write_kpis
from airshed.session import checkpoint
from airshed.sources import tables
from airshed.streaming.jobs import TYPED_READINGS_SCHEMA, job_dir, read_stream, run
from airshed.streaming.tables import BATCH_COLUMN, append_batch, read_batches

MEASURES = ["reading_id", *E.READING_MEASURES]
DAYS_SCHEMA = T.StructType([*(TYPED_READINGS_SCHEMA[c] for c in [*E.KEYS, *MEASURES]), T.StructField("n_r", T.LongType())])


def _station_days(rows: DataFrame) -> DataFrame:
    """Per station-day, the rows counted in ``n_r`` and the first reading."""
    first = F.min_by(F.struct(*MEASURES), "reading_id").alias("first")
    return rows.groupBy(*E.KEYS).agg(F.sum("n_r").alias("n_r"), first).select(*E.KEYS, "first.*", "n_r")


def refresh(spark: SparkSession, readings_path: str, weather: DataFrame, shares: DataFrame, out: str, max_files: int | None = None) -> DataFrame:
    """Take in new files at ``readings_path`` and bring all outputs in ``out`` up to date; returns the final dataset."""
    typed = tables.type_readings(read_stream(spark, readings_path, "air_quality", max_files)).withColumn("n_r", F.lit(1))
    write = lambda batch, batch_id: append_batch(_station_days(batch), f"{out}/reading_days", batch_id)
    run(typed.writeStream.foreachBatch(write), f"{out}/_checkpoint")

    days = checkpoint(_station_days(read_batches(spark, f"{out}/reading_days", DAYS_SCHEMA)))
    enriched = checkpoint(E.enrich_days(days.drop("reading_id"), weather, shares))
    number = time.time_ns()
    kpis, _ = write_kpis(enriched, f"{out}/runs/{number}")
    append_batch(K.attach_daily(enriched, kpis["daily_city"]), f"{out}/final", number)
    return current_final(spark, out)


def current_final(spark: SparkSession, out: str) -> DataFrame:
    """The final dataset of the last finished refresh."""
    runs = spark.read.parquet(f"{out}/final")
    newest = runs.agg(F.max(BATCH_COLUMN)).first()[0]
    return runs.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def incremental_final_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the incremental job over ``data_dir`` up to date; its final dataset."""
    source = tables.table_path(data_dir, "air_quality")
    weather, shares = tables.typed_weather(spark, data_dir), tables.renewable_shares(spark, data_dir)
    return refresh(spark, source, weather, shares, job_dir(spark, "incremental", source))
