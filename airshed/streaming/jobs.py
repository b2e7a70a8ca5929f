"""Structured Streaming jobs: readings, first readings, lateness-bounded daily
AQI, API payloads, corrections, daily city KPIs and station outages.

Every job reads its input with ``readStream`` (file source, declared schema,
files picked up as they land), keeps its progress and operator state in a
checkpoint folder under the shared work root, and writes through an idempotent
sink (``streaming.tables``), so stopping and restarting a job neither loses
nor repeats rows.  ``trigger`` defaults to ``availableNow`` (process what has
landed, then stop); pass ``{"processingTime": "1 minute"}`` to keep running.

Each ``*(spark, data_dir)`` function runs its job over the tables of
``data_dir`` and returns the maintained table.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators import audits as A
from airshed.operators import enrich as E
from airshed.operators import kpis as K
from airshed.operators import upsert as U
from airshed.operators.dedup import join_null_safe, keep_first
from airshed.plans.online import PROVIDER_LIMIT
from airshed.plans.selection import first_readings
from airshed.session import configure, work_root
from airshed.sources import payloads as PL
from airshed.sources import tables
from airshed.sources.schemas import DECLARED
from airshed.streaming.tables import append_batch, read_batches

log = logging.getLogger("airshed")

DEFAULT_TRIGGER = {"availableNow": True}
LATE_AFTER_HOURS = 48
OUTAGE_HOURS = 48

TYPED_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("co2_ppm", T.DoubleType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("o3", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("aqi_text", T.StringType()),
        T.StructField("bad_date", T.BooleanType()),
        T.StructField("bad_aqi", T.BooleanType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("co2_ppm", T.DoubleType()),
        T.StructField("corrected_at", T.TimestampType()),
        T.StructField("correction_id", T.LongType()),
    ]
)
PAYLOAD_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
    ]
)


# Sources and running ------------------------------------------------------


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of input table ``name`` at ``path`` (a folder, or one Parquet file)."""
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(path)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of a job over a given source: rerunning it resumes from its checkpoint."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/streams/{job}/{tag}"


def run(writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream with its checkpoint and wait for it to finish its trigger."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
    query.awaitTermination()
    return query


# Typed readings ------------------------------------------------------------


def typed_readings_stream(spark: SparkSession, source: str, out: str, trigger=None, max_files: int | None = None):
    """Typed readings appended to ``out/rows``; replays dropped; bad rows to ``out/quarantine``.

    Replays are removed by a streaming ``dropDuplicates`` on reading_id, whose
    state (the ids seen) lives in the checkpointed state store, so a copy is
    dropped however far apart the deliveries arrive.
    """
    configure(spark)
    raw = read_stream(spark, source, "air_quality", max_files).dropDuplicates(["reading_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(tables.type_readings(batch), f"{out}/rows", batch_id)
        flagged = A.flag_bad_readings(batch).where(F.col("bad_date") | F.col("bad_aqi"))
        append_batch(flagged, f"{out}/quarantine", batch_id)
        batch.unpersist()

    return run(raw.writeStream.foreachBatch(write), f"{out}/_checkpoint", trigger)


def stream_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, replay-free readings ingested as a stream; the appended table."""
    source = tables.table_path(data_dir, "air_quality")
    out = job_dir(spark, "typed_readings", source)
    typed_readings_stream(spark, source, out)
    return read_batches(spark, f"{out}/rows", TYPED_READINGS_SCHEMA)


# First reading per station-day ---------------------------------------------


def first_readings_stream(spark: SparkSession, source: str, out: str, trigger=None, max_files: int | None = None) -> DataFrame:
    """The first-arrived reading per station-day, over all batches so far.

    Each batch appends the first reading of every station-day it holds to
    ``out/firsts``; the smallest reading_id among them counts.  Batches may come in
    any order, and late readings need no state.
    """
    configure(spark)
    typed = tables.type_readings(read_stream(spark, source, "air_quality", max_files))
    write = lambda batch, batch_id: append_batch(first_readings(batch), f"{out}/firsts", batch_id)
    run(typed.writeStream.foreachBatch(write), f"{out}/_checkpoint", trigger)
    return first_readings(read_batches(spark, f"{out}/firsts", TYPED_READINGS_SCHEMA))


def stream_first_reading_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reading per station-day maintained while readings stream in."""
    source = tables.table_path(data_dir, "air_quality")
    return first_readings_stream(spark, source, job_dir(spark, "first_readings", source))


# Daily AQI with a lateness bound --------------------------------------------

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("aqi", T.DoubleType()),
    ]
)


def daily_aqi_stream(
    spark: SparkSession,
    source: str,
    out: str,
    trigger=None,
    max_files: int | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> DataFrame:
    """Per station-day AQI over readings received within ``late_after_hours`` of the day's end.

    Each reading is accepted or dropped by its own received_at, and accepted
    ones are appended to ``out/accepted``.  The stream holds no state, so no day
    has to be released, and batches may come in any order or be replayed.
    Dropped readings are counted and logged for each batch.
    """
    configure(spark)
    typed = tables.type_readings(read_stream(spark, source, "air_quality", max_files))
    keyed = typed.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    deadline = (F.unix_date("date").cast("long") + 1) * 86_400_000 + late_after_hours * 3_600_000
    marked = keyed.withColumn("late", F.unix_millis("received_at") > deadline)

    def accept(batch: DataFrame, batch_id: int) -> None:
        late = Observation()
        counted = batch.observe(late, F.count(F.when(F.col("late"), 1)).alias("dropped"))
        append_batch(counted.where(~F.col("late")).select(*ACCEPTED_SCHEMA.fieldNames()), f"{out}/accepted", batch_id)
        log.info({"event": "late_readings_dropped", "batch": batch_id, "count": late.get["dropped"]})

    run(marked.writeStream.foreachBatch(accept), f"{out}/_checkpoint", trigger)
    return daily_aqi(read_batches(spark, f"{out}/accepted", ACCEPTED_SCHEMA))


def daily_aqi(accepted: DataFrame) -> DataFrame:
    """Daily AQI per station over accepted readings, each counted once."""
    once = accepted.groupBy("reading_id").agg(*(F.first(c).alias(c) for c in ("station_id", "date", "aqi")))
    return once.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("aqi").alias("mean_aqi"), F.min("reading_id").alias("first_reading_id")
    )


def stream_station_day_aqi_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-station daily AQI accepting readings up to 48 hours after the day ends."""
    source = tables.table_path(data_dir, "air_quality")
    return daily_aqi_stream(spark, source, job_dir(spark, "daily_aqi", source))


# API payloads ---------------------------------------------------------------


def payload_weather_stream(
    spark: SparkSession, source: str, out: str, trigger=None, max_files: int | None = None, max_records: int | None = None
):
    """Weather rows parsed from responses as they land, appended to ``out/rows``.

    Parsing is stateless per response, so a replayed batch rewrites its own
    partition with the same rows; per-batch counts of responses without
    records are gathered with ``observe``.
    """
    configure(spark)
    raw = read_stream(spark, source, "weather_payloads", max_files)
    listed = PL.with_record_list(raw).observe(
        "payload_shapes",
        F.count(F.when(F.col("shape") == PL.SHAPE_MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("shape") == PL.SHAPE_NO_RECORDS, 1)).alias("without_records"),
    )
    rows = PL.weather_from_listed(listed, max_records)
    query = run(
        rows.writeStream.foreachBatch(lambda b, i: append_batch(b, f"{out}/rows", i)), f"{out}/_checkpoint", trigger
    )
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get("payload_shapes")
        if metrics is not None:
            log.info({"event": "payloads_skipped", "batch": progress.batchId, **metrics.asDict()})
    return query


def stream_weather_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows from landed API responses, ingested as a stream."""
    source = tables.table_path(data_dir, "weather_payloads")
    out = job_dir(spark, "payload_weather", source)
    payload_weather_stream(spark, source, out, max_records=PROVIDER_LIMIT)
    return read_batches(spark, f"{out}/rows", PAYLOAD_WEATHER_SCHEMA)


# Corrections ----------------------------------------------------------------


def corrections_stream(
    spark: SparkSession, target: DataFrame, source: str, out: str, trigger=None, max_files: int | None = None
) -> DataFrame:
    """``target`` (station_id, date, aqi, co2_ppm) with the corrections streamed so far.

    Each batch appends its newest correction of every station-day to
    ``out/corrections``; the newest of all by (corrected_at, correction_id) counts, so
    batches can arrive in any order or be replayed.
    """
    configure(spark)
    typed = tables.type_corrections(read_stream(spark, source, "aq_corrections", max_files))
    write = lambda batch, batch_id: append_batch(U.latest_corrections(batch), f"{out}/corrections", batch_id)
    run(typed.writeStream.foreachBatch(write), f"{out}/_checkpoint", trigger)
    return U.upsert(target, read_batches(spark, f"{out}/corrections", CORRECTIONS_SCHEMA))


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections applied to the station-day air-quality table as they stream in."""
    source = tables.table_path(data_dir, "aq_corrections")
    target = first_readings(tables.typed_readings(spark, data_dir))
    return corrections_stream(spark, target, source, job_dir(spark, "corrections", source))


# Daily city KPIs --------------------------------------------------------------


def daily_city_stream(
    spark: SparkSession, source: str, weather: DataFrame, out: str, trigger=None, max_files: int | None = None
) -> DataFrame:
    """The daily city KPIs over all readings streamed so far.

    Daily means use each station-day's first reading and its city from the first
    weather row of that key (weather as it stands); the imputation medians do not
    enter them.  The stream keeps the first readings, a small share of all rows, and
    the KPIs follow from them, so late readings revise days and rolling values.
    """
    firsts = first_readings_stream(spark, source, out, trigger, max_files)
    city_of = keep_first(weather, E.KEYS, ["weather_id"], ["city"])
    return K.daily_city(join_null_safe(firsts, city_of, E.KEYS, "left").withColumn("city", F.coalesce("city", F.lit(E.UNKNOWN_CITY))))


def stream_daily_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily city KPIs kept current as readings stream in."""
    source = tables.table_path(data_dir, "air_quality")
    return daily_city_stream(spark, source, tables.typed_weather(spark, data_dir), job_dir(spark, "daily_city", source))


# Station outages --------------------------------------------------------------

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("day", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
    ]
)


def outages_stream(
    spark: SparkSession, source: str, out: str, trigger=None, max_files: int | None = None, silent_hours: int = OUTAGE_HOURS
) -> DataFrame:
    """Spans in which a station was silent for more than ``silent_hours`` (24 or more), open ones included.

    Within a day of arrival no such span can begin and end, so each batch appends only
    the first and last arrival of every station and day to ``out/arrivals``.  Station
    ids count without case and surrounding white space.
    """
    configure(spark)
    raw = read_stream(spark, source, "air_quality", max_files)
    named = F.translate(F.regexp_replace("station_id", r"^\s+|\s+$", ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    day = F.floor(F.unix_seconds("received_at") / 86_400)
    edges = lambda rows, first, last: rows.groupBy("station_id", "day").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    arrivals = raw.select(F.nullif(named, F.lit("")).alias("station_id"), day.alias("day"), "received_at")
    write = lambda batch, batch_id: append_batch(edges(batch, "received_at", "received_at"), f"{out}/arrivals", batch_id)
    run(arrivals.writeStream.foreachBatch(write), f"{out}/_checkpoint", trigger)
    return outages(edges(read_batches(spark, f"{out}/arrivals", ARRIVALS_SCHEMA), "first", "last"), silent_hours)


def outages(days: DataFrame, silent_hours: int) -> DataFrame:
    """Outages from the first and last arrival of each station and day; rows without a station only tell the time."""
    now = days.agg(F.max("last").alias("now"))
    after = F.lead("first").over(Window.partitionBy("station_id").orderBy("day"))
    spans = days.where("station_id is not null").withColumn("resumed_at", after).join(F.broadcast(now))
    alert = F.timestamp_micros(F.unix_micros("last") + silent_hours * 3_600_000_000)
    silent = spans.withColumn("alert_at", alert).where(F.coalesce("resumed_at", "now") > F.col("alert_at"))
    return silent.select("station_id", F.col("last").alias("silent_since"), "alert_at", "resumed_at")


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of more than 48 hours, raised and closed as readings stream in."""
    source = tables.table_path(data_dir, "air_quality")
    return outages_stream(spark, source, job_dir(spark, "outages", source))
