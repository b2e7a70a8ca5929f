"""Readings meet API weather while both stream in.

One stream takes both inputs.  Each batch is appended to ``out/arrived``, and its rows are
matched with everything that has arrived so far, whichever side came first.  A pair is
thus found in exactly one batch, the later one of its two rows, and a replayed batch
finds the same pairs again.  Waiting rows lie in the shared folder, not in executors'
memory, and a batch reads only those near its own times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.session import configure
from airshed.sources import payloads as PL
from airshed.sources import tables
from airshed.streaming.jobs import job_dir, read_stream, run
from airshed.streaming.tables import BATCH_COLUMN, append_batch, read_batches

APART_DAYS = 14

READING = {"reading_id": T.LongType(), "station_id": T.StringType(), "date": T.DateType(), "aqi": T.DoubleType()}
WEATHER = {
    "payload_id": T.LongType(),
    "pos": T.IntegerType(),
    "temp_c": T.DoubleType(),
    "humidity": T.DoubleType(),
    "precip_mm": T.DoubleType(),
}
ARRIVAL = {"at": T.TimestampType(), "is_reading": T.BooleanType(), BATCH_COLUMN: T.LongType()}
PAIRS_SCHEMA = T.StructType([T.StructField(*column) for column in (READING | WEATHER).items()])
ARRIVED_SCHEMA = T.StructType([T.StructField(*column) for column in (READING | WEATHER | ARRIVAL).items()])


def pairs_stream(
    spark: SparkSession, readings: str, responses: str, out: str, trigger=None, max_files: int | None = None, apart_days: int = APART_DAYS
) -> None:
    """Match readings with weather of their station and day that was fetched within ``apart_days`` of their arrival."""
    configure(spark)
    typed = tables.type_readings(read_stream(spark, readings, "air_quality", max_files))
    weather = PL.dated_weather(read_stream(spark, responses, "weather_payloads", max_files))
    both = typed.select(*READING, F.col("received_at").alias("at"), F.lit(True).alias("is_reading")).unionByName(
        weather.select("station_id", "date", *WEATHER, F.col("fetched_at").alias("at"), F.lit(False).alias("is_reading")), allowMissingColumns=True
    )

    def match(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        append_batch(batch, f"{out}/arrived", batch_id)
        arrived = read_batches(session, f"{out}/arrived", ARRIVED_SCHEMA).where(F.col(BATCH_COLUMN) <= batch_id)
        new = F.col(BATCH_COLUMN) == batch_id
        first, last = arrived.where(new).agg(F.min("at"), F.max("at")).first()
        reach = F.make_dt_interval(F.lit(apart_days))
        near = arrived.where(F.col("at").between(F.lit(first) - reach, F.lit(last) + reach))
        found = _pairs(near.where(new), near, apart_days).unionByName(_pairs(near.where(~new), near.where(new), apart_days))
        append_batch(found, f"{out}/pairs", batch_id)

    run(both.writeStream.foreachBatch(match), f"{out}/_checkpoint", trigger)


def _pairs(readings: DataFrame, weather: DataFrame, apart_days: int) -> DataFrame:
    r, w = readings.where("is_reading").alias("r"), weather.where("not is_reading").alias("w")
    apart = F.abs(F.unix_micros("r.at") - F.unix_micros("w.at")) <= apart_days * 86_400_000_000
    same = (F.col("r.station_id") == F.col("w.station_id")) & (F.col("r.date") == F.col("w.date"))
    return r.join(w, same & apart).select(*(f"r.{c}" for c in READING), *(f"w.{c}" for c in WEATHER))


def paired_readings(spark: SparkSession, out: str, ended: bool = False, apart_days: int = APART_DAYS) -> DataFrame:
    """All pairs so far, and the readings that no weather can reach any more, with nulls.

    A reading is released once both inputs have come ``apart_days`` past its arrival, and
    at the latest when both have ``ended``.  If weather turns up for it after all, the pair
    takes the place of the released row.
    """
    pairs = read_batches(spark, f"{out}/pairs", PAIRS_SCHEMA).dropDuplicates(["reading_id", "payload_id", "pos"])
    arrived = read_batches(spark, f"{out}/arrived", ARRIVED_SCHEMA)
    readings = arrived.where("is_reading")
    if not ended:
        newest = arrived.agg(*(F.max(F.when(F.col("is_reading") == side, F.col("at"))).alias(name) for name, side in (("r", True), ("w", False))))
        reached = newest.select(F.when(F.col("r").isNotNull() & F.col("w").isNotNull(), F.least("r", "w")).alias("reached"))
        readings = readings.join(F.broadcast(reached), F.col("at") + F.make_dt_interval(F.lit(apart_days)) < F.col("reached"))
    alone = readings.dropDuplicates(["reading_id"]).join(pairs.select("reading_id"), "reading_id", "left_anti")
    return pairs.unionByName(alone.select(*PAIRS_SCHEMA.fieldNames()))


def stream_readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to API weather as both stream in; readings without weather come at the end."""
    readings, responses = (tables.table_path(data_dir, name) for name in ("air_quality", "weather_payloads"))
    out = job_dir(spark, "readings_with_weather", readings)
    pairs_stream(spark, readings, responses, out)
    return paired_readings(spark, out, ended=True)
