"""Station ids that were written in another way, traced back to the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def plain_id(station_id: str) -> Column:
    """The id without white space, hyphens and underscores, in capitals; null if nothing is left.

    Digits stay as they are: neighbouring numbers are other stations, not slips of the pen.
    """
    bare = F.regexp_replace(station_id, r"(?U)[\s_-]", "")
    return F.nullif(F.translate(bare, LETTERS, LETTERS.upper()), F.lit(""))


def id_repairs(readings: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Unregistered ids that are like registered ones: written_id, station_id (if it is like just one), n_candidates and uses.

    Ids meet by their plain form, so nothing is compared with every registered id.
    """
    registered = stations.where("station_id is not null").select("station_id").distinct()
    known = registered.groupBy(plain_id("station_id").alias("plain")).agg(F.count(F.lit(1)).alias("n_candidates"), F.min("station_id").alias("registered_id"))
    strange = lambda rows: rows.where("station_id is not null").join(registered, "station_id", "left_anti").groupBy("station_id")
    counts = strange(readings).agg(F.countDistinct("reading_id").alias("n_readings")).join(
        strange(weather).agg(F.count(F.lit(1)).alias("n_weather_rows")), "station_id", "full"
    )
    return counts.withColumn("plain", plain_id("station_id")).join(known, "plain").select(
        F.col("station_id").alias("written_id"),
        F.when(F.col("n_candidates") == 1, F.col("registered_id")).alias("station_id"),
        "n_candidates",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_readings", "n_weather_rows")),
    )


def repaired(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``rows`` under their repaired station_id, with the one that was written as ``written_station_id``."""
    sure = repairs.where("station_id is not null").select(F.col("written_id").alias("written_station_id"), F.col("station_id").alias("repaired_id"))
    joined = rows.withColumn("written_station_id", F.col("station_id")).join(sure, "written_station_id", "left")
    return joined.withColumn("station_id", F.coalesce("repaired_id", "station_id")).select(*rows.columns, "written_station_id")
