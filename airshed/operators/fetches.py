"""Days that a weather provider was asked for and never answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unanswered_days(windows: DataFrame) -> DataFrame:
    """Runs of consecutive days per provider that were asked for but are in no usable response.

    ``windows`` has provider, window_start, window_end, fetched_at and usable for each
    response; a window that ends before it starts asks for nothing.
    """
    asked = windows.where("window_start <= window_end").withColumn("day", F.explode(F.sequence("window_start", "window_end")))
    days = asked.groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("asked"),
        F.count_if(F.col("day") == F.col("window_start")).alias("begun"),
        F.max("usable").alias("answered"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    # Within a run, the day number and the place in the provider's list of open days rise together.
    place = F.row_number().over(Window.partitionBy("provider").orderBy("day"))
    runs = days.where("not answered").withColumn("run", F.unix_date("day") - place).groupBy("provider", "run")
    # A response that asks for a day of the run asks for its first one or begins on a later one.
    attempts = F.min_by("asked", "day") - F.min_by("begun", "day") + F.sum("begun")
    return runs.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        attempts.alias("n_attempts"),
        F.max("last_attempt_at").alias("last_attempt_at"),
    ).drop("run")
