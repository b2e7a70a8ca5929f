"""The latest weather known when a reading arrived.

Readings and weather rows of a station are laid on one time line, cut into slices so
that no station, however busy, is one task's work.  Each slice begins with the last
weather row of the slices before it, which takes one row for each station and slice.
No join pairs readings with weather rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import spread

KNOWN = ["fetched_at", "payload_id", "date", "pos", "temp_c", "humidity", "precip_mm"]
"""A weather row; the greatest by these columns, in this order, is the latest."""
SLICE_HOURS = 24


def known_weather(readings: DataFrame, weather: DataFrame, slice_hours: int = SLICE_HOURS) -> DataFrame:
    """Each distinct reading with the latest row of ``weather`` fetched at or before its ``received_at``.

    ``weather`` has the station's id and the columns KNOWN.  Rows with equal reading_id
    are copies.  A reading without a station, without a time or with no earlier weather
    stays, with nulls.
    """
    place = lambda at: F.floor(F.unix_seconds(at) / (slice_hours * 3600)).alias("slice")
    keys = ["station_id", "slice"]
    news = weather.where("station_id is not null and fetched_at is not null").select(
        "station_id", place("fetched_at"), F.col("fetched_at").alias("at"), F.struct(*KNOWN).alias("weather")
    )
    arrived = readings.select("station_id", place("received_at"), F.col("received_at").alias("at"), "reading_id", F.lit(True).alias("asks"))

    last = news.groupBy(keys).agg(F.max("weather").alias("weather"))
    slices = arrived.where("station_id is not null").select(*keys, "asks").distinct()
    before = Window.partitionBy("station_id").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = slices.unionByName(last, allowMissingColumns=True).withColumn("weather", F.max("weather").over(before))
    carried = carried.where("asks and weather is not null").drop("asks")

    # Carried rows have no time of their own and so come first.
    line = arrived.unionByName(news, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    line = spread(line, readings.count() + weather.count(), *keys)
    so_far = Window.partitionBy(keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("weather", F.max("weather").over(so_far)).where("asks").dropDuplicates([*keys, "reading_id"])
    return found.select("reading_id", "station_id", F.col("at").alias("received_at"), *(F.col(f"weather.{c}").alias(c) for c in KNOWN))
