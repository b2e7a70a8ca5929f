"""History of the station registry, and where a station stood on a given day.

A registration is valid from its day until the day before the station's next one.  A
station has few registrations, so a reading finds its own by an equality on the
station and two bounds on the day, and no two registrations match one reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.enrich import UNKNOWN_CITY

PLACE = ["city", "lat", "lon"]


def registry_history(stations: DataFrame) -> DataFrame:
    """Registrations that count: station_id, installed_on (first valid day), last_day (null if still valid), city, lat, lon.

    Of several registrations on one day the first by name, city and position counts, nulls last.
    """
    rank = F.struct(*(x for c in ["station_name", *PLACE] for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    daily = stations.groupBy("station_id", "installed_on").agg(F.min_by(F.struct(*PLACE), rank).alias("place"))
    after = F.lead("installed_on").over(Window.partitionBy("station_id").orderBy("installed_on"))
    return daily.select("station_id", "installed_on", F.date_sub(after, 1).alias("last_day"), "place.*")


def placed_readings(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct reading with the registration of its station that was valid on its day; unplaced ones stay."""
    once = readings.groupBy("reading_id").agg(*(F.first(c).alias(c) for c in ("station_id", "date")))
    r, h = once.alias("r"), history.alias("h")
    valid = (F.col("r.date") >= F.col("h.installed_on")) & (F.col("h.last_day").isNull() | (F.col("r.date") <= F.col("h.last_day")))
    found = r.join(h, (F.col("r.station_id") == F.col("h.station_id")) & valid, "left")
    return found.select("r.*", "h.installed_on", F.coalesce("h.city", F.lit(UNKNOWN_CITY)).alias("city"), "h.lat", "h.lon")
