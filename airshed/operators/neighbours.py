"""How closely the daily values of nearby stations follow each other.

Daily values go to the grid cells in which stations meet.  The days of a pair are
joined and summed up within one cell's task, so what is shuffled grows with the
stations' days and with the pairs, but not with the days of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.nearest import MAX_DISTANCE_KM, meeting_places, nearby_stations
from airshed.session import spread


def nearby_correlations(days: DataFrame, stations: DataFrame, value: str, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """Pairs of stations at most ``max_km`` apart: distance_km, common days and the correlation of ``value`` on them.

    ``days`` has one row per station_id and date, ``stations`` one per station_id.  The
    correlation is null with fewer than two common days or if either side is constant.
    """
    known = days.where(F.col("date").isNotNull() & F.col(value).isNotNull())
    placed = stations.join(known.select("station_id").distinct(), "station_id", "left_semi")
    pairs = nearby_stations(placed, placed, max_km).where("station_id < donor_station_id")
    pairs = pairs.withColumnsRenamed({"station_id": "station_a", "donor_station_id": "station_b"})
    cell = ["x", "y", "z"]
    met = spread(known.join(meeting_places(placed, max_km), "station_id"), known.count(), *cell)
    entry = F.struct("station_id", F.col(value).alias("value"))
    same_day = met.groupBy(*cell, "date").agg(F.collect_list(entry).alias("all"), F.collect_list(F.when(F.col("home"), entry)).alias("home"))
    both = same_day.select(*cell, F.explode("home").alias("b"), "all").select(*cell, "b", F.explode("all").alias("a")).where("a.station_id < b.station_id")
    both = both.select(*cell, F.col("a.station_id").alias("station_a"), F.col("b.station_id").alias("station_b"), F.col("a.value").alias("a"), F.col("b.value").alias("b"))
    moments = both.groupBy(*cell, "station_a", "station_b").agg(
        F.count(F.lit(1)).alias("n_days"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"),
        F.covar_pop("a", "b").alias("together"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
    )
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("together", "apart")))
    return pairs.join(moments, ["station_a", "station_b"]).select("station_a", "station_b", "distance_km", "n_days", F.when(F.col("varies"), bounded).alias("correlation"))
