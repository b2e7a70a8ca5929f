"""Weather from the nearest station for station-days that have none.

Stations are paired through cells of a grid in space: a position becomes a point
on the globe's surface in kilometres, and two stations within the search radius
lie in the same or in neighbouring cells.  That holds at the poles and across the
date line, where grids of degrees fail.  Only stations are paired, never readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MAX_DISTANCE_KM = 50.0
MARGIN = 1.001
"""Cells are a little wider than the search radius, so that rounding cannot part two stations at the limit."""


def _cells(positions: DataFrame, size_km: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return positions.withColumns({k: F.floor(v * EARTH_RADIUS_KM / size_km) for k, v in axes.items()})


def _cells_around(positions: DataFrame, size_km: float) -> DataFrame:
    """Each position in its own cell and in the 26 around it."""
    near = _cells(positions, size_km)
    for axis in ("x", "y", "z"):
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return near


def meeting_places(stations: DataFrame, max_km: float) -> DataFrame:
    """Cells (x, y, z) in which each station_id meets all those at most ``max_km`` away that are at home there.

    Every station is at home in one cell; cells without any are left out.
    """
    placed = stations.where("station_id is not null and lat is not null and lon is not null").select("station_id", "lat", "lon")
    homes = _cells(placed, max_km * MARGIN).select("x", "y", "z", "station_id")
    lived_in = homes.select("x", "y", "z").distinct()
    guests = _cells_around(placed, max_km * MARGIN).join(lived_in, ["x", "y", "z"], "left_semi").select("x", "y", "z", "station_id")
    home = homes.withColumn("home", F.lit(True))
    return guests.join(home, ["x", "y", "z", "station_id"], "left").withColumn("home", F.coalesce("home", F.lit(False)))


def nearby_stations(receivers: DataFrame, donors: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """Pairs of different stations at most ``max_km`` apart: station_id, donor_station_id, distance_km.

    Both inputs carry station_id, lat and lon; stations without a position have no pairs.
    """
    placed = "station_id is not null and lat is not null and lon is not null"
    size = max_km * MARGIN
    near = _cells_around(receivers.where(placed).select("station_id", "lat", "lon"), size)
    far = _cells(
        donors.where(placed).select(F.col("station_id").alias("donor_station_id"), "lat", "lon"), size
    ).withColumnsRenamed({"lat": "donor_lat", "lon": "donor_lon"})
    lat, donor_lat = F.radians("lat"), F.radians("donor_lat")
    haversine = F.pow(F.sin((donor_lat - lat) / 2), 2) + F.cos(lat) * F.cos(donor_lat) * F.pow(
        F.sin((F.radians("donor_lon") - F.radians("lon")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    pairs = near.join(far, ["x", "y", "z"]).where("station_id != donor_station_id")
    return pairs.select("station_id", "donor_station_id", distance.alias("distance_km")).where(F.col("distance_km") <= max_km)


def nearest_weather(gaps: DataFrame, stations: DataFrame, weather: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """Per gap (station_id, date), the weather of the nearest station that measured a temperature that day.

    ``stations`` has one row per station_id with its position, ``weather`` one row per
    station_id and date.  Equal distances go to the smallest id; gaps without a donor
    give no row.
    """
    giving = weather.where("temp_c is not null and date is not null").select(
        F.col("station_id").alias("donor_station_id"), "date", "temp_c", "humidity", "precip_mm"
    )
    receivers = stations.join(gaps.select("station_id").distinct(), "station_id", "left_semi")
    offers = gaps.join(nearby_stations(receivers, stations, max_km), "station_id").join(giving, ["donor_station_id", "date"])
    columns = ["donor_station_id", "distance_km", "temp_c", "humidity", "precip_mm"]
    best = F.min_by(F.struct(*columns), F.struct("distance_km", "donor_station_id")).alias("best")
    return offers.groupBy("station_id", "date").agg(best).select("station_id", "date", "best.*")
