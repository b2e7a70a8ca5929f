"""Small hand-built inputs with duplicates, gaps, unmatched keys and bad text.

The rows are made up for the tests; expected values are derived by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from airshed.sources import schemas
from airshed.sources.tables import type_readings, type_renewables, type_weather

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def raw_readings(spark: SparkSession, rows):
    """rows: (reading_id, station_id, date_text, aqi_text, co2_ppm)."""
    full = [(rid, sid, d, a, co2, None, None, None, T0) for rid, sid, d, a, co2 in rows]
    return spark.createDataFrame(full, schemas.AIR_QUALITY)


def raw_weather(spark: SparkSession, rows):
    """rows: (weather_id, station_id, city, date_text, temp_c, humidity, precip_mm)."""
    full = [(wid, sid, city, None, None, d, t, None, h, p) for wid, sid, city, d, t, h, p in rows]
    return spark.createDataFrame(full, schemas.WEATHER)


def raw_shares(spark: SparkSession, rows):
    return spark.createDataFrame(rows, schemas.RENEWABLES)


def duplicates_case(spark: SparkSession):
    """Duplicate readings and weather, a bad AQI, an unmatched reading and an unmatched weather row."""
    readings = raw_readings(
        spark,
        [
            (1, "A", "2025-03-01", "50", 400.0),
            (2, "A", "2025-03-01", "999", 999.0),
            (3, "B", "2025-03-01", "100", 410.0),
            (4, "A", "2025-03-02", "bad", None),
            (5, "A", "2025-03-10", "100", 420.0),
            (6, "C", "2025-03-01", "150", 430.0),
            (7, "D", "2025-03-01", "151", 440.0),
        ],
    )
    weather = raw_weather(
        spark,
        [
            (1, "A", "Alpha", "2025-03-01", 10.0, 40.0, 0.0),
            (2, "A", "Alpha", "2025-03-01", 30.0, 44.0, 2.0),
            (3, "B", "Alpha", "2025-03-01", None, 50.0, 1.0),
            (4, "A", "Alpha", "2025-03-02", 0.0, None, 0.0),
            (5, "A", "Alpha", "2025-03-10", 12.0, 70.0, 3.0),
            (6, "D", "Beta", "2025-03-01", 14.0, 80.0, 4.0),
            (7, "Z", "Gamma", "2025-03-01", 99.0, 99.0, 9.0),
        ],
    )
    shares = raw_shares(spark, [(2, "Alpha", "0.5"), (3, "Beta", "0.9"), (4, "Gamma", "0.95")])
    return type_readings(readings), type_weather(weather), type_renewables(shares)


def seven_days_case(spark: SparkSession, extra: bool = False):
    """One station in one city over seven clean days (two more with ``extra``)."""
    days = [(f"2025-01-0{i}", 50 + 10 * (i - 1), 400 + 2 * (i - 1)) for i in range(1, 8)]
    if extra:
        days += [("2025-01-08", 90, 414), ("2025-01-20", 80, 416)]
    readings = raw_readings(spark, [(i + 1, "S1", d, str(a), float(c)) for i, (d, a, c) in enumerate(days)])
    weather = raw_weather(spark, [(i + 1, "S1", "TestCity", d, 10.0, 50.0, 0.0) for i, (d, _, _) in enumerate(days)])
    shares = raw_shares(spark, [(2, "TestCity", "0.6")])
    return type_readings(readings), type_weather(weather), type_renewables(shares)
