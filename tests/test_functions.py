"""Column expressions: text typing, unit conversion and labels."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from airshed.functions import aqi_bucket, alignment_flag, celsius_to_fahrenheit, parse_day, parse_decimal, parse_list


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_decimal(spark):
    values = ["1e2", " 42 ", "0.45e2", "-1", "999", "bad", "NaN", "1,000", "12d", "", "  ", None, "N/A", "ERR", "+3.5"]
    expected = [100.0, 42.0, 45.0, -1.0, 999.0, None, None, None, None, None, None, None, None, None, 3.5]
    assert _eval(spark, values, parse_decimal) == expected


def test_parse_day(spark):
    values = [
        "2025-01-01T23:30:00-06:00",
        "2025-01-01 10:00:00",
        " 2024-03-05T01:02:03Z ",
        "2024-03-05",
        "2025-02-30",
        "2025-02-30T08:15:00Z",
        "2024-13-02 10:00:00",
        "0000-00-00",
        "unknown",
        "--",
        "",
        None,
        "2024-03-05T01:02",
    ]
    d = dt.date
    expected = [d(2025, 1, 1), d(2025, 1, 1), d(2024, 3, 5), d(2024, 3, 5)] + [None] * 9
    assert _eval(spark, values, parse_day) == expected


def test_celsius_to_fahrenheit_boundaries(spark):
    values = [-40.0, 37.0, 0.25, 1.25, None, float("nan")]
    assert _eval(spark, values, celsius_to_fahrenheit, "double") == [-40.0, 98.6, 32.5, 34.2, None, None]


def test_celsius_to_fahrenheit_matches_python_round(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-50, 50), 2) for _ in range(3000)] + [x / 100 for x in range(-5000, 5001, 7)]
    got = _eval(spark, values, celsius_to_fahrenheit, "double")
    assert got == [round(v * 9 / 5 + 32, 1) for v in values]


def test_aqi_bucket(spark):
    values = [-1.0, 50.0, 50.1, 100.0, 100.1, 150.0, 150.1, None]
    expected = ["Good", "Good", "Moderate", "Moderate", "Unhealthy for SG", "Unhealthy for SG", "Unhealthy+", "Unhealthy+"]
    assert _eval(spark, values, aqi_bucket, "double") == expected


def test_alignment_flag(spark):
    rows = [(0.5, 100.0), (0.49, 100.0), (0.5, 100.1), (None, 10.0), (0.9, None)]
    df = spark.createDataFrame(rows, "s double, a double")
    got = [r[0] for r in df.select(alignment_flag("s", "a")).collect()]
    assert got == ["Aligned"] + ["Needs Improvement"] * 4


def test_parse_list():
    assert parse_list(" ST1 , ,ST2,") == ["ST1", "ST2"]
    assert parse_list("") == []
    assert parse_list(None) == []
