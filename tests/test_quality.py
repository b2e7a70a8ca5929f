"""Calendars, gaps, audits, filters and the corrections upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airshed.operators import audits as A
from airshed.operators import calendar as C
from airshed.operators import filters as FL
from airshed.operators import upsert as U
from airshed.plans.selection import first_readings
from tests.fixtures import duplicates_case

D = dt.date


def _stations(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "station_id string")


def test_spine_and_gaps(spark):
    _, weather, _ = duplicates_case(spark)
    spine = [r[0] for r in C.date_spine(weather).orderBy("date").collect()]
    assert spine[0] == D(2025, 3, 1) and spine[-1] == D(2025, 3, 10) and len(spine) == 10
    stations = _stations(spark, ["A", "B", "C", "D"])
    assert C.missing_station_days_count(stations, weather).first()[0] == 35
    assert C.missing_station_day_pairs(stations, weather).count() == 35
    per = {r["station_id"]: (r["present_days"], r["missing_days"]) for r in C.missing_days_per_station(stations, weather).collect()}
    assert per == {"A": (3, 7), "B": (1, 9), "C": (0, 10), "D": (1, 9)}


def test_grid_is_empty_when_start_after_end(spark):
    stations = _stations(spark, ["A", "B", "A"])
    assert C.station_date_grid(stations, "2025-01-02", "2025-01-01").count() == 0
    assert C.station_date_grid(stations, "2025-01-01", "2025-01-03").count() == 6


def test_no_weather_gives_zero_missing(spark):
    _, weather, _ = duplicates_case(spark)
    empty = weather.where(F.lit(False))
    assert C.missing_station_days_count(_stations(spark, ["A"]), empty).first()[0] == 0
    assert C.date_spine(empty).count() == 0


def test_filters(spark):
    readings, _, _ = duplicates_case(spark)
    assert FL.for_stations(readings, ["A"]).count() == 4
    assert FL.for_stations(readings, []).count() == 0
    assert FL.in_window(readings, "2025-03-02", "2025-03-10").count() == 2
    assert FL.in_window(readings, None, None).count() == 7
    assert FL.in_window(readings, "2025-03-05", "2025-03-01").count() == 0


def test_upsert_is_idempotent_and_order_free(spark):
    readings, _, _ = duplicates_case(spark)
    target = first_readings(readings).select("station_id", "date", "aqi", "co2_ppm")
    t0 = dt.datetime(2025, 4, 1)
    corrections = spark.createDataFrame(
        [
            (1, "A", D(2025, 3, 1), 55.0, 401.0, t0, "calibration"),
            (2, "A", D(2025, 3, 1), None, 402.0, t0 + dt.timedelta(hours=1), "sensor fault"),
            (3, "N", D(2025, 3, 5), 10.0, 390.0, t0, None),
        ],
        "correction_id long, station_id string, date date, aqi double, co2_ppm double, corrected_at timestamp, reason string",
    )
    once = U.upsert(target, corrections)
    rows = {(r["station_id"], r["date"]): (r["aqi"], r["co2_ppm"], r["source"]) for r in once.collect()}
    assert len(rows) == 7
    assert rows[("A", D(2025, 3, 1))] == (None, 402.0, "correction")
    assert rows[("N", D(2025, 3, 5))] == (10.0, 390.0, "correction")
    assert rows[("B", D(2025, 3, 1))] == (100.0, 410.0, "reading")
    twice = U.upsert(target, corrections.unionByName(corrections))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    winners = U.merge_corrections(U.latest_corrections(corrections.where("correction_id = 2")), corrections.where("correction_id <> 2"))
    assert U.apply_corrections(target, winners).exceptAll(once).count() == 0


def test_unit_mismatches_and_ranges(spark):
    weather = spark.createDataFrame(
        [(1, "A", 10.0, 50.0, 50.0, 0.0), (2, "A", 10.0, 50.1, 120.0, -1.0), (3, "B", None, 40.0, None, None)],
        "weather_id long, station_id string, temp_c double, temp_f double, humidity double, precip_mm double",
    )
    assert [r["weather_id"] for r in A.unit_mismatches(weather).collect()] == [2]
    readings = spark.createDataFrame([(1, 600.0, 0.0), (1, 600.0, 0.0), (2, 40.0, None)], "reading_id long, aqi double, co2_ppm double")
    shares = spark.createDataFrame([(2, "X", 47.0), (3, "Y", 0.4)], "line_no long, city string, renewable_share double")
    got = sorted((r["source_table"], r["row_id"], r["column_name"]) for r in A.range_violations(readings, weather, shares).collect())
    assert got == [
        ("air_quality", 1, "aqi"),
        ("air_quality", 1, "co2_ppm"),
        ("renewables", 2, "renewable_share"),
        ("weather", 2, "humidity"),
        ("weather", 2, "precip_mm"),
    ]


def test_quarantine_flags(spark):
    from tests.fixtures import raw_readings

    raw = raw_readings(
        spark,
        [(1, "A", "unknown", "NaN", 1.0), (2, "A", "", "ERR", 1.0), (3, "A", "2025-02-30", " 5 ", 1.0), (4, "A", None, " ", 1.0)],
    )
    got = {r["reading_id"]: (r["bad_date"], r["bad_aqi"]) for r in A.flag_bad_readings(raw).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (True, False), 4: (False, False)}
