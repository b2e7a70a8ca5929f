"""Enrichment and KPIs on hand-built inputs with exact expected rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airshed.operators import enrich as E
from airshed.operators import kpis as K
from tests.fixtures import duplicates_case, seven_days_case

D = dt.date


def _rows(df, *keys):
    return [r.asDict() for r in df.orderBy(*keys).collect()]


def test_medians_are_taken_over_joined_rows_before_dedup(spark):
    readings, weather, shares = duplicates_case(spark)
    m = E.joined_medians(readings, weather, shares).first().asDict()
    # temp_c 11 would mean deduplication ran first; share 0.9 would mean the sheet itself
    assert m == {
        "joined_rows": 9,
        "median_temp_c": 12.0,
        "median_humidity": 44.0,
        "median_precip_mm": 1.5,
        "median_renewable_share": 0.5,
    }


def test_approx_medians_within_bound(spark):
    readings, weather, shares = duplicates_case(spark)
    m = E.approx_joined_medians(readings, weather, shares).first().asDict()
    assert m["joined_rows"] == 9
    assert m["median_temp_c"] in (10.0, 12.0, 14.0)
    assert m["median_renewable_share"] == 0.5


def test_enriched_rows(spark):
    readings, weather, shares = duplicates_case(spark)
    out = _rows(E.enrich(readings, weather, shares), "station_id", "date")
    got = [
        (r["station_id"], r["date"], r["aqi"], r["co2_ppm"], r["city"], r["temp_c"], r["humidity"], r["precip_mm"], r["renewable_share"])
        for r in out
    ]
    assert got == [
        ("A", D(2025, 3, 1), 50.0, 400.0, "Alpha", 10.0, 40.0, 0.0, 0.5),
        ("A", D(2025, 3, 2), None, None, "Alpha", 0.0, 44.0, 0.0, 0.5),
        ("A", D(2025, 3, 10), 100.0, 420.0, "Alpha", 12.0, 70.0, 3.0, 0.5),
        ("B", D(2025, 3, 1), 100.0, 410.0, "Alpha", 12.0, 50.0, 1.0, 0.5),
        ("C", D(2025, 3, 1), 150.0, 430.0, "Unknown", 12.0, 44.0, 1.5, 0.5),
        ("D", D(2025, 3, 1), 151.0, 440.0, "Beta", 14.0, 80.0, 4.0, 0.9),
    ]
    assert all(r["temp_f"] is None for r in out)


def test_daily_city_and_kpis(spark):
    readings, weather, shares = duplicates_case(spark)
    enriched = E.enrich(readings, weather, shares)
    daily = K.daily_city(enriched)
    got = [tuple(r.values()) for r in _rows(daily, "city", "date")]
    assert got == [
        ("Alpha", D(2025, 3, 1), 75.0, 405.0, 405.0, 0.0),
        ("Alpha", D(2025, 3, 2), None, None, 405.0, 0.0),
        ("Alpha", D(2025, 3, 10), 100.0, 420.0, 412.5, 7.5),
        ("Beta", D(2025, 3, 1), 151.0, 440.0, 440.0, 0.0),
        ("Unknown", D(2025, 3, 1), 150.0, 430.0, 430.0, 0.0),
    ]
    buckets = {(r["city"], r["aqi_bucket"]): r["days_in_bucket"] for r in K.aqi_categories(enriched).collect()}
    assert buckets == {
        ("Alpha", "Good"): 1,
        ("Alpha", "Moderate"): 2,
        ("Alpha", "Unhealthy+"): 1,
        ("Beta", "Unhealthy+"): 1,
        ("Unknown", "Unhealthy for SG"): 1,
    }
    align = [tuple(r.values()) for r in _rows(K.alignment(daily, enriched), "city")]
    assert align == [
        ("Alpha", 100.0, 0.5, "Aligned"),
        ("Beta", 151.0, 0.9, "Needs Improvement"),
        ("Unknown", 150.0, 0.5, "Needs Improvement"),
    ]


def test_rolling_window_counts_rows_not_days(spark):
    enriched = E.enrich(*seven_days_case(spark, extra=True))
    daily = _rows(K.daily_city(enriched), "date")
    ma = [r["co2_7d_ma"] for r in daily]
    delta = [r["co2_7d_delta"] for r in daily]
    assert ma == [400.0, 401.0, 402.0, 403.0, 404.0, 405.0, 406.0, 408.0, 410.0]
    assert delta == [0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0]
    align = K.alignment(K.daily_city(enriched), enriched).first()
    assert (align["avg_aqi"], align["renewable_share"], align["clean_energy_alignment"]) == (80.0, 0.6, "Aligned")


def test_null_keys_join_and_are_counted(spark):
    readings, weather, shares = duplicates_case(spark)
    extra_r = readings.limit(1).select(
        F.lit(8).cast("long").alias("reading_id"), F.lit("A").alias("station_id"), F.lit(None).cast("date").alias("date"),
        F.lit(60.0).alias("aqi"), *[F.lit(None).cast("double").alias(c) for c in ("co2_ppm", "pm25", "pm10", "o3")],
        "received_at",
    )
    extra_w = weather.limit(1).select(
        F.lit(8).cast("long").alias("weather_id"), F.lit("A").alias("station_id"), F.lit("Alpha").alias("city"),
        "lat", "lon", F.lit(None).cast("date").alias("date"), "temp_c", "temp_f", "humidity", "precip_mm",
    )
    enriched = E.enrich(readings.unionByName(extra_r), weather.unionByName(extra_w), shares)
    assert enriched.count() == 7
    null_row = enriched.where(F.col("date").isNull()).first()
    assert null_row["city"] == "Alpha"
    assert K.daily_city(enriched).count() == 5
    assert K.aqi_categories(enriched).agg(F.sum("days_in_bucket")).first()[0] == 7
    final = K.attach_daily(enriched, K.daily_city(enriched))
    assert final.count() == 7
    assert final.where(F.col("date").isNull()).first()["avg_aqi"] is None


def test_repartitioning_changes_nothing(spark):
    readings, weather, shares = duplicates_case(spark)
    a = E.enrich(readings, weather, shares)
    b = E.enrich(readings.repartition(3), weather.repartition(2), shares)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_have_no_python_udfs(spark):
    readings, weather, shares = duplicates_case(spark)
    enriched = E.enrich(readings, weather, shares)
    plan = K.attach_daily(enriched, K.daily_city(enriched))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
