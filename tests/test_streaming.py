"""Streaming jobs reach the batch results whatever the batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airshed.operators import enrich as E
from airshed.operators import kpis as K
from airshed.operators import upsert as U
from airshed.plans.incremental import current_final, refresh
from airshed.plans.selection import first_readings
from airshed.sources.schemas import AIR_QUALITY
from airshed.sources.tables import type_readings
from airshed.streaming import jobs as J
from tests.fixtures import T0, duplicates_case, raw_readings

ROWS = [
    (5, "A", "2025-03-10", "100", 420.0),
    (2, "A", "2025-03-01", "999", 999.0),
    (3, "B", "2025-03-01", "100", 410.0),
    (1, "A", "2025-03-01", "50", 400.0),
    (2, "A", "2025-03-01", "999", 999.0),
    (4, "A", "2025-03-02", "bad", None),
    (6, "C", "2025-03-01", "150", 430.0),
    (7, "D", "2025-03-01", "151", 440.0),
]


def _land(spark, folder, rows, parts):
    """Write ``rows`` as ``parts`` files, in order, as they would land."""
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            raw_readings(spark, chunk).coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_readings_stream_with_restart(spark, scratch):
    src = f"{scratch}/aq"
    _land(spark, src, ROWS[:5], 3)
    table = J.first_readings_stream(spark, src, f"{scratch}/job", max_files=1)
    _land(spark, src, ROWS[5:], 2)
    table = J.first_readings_stream(spark, src, f"{scratch}/job", max_files=1)
    expected = first_readings(type_readings(raw_readings(spark, ROWS)))
    assert _same(table, expected)


def test_typed_readings_stream_drops_replays(spark, scratch):
    src = f"{scratch}/aq"
    _land(spark, src, ROWS, 4)
    J.typed_readings_stream(spark, src, f"{scratch}/job", max_files=1)
    rows = J.read_batches(spark, f"{scratch}/job/rows", J.TYPED_READINGS_SCHEMA)
    assert rows.count() == 7
    assert rows.select("reading_id").distinct().count() == 7
    bad = J.read_batches(spark, f"{scratch}/job/quarantine", J.QUARANTINE_SCHEMA)
    assert [r["reading_id"] for r in bad.collect()] == [4]


def test_daily_city_stream_matches_batch(spark, scratch):
    _, weather, shares = duplicates_case(spark)
    src = f"{scratch}/aq"
    _land(spark, src, ROWS, 4)
    table = J.daily_city_stream(spark, src, weather, f"{scratch}/job", max_files=1)
    readings = type_readings(raw_readings(spark, ROWS))
    expected = K.daily_city(E.enrich(readings, weather, shares))
    assert _same(table, expected)


def test_lateness_bound(spark, scratch):
    day_end = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (1, "A", "2025-03-01", 10.0, day_end - dt.timedelta(hours=1)),
        (2, "A", "2025-03-01", 20.0, day_end + dt.timedelta(hours=47)),
        (2, "A", "2025-03-01", 20.0, day_end + dt.timedelta(hours=47)),
        (3, "A", "2025-03-01", 90.0, day_end + dt.timedelta(hours=49)),
        (4, "B", "2025-03-05", None, day_end + dt.timedelta(days=4)),
    ]
    schema = "reading_id long, station_id string, date string, aqi string, co2_ppm double, pm25 double, pm10 double, o3 double, received_at timestamp"
    for i, (rid, sid, d, aqi, at) in enumerate(reversed(rows)):  # old readings land after newer ones
        spark.createDataFrame([(rid, sid, d, None if aqi is None else str(aqi), 1.0, None, None, None, at)], schema).write.mode(
            "append"
        ).parquet(f"{scratch}/aq")
    table = J.daily_aqi_stream(spark, f"{scratch}/aq", f"{scratch}/job", max_files=1)
    got = {(r["station_id"], r["date"]): (r["n_readings"], r["mean_aqi"], r["first_reading_id"]) for r in table.collect()}
    assert got == {("A", dt.date(2025, 3, 1)): (2, 15.0, 1), ("B", dt.date(2025, 3, 5)): (1, None, 4)}


def test_corrections_stream_matches_batch(spark, scratch):
    readings, _, _ = duplicates_case(spark)
    target = first_readings(readings)
    t0 = T0.replace(tzinfo=None)
    schema = "correction_id long, station_id string, date date, aqi double, co2_ppm double, corrected_at timestamp, reason string"
    rows = [
        (2, "A", dt.date(2025, 3, 1), None, 402.0, t0 + dt.timedelta(hours=1), "b"),
        (1, "A", dt.date(2025, 3, 1), 55.0, 401.0, t0, "a"),
        (3, "N", dt.date(2025, 3, 5), 10.0, 390.0, t0, None),
    ]
    for row in rows:
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/corr")
    target = target.select("station_id", "date", "aqi", "co2_ppm")
    table = J.corrections_stream(spark, target, f"{scratch}/corr", f"{scratch}/job", max_files=1)
    expected = U.upsert(target.select("station_id", "date", "aqi", "co2_ppm"), spark.createDataFrame(rows, schema))
    assert _same(table.select(*U.MERGED_COLUMNS), expected)
    assert table.where(F.col("source") == "correction").count() == 2


def test_a_replayed_batch_changes_nothing(spark, scratch):
    first = first_readings(type_readings(raw_readings(spark, ROWS[:4])))
    for batch_id in (0, 1, 1):
        J.append_batch(first, f"{scratch}/rows", batch_id)
    assert J.read_batches(spark, f"{scratch}/rows", J.TYPED_READINGS_SCHEMA).count() == 2 * first.count()


def test_incremental_refresh_equals_a_full_run(spark, scratch):
    _, weather, shares = duplicates_case(spark)
    src, out = f"{scratch}/aq", f"{scratch}/job"
    full = lambda rows, weather: (lambda x: K.attach_daily(x, K.daily_city(x)))(E.enrich(type_readings(raw_readings(spark, rows)), weather, shares))
    _land(spark, src, ROWS[:5], 3)
    assert _same(refresh(spark, src, weather.limit(3), shares, out, max_files=1), full(ROWS[:5], weather.limit(3)))
    _land(spark, src, ROWS[5:], 2)
    for _ in range(2):  # the second refresh finds nothing new
        assert _same(refresh(spark, src, weather, shares, out, max_files=1), full(ROWS, weather))
    assert _same(current_final(spark, out), full(ROWS, weather))


def test_outages(spark, scratch):
    hour = lambda h: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    arrivals = [("ST1", 0), (" st1 ", 30), ("ST1", 78), ("ST1", 127), ("St1", 300), ("B", 5), ("B", 310), (None, 359), ("  ", 1), ("C", 311), ("ST1", 127)]
    rows = [(i, station, None, None, None, None, None, None, hour(h)) for i, (station, h) in enumerate(arrivals)]
    expected = {("ST1", 78, 127), ("ST1", 127, 300), ("ST1", 300, None), ("B", 5, 310), ("B", 310, None)}
    for i, row in enumerate(reversed(rows)):  # old readings land after newer ones
        spark.createDataFrame([row], AIR_QUALITY).write.mode("append").parquet(f"{scratch}/aq")
        if i in (4, 10):
            found = J.outages_stream(spark, f"{scratch}/aq", f"{scratch}/job", max_files=2)
    utc = spark.conf.get("spark.sql.session.timeZone")
    assert utc == "UTC"
    hours = [F.round((F.unix_seconds(c) - int(hour(0).timestamp())) / 3600).cast("int") for c in ("silent_since", "resumed_at", "alert_at")]
    found = found.select("station_id", *hours).collect()
    assert {tuple(r)[:3] for r in found} == expected
    assert all(r[3] == r[1] + 48 for r in found)
