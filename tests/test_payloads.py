"""Landed API responses: record lists, shapes and weather rows.

The response bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from airshed.sources import payloads as PL

BODIES = [
    (1, '{"results":[{"location":"A","city":"Alpha","coordinates":{"latitude":1.5,"longitude":0},'
        '"date":{"utc":"2025-03-02T23:00:00Z"},"temperature":0,"humidity":40,"precipitation":0}]}'),
    (2, '[{"location":"","station_id":"B","place":"Beta","date":"2025-03-09","temperature":" 12.5 "}]'),
    (3, '[{}, 3, null, "x", {"temperature": true, "date": {"utc": "2025-02-30T00:00:00Z"}}]'),
    (4, '{"results":[]}'),
    (5, '{"results":"no"}'),
    (6, '{bad'),
    (7, ''),
    (8, '{"error": "rate limited"}'),
]


def _payloads(spark, bodies=BODIES):
    rows = [(pid, "feed", dt.date(2025, 3, 1), dt.date(2025, 3, 3), dt.datetime(2025, 3, 4), body) for pid, body in bodies]
    return spark.createDataFrame(
        rows, "payload_id long, provider string, window_start date, window_end date, fetched_at timestamp, body string"
    )


def test_weather_rows(spark):
    rows = [r.asDict() for r in PL.weather_from_payloads(_payloads(spark)).orderBy("payload_id", "pos").collect()]
    got = [(r["payload_id"], r["pos"], r["station_id"], r["city"], r["lat"], r["lon"], r["date"], r["temp_c"], r["humidity"]) for r in rows]
    d = dt.date
    assert got == [
        (1, 0, "A", "Alpha", 1.5, 0.0, d(2025, 3, 2), 0.0, 40.0),
        (2, 0, "B", "Beta", None, None, d(2025, 3, 1), 12.5, None),
        (3, 0, None, "Unknown", None, None, d(2025, 3, 1), None, None),
        (3, 4, None, "Unknown", None, None, None, None, None),
    ]


def test_shape_audit(spark):
    got = {r["payload_id"]: (r["shape"], r["n_elements"], r["n_objects"], r["n_kept"]) for r in PL.shape_audit(_payloads(spark)).collect()}
    assert got == {
        1: ("results", 1, 1, 1),
        2: ("array", 1, 1, 1),
        3: ("array", 5, 2, 2),
        4: ("results", 0, 0, 0),
        5: ("no_records", 0, 0, 0),
        6: ("malformed", 0, 0, 0),
        7: ("malformed", 0, 0, 0),
        8: ("no_records", 0, 0, 0),
    }


def test_records_keep_every_position(spark):
    recs = PL.payload_records(_payloads(spark)).where("payload_id = 3").orderBy("pos").collect()
    assert [json.loads(r["record"]) for r in recs] == [{}, 3, None, "x", {"temperature": True, "date": {"utc": "2025-02-30T00:00:00Z"}}]


def test_records_beyond_the_cap_are_dropped(spark):
    big = "[" + ",".join('{"location":"S%d"}' % i for i in range(5003)) + "]"
    p = _payloads(spark, [(1, big)])
    assert PL.weather_from_payloads(p, 5000).count() == 5000
    assert PL.payload_records(p).count() == 5003
    assert PL.shape_audit(p, 5000).first()["n_kept"] == 5000
