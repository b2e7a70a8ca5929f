"""Jobs over time, each compared with a plain version in Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from airshed.operators.asof import KNOWN, known_weather
from airshed.operators.audits import station_day_duplicates
from airshed.operators.fetches import unanswered_days
from airshed.operators.nearest import meeting_places, nearby_stations
from airshed.operators.neighbours import nearby_correlations
from airshed.operators.percentiles import daily_summaries, period_percentiles
from airshed.operators.repair import id_repairs, repaired
from airshed.operators.series import filled_temperatures, level_shifts
from airshed.plans import series
from airshed.sources import payloads as PL
from airshed.sources.schemas import AIR_QUALITY, WEATHER_PAYLOADS
from airshed.sources.tables import type_readings
from airshed.streaming.pairs import paired_readings, pairs_stream
from tests.fixtures import T0

DAY0 = dt.date(2025, 1, 1)
READINGS = "reading_id long, station_id string, received_at timestamp"
FETCHED = "station_id string, fetched_at timestamp, payload_id long, date date, pos int, temp_c double, humidity double, precip_mm double"


def day(n: int) -> dt.date:
    return DAY0 + dt.timedelta(days=n)


@pytest.mark.parametrize("slice_hours", [1, 24, 24 * 365])
def test_known_weather_is_the_latest_fetched_before(spark, slice_hours):
    rng = random.Random(slice_hours)
    at = lambda: T0.replace(tzinfo=None) + dt.timedelta(minutes=30 * rng.randrange(300))
    stations = ["A", "A", "A", "B", "b", None]
    weather = [
        (rng.choice(stations), rng.choice([at(), at(), None]), i // 3, rng.choice([None, day(i % 5)]), i % 3, rng.choice([None, i / 2]), None, 0.0)
        for i in range(90)
    ]
    readings = [(i, rng.choice([*stations, "no weather"]), rng.choice([at()] * 9 + [None])) for i in range(200)]

    def plain(station, when):
        known = [w for w in weather if station and when and w[0] == station and w[1] and w[1] <= when]
        best = max(known, key=lambda w: (w[1], w[2], w[3] or dt.date.min, w[4]), default=None)
        return tuple(best[1:]) if best else (None,) * len(KNOWN)

    found = known_weather(spark.createDataFrame(readings + readings[:50], READINGS), spark.createDataFrame(weather, FETCHED), slice_hours)
    assert sorted(map(tuple, found.collect())) == [(*r, *plain(r[1], r[2])) for r in readings]


@pytest.mark.parametrize("job", ["known weather", "duplicates"])
def test_a_task_gets_no_more_rows_from_a_larger_table(spark, monkeypatch, job):
    monkeypatch.setattr("airshed.session.TASK_ROWS", 50)
    readings = [(i, f"S{i % 40}", day(i % 7), T0, 1.0) for i in range(2000)]
    readings = spark.createDataFrame(readings, "reading_id long, station_id string, date date, received_at timestamp, aqi double")
    found = station_day_duplicates(readings) if job == "duplicates" else known_weather(readings, spark.createDataFrame([], FETCHED))
    assert found.rdd.getNumPartitions() >= 2000 // 50


def test_known_weather_without_weather(spark):
    found = known_weather(spark.createDataFrame([(1, "A", T0)], READINGS), spark.createDataFrame([], FETCHED))
    assert [(r.reading_id, r.fetched_at) for r in found.collect()] == [(1, None)]


def test_temperatures_are_filled_over_short_gaps_only(spark):
    known = {0: None, 1: 10.0, 2: None, 5: 14.0, 13: 6.0, 22: 7.0, 23: None, 25: None}
    rows = [("A", day(n), t) for n, t in known.items()] + [("B", day(3), None), ("C", day(3), 1.0), (None, day(3), 1.0), ("C", None, 9.0)]
    found = filled_temperatures(spark.createDataFrame(rows, "station_id string, date date, temp_c double"))
    expected = {("B", day(3)): (None, "missing"), ("C", day(3)): (1.0, "measured")}
    for n in range(26):
        expected["A", day(n)] = (None, "missing")
    for n, t in known.items():
        if t is not None:
            expected["A", day(n)] = (t, "measured")
    expected |= {("A", day(1 + i)): (10.0 + i, "interpolated") for i in (1, 2, 3)}
    expected |= {("A", day(5 + i)): (14.0 - i, "interpolated") for i in range(1, 8)}
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {(r.station_id, r.date): (r.temp_c, r.status) for r in rows} == expected


def _plain_shift(values, least):
    squares = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    cost, k = min((round(squares(values[:k]) + squares(values[k:]), 9), k) for k in range(least, len(values) - least + 1))
    return k, sum(values[:k]) / k, sum(values[k:]) / (len(values) - k), 1 - cost / squares(values)


def test_level_shifts_equal_a_search_of_all_splits(spark):
    rng = random.Random(5)
    stations = {f"S{s}": [400 + rng.gauss(0, 3) + (20 if i > 9 + s else 0) for i in range(14 + 5 * s)] for s in range(6)}
    stations |= {"step": [400.0] * 8 + [410.0] * 9, "ties": [1.0, 2.0] * 10}
    ignored = {"short": [1.0] * 7 + [2.0] * 6, "constant": [400.1] * 30}
    rows = [(s, day(2 * i), v) for s, values in (stations | ignored).items() for i, v in enumerate(values)]
    rows += [("step", day(1), None), (None, day(1), 5.0), ("step", None, 5.0)]
    found = {r.station_id: r for r in level_shifts(spark.createDataFrame(rows, "station_id string, date date, v double"), "v").collect()}
    assert found.keys() == stations.keys()
    for station, values in stations.items():
        k, before, after, explained = _plain_shift(values, 7)
        row = found[station]
        assert (row.n_days, row.shift_date) == (len(values), day(2 * k))
        assert (row.mean_before, row.mean_after, row.explained) == pytest.approx((before, after, explained), abs=1e-6)


def test_percentiles_keep_their_rank_error(spark):
    """Far more values than a sketch holds, over many days, with one value making up a fifth."""
    readings = spark.range(300_000).selectExpr(
        "id as reading_id", "if(id % 10 = 0, 'B', 'A') as station_id", "date_add(date'2025-01-01', cast(id % 97 as int)) as date",
        "if(id % 5 = 1, 77.0d, cast(pmod(hash(id), 100000) as double)) as aqi",
    )
    summaries = daily_summaries(readings.unionAll(readings.where("reading_id < 1000")), "aqi")
    assert summaries.count() == 2 * 97
    for start, end in ((day(0), day(96)), (day(3), day(3)), (day(10), day(40))):
        values = readings.where(f"date between '{start}' and '{end}'").toPandas()
        rows = period_percentiles(summaries, start, end).collect()
        assert len(rows) == 2
        for row in rows:
            own = values[values.station_id == row.station_id].aqi
            assert row.n_values == len(own)
            for q, x in ((50, row.p50), (90, row.p90), (98, row.p98)):
                assert (own == x).any() and (own <= x).mean() >= (q - 1) / 100 and (own >= x).mean() >= (99 - q) / 100
    assert period_percentiles(summaries, day(5), day(4)).count() == 0


def test_unanswered_days_equal_a_day_by_day_count(spark):
    rng = random.Random(11)
    windows = []
    for i in range(60):
        start = rng.randrange(120)
        windows.append((rng.choice("pq"), day(start), day(start + rng.randrange(-1, 9)), T0.replace(tzinfo=None) + dt.timedelta(hours=i), rng.random() < 0.4))
    found = unanswered_days(spark.createDataFrame(windows, "provider string, window_start date, window_end date, fetched_at timestamp, usable boolean"))

    expected = []
    for provider in "pq":
        own = [w for w in windows if w[0] == provider]
        state = [[w[4] for w in own if w[1] <= day(n) <= w[2]] for n in range(-1, 140)]
        is_open = [bool(s) and not any(s) for s in state]
        for n in range(1, len(is_open)):
            if is_open[n] and not is_open[n - 1]:
                length = is_open[n:].index(False)
                first, last = day(n - 1), day(n + length - 2)
                asked = [w for w in own if w[1] <= w[2] and w[1] <= last and w[2] >= first]
                expected.append((provider, first, last, length, len(asked), max(w[3] for w in asked)))
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_responses_with_records_answer(spark):
    """Made-up response bodies: records, a list without objects, an error, an empty list and broken text."""
    bodies = ['{"results": [{"temperature": 1}]}', "[3, null]", '{"error": "quota"}', '{"results": []}', '[{"a": 1}', '[null, {"a": 1}]']
    rows = [(i, "p", DAY0, DAY0, T0, body) for i, body in enumerate(bodies)]
    found = PL.answered_windows(_payloads(spark, rows)).collect()
    assert [r.usable for r in found] == [True, False, False, False, False, True]


def _payloads(spark, rows):
    names = ["payload_id", "provider", "window_start", "window_end", "fetched_at", "body"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[c] for c in WEATHER_PAYLOADS.fieldNames()) for r in rows], WEATHER_PAYLOADS).coalesce(1)


def _landing(spark):
    """Made-up readings and responses of 40 days, and the pairs that a comparison of all with all finds."""
    rng = random.Random(3)
    readings = [
        (i, rng.choice(["A", "B", None]), str(day(rng.randrange(6))), "50", None, None, None, None, T0 + dt.timedelta(days=rng.randrange(40))) for i in range(80)
    ]
    responses = []
    for i in range(20):
        records = [{"location": rng.choice(["A", "B"]), "date": {"utc": str(day(rng.randrange(6)))}, "temperature": i} for _ in range(3)]
        responses.append((i, "p", DAY0, DAY0, T0 + dt.timedelta(days=rng.randrange(40)), json.dumps(records)))
    expected = set()
    for r in readings:
        near = [p for p in responses if abs(p[4] - r[8]) <= dt.timedelta(days=14)]
        met = {(r[0], p[0], i) for p in near for i, w in enumerate(json.loads(p[5])) if w["location"] == r[1] and w["date"]["utc"] == r[2]}
        expected |= met or {(r[0], None, None)}
    return readings, responses, expected


def _keys(rows):
    found = [(r.reading_id, r.payload_id, r.pos) for r in rows.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("weather_first", [True, False])
def test_streamed_pairs_do_not_depend_on_order_or_restarts(spark, scratch, weather_first):
    readings, responses, expected = _landing(spark)
    folders = {True: f"{scratch}/responses", False: f"{scratch}/readings"}
    land = {
        True: lambda rows: _payloads(spark, rows).write.mode("append").parquet(folders[True]),
        False: lambda rows: spark.createDataFrame(rows, AIR_QUALITY).coalesce(1).write.mode("append").parquet(folders[False]),
    }
    inputs = {True: responses, False: readings}
    land[weather_first](inputs[weather_first][:15])
    land[weather_first](inputs[weather_first][15:])
    land[not weather_first](inputs[not weather_first][:9])
    pairs_stream(spark, folders[False], folders[True], f"{scratch}/job", max_files=1)
    land[not weather_first](inputs[not weather_first][9:])
    land[False](readings[:10])  # delivered again
    pairs_stream(spark, folders[False], folders[True], f"{scratch}/job", max_files=1)
    assert _keys(paired_readings(spark, f"{scratch}/job", ended=True)) == expected

    reached = min(max(r[8] for r in readings), max(p[4] for p in responses))
    waiting = {r[0] for r in readings if r[8] + dt.timedelta(days=14) >= reached}
    released = {x for x in expected if x[1] is not None or x[0] not in waiting}
    assert _keys(paired_readings(spark, f"{scratch}/job")) == released != expected


def test_nearby_stations_correlate_on_common_days(spark):
    rng = random.Random(2)
    places = {"A": (50.0, 10.0), "B": (50.2, 10.1), "C": (50.1, 10.3), "flat": (50.1, 10.1), "once": (50.0, 10.1), "far": (51.0, 10.0), "nowhere": (None, 10.0)}
    values = {s: {n: float(rng.randrange(90)) for n in range(40) if rng.random() < 0.7} for s in places}
    values |= {"flat": dict.fromkeys(range(40), 0.1), "once": {min(values["A"]): 5.0}}
    rows = [(s, day(n), v) for s, own in values.items() for n, v in own.items()] + [("A", day(90), None), ("unregistered", day(1), 5.0)]
    stations = spark.createDataFrame([(s, *place) for s, place in places.items()], "station_id string, lat double, lon double")
    found = {(r.station_a, r.station_b): r for r in nearby_correlations(spark.createDataFrame(rows, "station_id string, date date, aqi double"), stations, "aqi").collect()}
    near = sorted(places.keys() - {"far", "nowhere"})
    common = {(a, b): sorted(values[a].keys() & values[b].keys()) for a in near for b in near if a < b}
    assert found.keys() == {pair for pair, days in common.items() if days}
    for (a, b), row in found.items():
        assert row.n_days == len(common[a, b]) and 0 < row.distance_km <= 50
        if {a, b} & {"flat", "once"}:
            assert row.correlation is None
        else:
            x, y = ([values[s][n] for n in common[a, b]] for s in (a, b))
            assert row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_nearby_stations_meet_once_where_the_other_is_at_home(spark):
    rng = random.Random(3)
    places = [(f"S{i}", 50 + rng.random() * 2, 179 + rng.random() * 2 - 360 * (i % 2)) for i in range(40)] + [("nowhere", None, 1.0)]
    stations = spark.createDataFrame(places, "station_id string, lat double, lon double")
    met = meeting_places(stations, 50.0).collect()
    homes = {r.station_id: (r.x, r.y, r.z) for r in met if r.home}
    assert homes.keys() == {p[0] for p in places[:40]}
    guests = [(r.station_id, (r.x, r.y, r.z)) for r in met]
    assert len(set(guests)) == len(guests) and {cell for _, cell in guests} == set(homes.values())
    near = nearby_stations(stations, stations, 50.0).collect()
    assert near and all((r.station_id, homes[r.donor_station_id]) in guests for r in near)


def test_ids_are_repaired_only_if_one_station_fits(spark):
    stations = spark.createDataFrame([("ST01",), ("ST01",), ("ST-02",), ("ST 02",), ("ST3",), (" ",)], "station_id string")
    ids = ["ST01", "st01\u2003", "S_t-01", "ST02", "ST03", "st3", "st3", "-", None, "ST 02"]
    readings = spark.createDataFrame([(i, x) for i, x in enumerate(ids)] + [(5, "st3")], "reading_id long, station_id string")
    weather = spark.createDataFrame([("st3", 1), ("sT3", 2), ("st3", 3)], "station_id string, weather_id long")
    repairs = id_repairs(readings, weather, stations)
    assert sorted(map(tuple, repairs.collect())) == [
        ("ST02", None, 2, 1, 0), ("S_t-01", "ST01", 1, 1, 0), ("sT3", "ST3", 1, 0, 1), ("st01\u2003", "ST01", 1, 1, 0), ("st3", "ST3", 1, 2, 2),
    ]
    rows = {(r.reading_id, r.station_id, r.written_station_id) for r in repaired(readings, repairs).collect()}
    fixed = {1: "ST01", 2: "ST01", 5: "ST3", 6: "ST3"}
    assert rows == {(i, fixed.get(i, x), x) for i, x in enumerate(ids)}


def test_jobs_over_a_folder(spark, small_dir):
    readings = type_readings(spark.read.parquet(f"{small_dir}/air_quality.parquet"))
    known = series.readings_with_known_weather(spark, small_dir)
    assert known.count() == readings.select("reading_id").distinct().count()
    assert known.where("fetched_at > received_at").count() == 0 < known.where("fetched_at is not null").count()
    stations = readings.where("station_id is not null and aqi is not null and year(date) = 2025").dropDuplicates(["reading_id"])
    expected = {r.station_id: r["count"] for r in stations.groupBy("station_id").count().collect()}
    assert {r.station_id: r.n_values for r in series.aqi_percentiles_for_period(spark, small_dir).collect()} == expected
    repairs = series.station_id_repairs(spark, small_dir)
    assert repairs.count() > 0
    stored = spark.table("air_quality_repaired").where("station_id != written_station_id").select("reading_id").distinct().count()
    assert stored == repairs.where("station_id is not null").groupBy().sum("n_readings").first()[0]
