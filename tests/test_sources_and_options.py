"""Partial sources, job options, merged API weather and weather from the nearest station."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airshed.operators import enrich as E
from airshed.operators.nearest import nearest_weather
from airshed.operators.upsert import API_ORDER, WEATHER_MEASURES, merge_weather
from airshed.plans import batch, enrichment, online, selection
from airshed.sources import tables
from airshed.sources.schemas import SchemaError
from tests.fixtures import duplicates_case

DAY = dt.date(2025, 3, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partial_sources_keep_the_other_columns(spark):
    readings, weather, shares = duplicates_case(spark)
    found = E.enrich_sources(readings.withColumn("sensor", F.lit("x")), weather.drop("humidity", "temp_f"), shares.drop("renewable_share"))
    assert not {"humidity", "renewable_share"} & set(found.columns)
    common = [c for c in E.ENRICHED_COLUMNS if c in found.columns]
    assert rows(found.select(common)) == rows(E.enrich(readings, weather, shares, add_fahrenheit=True).select(common))
    kept = {(r.station_id, str(r.date)): (r.reading_id, r.weather_id, r.line_no, r.sensor) for r in found.collect()}
    assert kept["A", "2025-03-01"] == (1, 1, 2, "x")
    assert kept["C", "2025-03-01"] == (6, None, None, "x")


@pytest.mark.parametrize(("source", "column"), [(0, "aqi"), (0, "date"), (1, "city"), (2, "city")])
def test_missing_required_column_is_named(spark, source, column):
    sources = list(duplicates_case(spark))
    sources[source] = sources[source].drop(column)
    with pytest.raises(SchemaError, match=column):
        enrichment.enriched_from_sources(*sources)


def test_options_select_before_everything_is_computed(spark, small_dir, scratch):
    station = tables.typed_readings(spark, small_dir).where("date between '2025-01-01' and '2025-06-30' and station_id is not null").first().station_id
    options = batch.Options("2025-01-01", "2025-06-30", f" {station} ,,", fahrenheit=False)
    result = batch.run_online_job(spark, small_dir, scratch, options)
    window = F.col("date").between("2025-01-01", "2025-06-30")
    readings, weather, shares = online.online_inputs(spark, small_dir)
    chosen = readings.where(window & (F.col("station_id") == station))
    expected = E.enrich(chosen, weather.where(window), shares, weather_order=("payload_id", "pos"), add_fahrenheit=True).drop("temp_f")
    assert result.final.count() > 0
    assert rows(result.final.select(expected.columns)) == rows(expected)
    exported = spark.read.option("header", True).csv(result.paths["aqi_categories"])
    assert exported.agg(F.sum("days_in_bucket")).first()[0] == expected.count()


def test_empty_window_gives_no_rows(spark, small_dir, scratch):
    assert batch.run_online_job(spark, small_dir, scratch, batch.Options("2025-02-01", "2025-01-01")).final.count() == 0


def weather_table(spark, found):
    """found: (station_id, temp_c, source, fetched second or None, payload_id)."""
    full = [(s, DAY, None, None, None, t, None, None, None, src, at and dt.datetime.fromtimestamp(at), p, p and 0) for s, t, src, at, p in found]
    types = "station_id string, date date, city string, lat double, lon double, temp_c double, temp_f double, humidity double, precip_mm double, source string, fetched_at timestamp, payload_id long, pos int"
    return spark.createDataFrame(full, types)


def test_api_weather_merges_in_any_order(spark):
    stored = weather_table(spark, [("A", 1.0, "stored", None, None), ("B", 2.0, "stored", None, None), (None, 3.0, "stored", None, None), (None, 3.0, "stored", None, None)])
    first = weather_table(spark, [("A", None, "api", 200, 1), ("C", 5.0, "api", 100, 1)])
    second = weather_table(spark, [("A", 9.0, "api", 100, 2), ("C", 6.0, "api", 100, 2)])
    once = merge_weather(stored, first.unionByName(second))
    expected = [("A", None, "api"), ("B", 2.0, "stored"), ("C", 6.0, "api"), (None, 3.0, "stored"), (None, 3.0, "stored")]
    assert rows(once.select("station_id", "temp_c", "source")) == sorted(expected, key=str)
    assert rows(merge_weather(merge_weather(merge_weather(stored, second), first), second)) == rows(once)
    assert once.columns == ["station_id", "date", *WEATHER_MEASURES, "source", *API_ORDER]


def test_merged_weather_covers_both_sides(spark, small_dir):
    merged = selection.upsert_weather_from_payloads(spark, small_dir)
    assert merged.count() == merged.select("station_id", "date").distinct().count()
    assert {r.source for r in merged.select("source").distinct().collect()} == {"api", "stored"}
    assert rows(selection.upsert_weather_from_payloads(spark, small_dir)) == rows(merged)


def test_nearest_weather_against_all_distances(spark):
    places = {"N1": (89.9, 0.0), "N2": (89.9, 180.0), "E1": (0.0, 179.9), "W1": (0.0, -179.9), "W2": (0.0, -179.9), "F": (40.0, 10.0), "G": (40.4, 10.0), "H": (40.5, 10.0), "X": (None, 10.0)}
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id string, lat double, lon double")
    gaps = spark.createDataFrame([(s, DAY) for s in places], "station_id string, date date")
    temps = {s: None if s == "G" else float(i) for i, s in enumerate(places)}
    weather = spark.createDataFrame([(s, DAY, t, None, 0.0) for s, t in temps.items()], "station_id string, date date, temp_c double, humidity double, precip_mm double")

    def distance(a, b):
        (p, q), (r, s) = (map(math.radians, places[x]) for x in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    known = [s for s in places if s != "X"]
    offers = {a: min(((distance(a, b), b) for b in known if b != a and temps[b] is not None and distance(a, b) <= 50), default=None) for a in known}
    found = {r.station_id: r for r in nearest_weather(gaps, stations, weather).collect()}
    assert {s: r.donor_station_id for s, r in found.items()} == {s: o[1] for s, o in offers.items() if o}
    assert all(r.distance_km == pytest.approx(offers[s][0]) and r.temp_c == temps[r.donor_station_id] for s, r in found.items())
    assert found["N1"].donor_station_id == "N2" and found["E1"].donor_station_id == "W1"
