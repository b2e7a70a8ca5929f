"""Exact CSV text, strict JSON, uncapped responses and medians over many values."""

from __future__ import annotations

import json
import statistics

from pyspark.sql import functions as F

from airshed.operators.medians import histogram, weighted_medians
from airshed.session import configure
from airshed.sources import payloads as PL
from airshed.sources.sinks import write_csv


def test_csv_keeps_spaces(spark, scratch):
    cities = ["Oslo", "Oslo ", " Oslo"]
    write_csv(spark.createDataFrame([(c, 1) for c in cities], "city string, n int"), f"{scratch}/kpi", ["city"])
    back = spark.read.option("header", True).csv(f"{scratch}/kpi")
    assert sorted(r.city for r in back.collect()) == sorted(cities)


def test_bodies_hold_exactly_one_json_value(spark):
    configure(spark)
    record = '{"results":[{"station_id":"A"}]}'
    cases = {record: "results", f"{record} junk": "malformed", f"{record},{record}": "malformed", " ": "malformed", '{"results":[], "results":[{}]}': "results", "[]": "array", "3": "no_records"}
    bodies = spark.createDataFrame([(i, body) for i, body in enumerate(cases)], "payload_id long, body string")
    assert [r.shape for r in PL.shape_audit(bodies).orderBy("payload_id").collect()] == list(cases.values())


def test_long_responses_are_taken_whole(spark):
    body = json.dumps([{"station_id": f"S{i}"} for i in range(6000)])
    rows = spark.createDataFrame([(1, body)], "payload_id long, body string").withColumn("window_start", F.current_date())
    assert PL.weather_from_payloads(rows).count() == 6000
    assert PL.weather_from_payloads(rows, 5000).count() == 5000


def test_medians_over_few_and_many_values(spark):
    many = [((i * 7919) % 10007 / 3, 1 + i % 3) for i in range(5000)]
    few = [(1.0, 5), (2.0, 4), (9.0, 1)]
    rows = [(name, value, weight) for name, values in (("many", many), ("few", few)) for value, weight in values]
    found = weighted_medians(histogram(spark.createDataFrame(rows, "name string, value double, weight long")), ["many", "few", "none"]).first()
    expected = [statistics.median([v for v, n in values for _ in range(n)]) for values in (many, few)]
    assert [found.median_many, found.median_few, found.median_none] == [*expected, None]
