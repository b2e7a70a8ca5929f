"""The enrichment jobs agree with reference SQL run in DuckDB on the stored tables.

The SQL materialises every joined row; the Spark plans reach the same
results from station-day counts and value histograms.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from airshed.plans import enrichment, enrichment_sql

CASES = [
    ("typed_readings", enrichment.typed_readings, enrichment_sql.TYPED_READINGS_SQL),
    ("typed_weather", enrichment.typed_weather, enrichment_sql.TYPED_WEATHER_SQL),
    ("renewable_shares", enrichment.renewable_shares, enrichment_sql.RENEWABLE_SHARES_SQL),
    ("joined_column_medians", enrichment.joined_column_medians, enrichment_sql.JOINED_COLUMN_MEDIANS_SQL),
    ("enriched_station_days", enrichment.enriched_station_days, enrichment_sql.ENRICHED_STATION_DAYS_SQL),
    ("daily_city_kpis", enrichment.daily_city_kpis, enrichment_sql.DAILY_CITY_KPIS_SQL),
    ("aqi_category_counts", enrichment.aqi_category_counts, enrichment_sql.AQI_CATEGORY_COUNTS_SQL),
    ("clean_energy_alignment", enrichment.clean_energy_alignment, enrichment_sql.CLEAN_ENERGY_ALIGNMENT_SQL),
    ("daily_alignment_flags", enrichment.daily_alignment_flags, enrichment_sql.DAILY_ALIGNMENT_FLAGS_SQL),
]


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "date") and callable(value.date) and type(value).__name__ in ("Timestamp", "datetime"):
        return value
    return value


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("air_quality", "weather", "renewables"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(small_dir, table)}.parquet')")
    df = job(spark, small_dir)
    cols = df.columns
    expected = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    if name in ("typed_readings",):
        got = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in got]
        expected = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in expected]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
