"""Audits, stored tables and reports on the stored test tables, compared with plain SQL over the same rows."""

from __future__ import annotations

import duckdb
import pytest

from airshed.plans import batch, enrichment, quality, reports, selection

TABLES = ("air_quality", "weather", "stations", "renewables", "aq_corrections")


@pytest.fixture(scope="module")
def sql(spark, small_dir):
    """Runs SQL in DuckDB over the stored tables and the library's typed readings and weather."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    typed = {"typed_readings": enrichment.typed_readings, "typed_weather": enrichment.typed_weather, "days": enrichment.enriched_station_days}
    for name, job in typed.items():
        con.register(name, job(spark, small_dir).toArrow())
    return lambda text: con.execute(text).fetchall()


def plain(rows) -> list[tuple]:
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows), key=str)


def test_cities(spark, small_dir, sql):
    found = quality.weather_cities(spark, small_dir)
    assert plain(found.where(f"{found.columns[0]} is not null").collect()) == plain(sql("select distinct city from weather where city is not null"))


def test_row_counts(spark, small_dir, sql):
    found = dict(map(tuple, batch.source_row_counts(spark, small_dir).collect()))
    for name in ("air_quality", "weather", "renewables"):
        assert found[name] == sql(f"select count(*) from {name}")[0][0]
    assert found["enriched"] == found["final"] == sql("select count(*) from (select distinct station_id, date from typed_readings)")[0][0]


def test_station_dimension_and_weather_by_station(spark, small_dir, sql):
    stored = batch.weather_by_station(spark, small_dir)
    assert spark.table("weather_by_station").count() == stored.count()
    keys = stored.select("station_id", "date")
    assert plain(keys.collect()) == plain(sql("select distinct station_id, date from typed_weather"))
    once = sql("select station_id, date from typed_weather where station_id is not null and date is not null group by all having count(*) = 1")
    temperatures = {(r.station_id, r.date): r.temp_c for r in stored.collect()}
    expected = {(a, b): c for a, b, c in sql("select station_id, date, temp_c from typed_weather")}
    assert once and all(temperatures[key] == expected[key] for key in once)
    dimension = batch.station_dimension(spark, small_dir)
    assert plain(dimension.select("station_id").where("station_id is not null").collect()) == plain(sql("select distinct station_id from weather where station_id is not null"))


def test_preview_is_the_head_of_the_final_dataset(spark, small_dir):
    final = batch.final_enriched_dataset(spark, small_dir)
    order = lambda r: (r.station_id is not None, r.station_id or "", r.date is not None, str(r.date))
    keys = [(r.station_id, r.date) for r in sorted(final.select("station_id", "date").collect(), key=order)[:10]]
    assert [(r.station_id, r.date) for r in batch.final_preview_top10(spark, small_dir).collect()] == keys
    assert spark.table("enriched_daily").count() == final.count()


def test_null_audits(spark, small_dir):
    final = batch.final_dataset_plan(spark, small_dir).toPandas()
    found = batch.enriched_null_audit(spark, small_dir).collect()
    assert {r[0]: r[1] for r in found} == {c: int(final[c].isna().sum()) for c in final.columns}


def test_station_information(spark, small_dir, sql):
    latest = "select station_id, max(installed_on) d from stations group by all having count(*) = 1"
    expected = sql(f"select distinct r.reading_id, s.city, s.lat from air_quality r join stations s using (station_id) join ({latest}) using (station_id) where s.city is not null")
    found = {r.reading_id: r for r in quality.readings_with_station_info(spark, small_dir).collect()}
    assert expected and all((found[i].city, found[i].lat) == (city, lat) for i, city, lat in expected)
    assert len(found) == sql("select count(distinct reading_id) from air_quality")[0][0]


def test_audit_counts(spark, small_dir, sql):
    registered = "select station_id from stations"
    strange = sql(f"select distinct station_id from (select station_id from air_quality union all select station_id from weather) where station_id is not null and station_id not in ({registered})")
    assert plain(quality.unregistered_stations(spark, small_dir).select("station_id").collect()) == plain(strange)
    twice = sql("select station_id from stations group by all having count(*) > 1")
    assert plain(quality.registry_conflicts(spark, small_dir).select("station_id").collect()) == plain(twice)
    assert quality.current_stations(spark, small_dir).count() == sql("select count(distinct station_id) from stations")[0][0]
    again = sql("select station_id, date from typed_weather where station_id is not null and date is not null group by all having count(*) > 1")
    assert plain(quality.weather_duplicate_days(spark, small_dir).where("station_id is not null and date is not null").select("station_id", "date").collect()) == plain(again)


def test_report_by_level(spark, small_dir, sql):
    measures = "count(*), count(*) filter (aqi > 100), avg(aqi), max(aqi), avg(co2_ppm)"
    levels = {"station": ("station_id", "null", "null"), "city": ("null", "city", "null"), "month": ("null", "null", "date_trunc('month', date)::date"), "total": ("null", "null", "null")}
    expected = [row for level, keys in levels.items() for row in sql(f"select '{level}', {', '.join(keys)}, {measures} from days group by {', '.join(k for k in keys if k != 'null') or '()'}")]
    assert plain(reports.air_quality_report_by_level(spark, small_dir).collect()) == plain(expected)


def test_places_by_day(spark, small_dir, sql):
    valid = "select * from (select *, row_number() over (partition by station_id, installed_on order by station_name, city nulls last) n from stations) where n = 1"
    best = f"""
        select r.reading_id, max_by(struct_pack(d := s.installed_on, c := coalesce(s.city, 'Unknown')), s.installed_on)
        from (select distinct reading_id, station_id, date from typed_readings) r join ({valid}) s on r.station_id = s.station_id and s.installed_on <= r.date group by all"""
    expected = {i: (x["d"], x["c"]) for i, x in sql(best)}
    found = quality.readings_with_station_history(spark, small_dir).collect()
    assert {r.reading_id: (r.installed_on, r.city) for r in found if r.installed_on} == expected
    assert len(found) == sql("select count(distinct reading_id) from air_quality")[0][0]
    assert {r.city for r in found if not r.installed_on} <= {"Unknown"}


def test_stored_tables_are_replaced(spark, small_dir):
    jobs = {"station_day_corrected": selection.upsert_station_day_corrections, "station_day_air_quality": reports.station_day_air_quality, "station_day_weather": selection.upsert_weather_from_payloads}
    for name, job in jobs.items():
        versions = [job(spark, small_dir) for _ in range(3)]
        folders = [x.inputFiles()[0].rsplit("/", 1)[0] for x in versions]
        assert folders[0] == folders[2] != folders[1]
        assert spark.table(name).count() == versions[1].count() == versions[2].count() > 0
