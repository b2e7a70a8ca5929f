"""Reports, compared with SQL over the tables they build on, and the CSV share sheet."""

from __future__ import annotations

import pytest

from airshed.plans import enrichment, quality, reports
from airshed.plans.selection import kpis_after_corrections
from airshed.sources.tables import renewable_shares_from_csv


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_coverage_agrees_with_missing_days(spark, small_dir):
    reports.station_day_weather_coverage(spark, small_dir).createOrReplaceTempView("coverage")
    quality.readings_without_weather(spark, small_dir).createOrReplaceTempView("without")
    totals = spark.sql("select station_id, sum(reading_days), sum(reading_days - days_with_weather) from coverage group by station_id")
    assert rows(totals) == rows(spark.sql("select station_id, reading_days, days_without_weather from without"))


def test_episodes_are_whole(spark, small_dir):
    enrichment.daily_city_kpis(spark, small_dir).createOrReplaceTempView("daily")
    episodes = reports.unhealthy_air_episodes(spark, small_dir)
    episodes.createOrReplaceTempView("episodes")
    assert spark.sql("select sum(n_days) from episodes").first()[0] == spark.sql("select count(*) from daily where avg_aqi > 100 and date is not null").first()[0]
    assert spark.sql("select * from episodes where datediff(end_date, start_date) + 1 != n_days").count() == 0
    touching = "select * from episodes a join daily d on a.city = d.city and d.avg_aqi > 100 and (d.date = a.start_date - 1 or d.date = a.end_date + 1)"
    assert spark.sql(touching).count() == 0


def test_trend_sums_to_category_counts(spark, small_dir):
    trend = reports.city_monthly_aqi_trend(spark, small_dir)
    days = sum(r.days_good + r.days_moderate + r.days_unhealthy_sg + r.days_unhealthy_plus for r in trend.collect())
    assert days == enrichment.enriched_station_days(spark, small_dir).where("date is not null").count()


def test_impact_holds_both_sides(spark, small_dir):
    impact = reports.correction_impact(spark, small_dir)
    after = impact.select("city", "date", *(c for c in impact.columns if c.endswith("_after")))
    assert rows(after) == rows(kpis_after_corrections(spark, small_dir))


def test_daily_air_quality_counts_each_reading_once(spark, small_dir):
    table = reports.station_day_air_quality(spark, small_dir)
    readings = enrichment.typed_readings(spark, small_dir).where("station_id is not null and date is not null")
    assert table.agg({"n_readings": "sum"}).first()[0] == readings.select("reading_id").distinct().count()


def test_share_sheet_from_csv(spark, scratch):
    with open(f"{scratch}/shares.csv", "w", encoding="utf-8") as file:
        file.write('renewable_share,city,line_no\n 0.5 ,"Å, ""b""\nc ",2\n,NA,3\nn/a,,4\n')
    found = renewable_shares_from_csv(spark, f"{scratch}/shares.csv").select("line_no", "city", "renewable_share")
    assert rows(found) == [(2, 'Å, "b"\nc ', 0.5), (3, "NA", None), (4, None, None)]
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as file:
        file.write("city,line_no\nOslo,2\n")
    with pytest.raises(ValueError, match="renewable_share"):
        renewable_shares_from_csv(spark, f"{scratch}/bad.csv")
