"""Data-quality audits: duplicates, fan-out, gaps, registry problems, ranges,
unit agreement, lateness and quarantine.

All are grouped aggregates or equi-joins on station or station-day keys.
Per-key counts are taken before joining (``key_counts``), and distinct
counts are reduced to one distinct aggregate per query so Spark does not
expand the input once per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.measures import celsius_to_fahrenheit
from airshed.functions.parsing import parse_day, parse_decimal, strip_ws
from airshed.operators.dedup import join_null_safe, keep_first, key_counts
from airshed.session import spread

KEYS = ["station_id", "date"]
LATE_AFTER_HOURS = 48
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id: replays are identical copies of one reading."""
    return readings.dropDuplicates(["reading_id"])


def station_day_duplicates(readings: DataFrame) -> DataFrame:
    """Station-days with more than one distinct reading."""
    per_reading = (
        spread(_keyed(readings), readings.count(), *KEYS)
        .groupBy(*KEYS, "reading_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.first("aqi", ignorenulls=True).alias("aqi"))
    )
    return (
        per_reading.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("deliveries").alias("n_deliveries"),
            F.countDistinct("aqi").alias("n_distinct_aqi"),
            F.min("reading_id").alias("first_reading_id"),
        )
        .where(F.col("n_readings") > 1)
    )


def join_fanout(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Station-days (null equal to null) where one reading meets several weather rows."""
    r = key_counts(readings, KEYS, "n_reading_rows")
    w = key_counts(weather, KEYS, "n_weather_rows").where(F.col("n_weather_rows") > 1)
    out = join_null_safe(r, w, KEYS, "inner")
    return out.select(*KEYS, "n_reading_rows", "n_weather_rows", (F.col("n_reading_rows") * F.col("n_weather_rows")).alias("joined_rows"))


def weather_duplicate_days(weather: DataFrame) -> DataFrame:
    """Station-days delivered more than once, with how the temperatures disagree."""
    return (
        _keyed(weather)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("temp_c").alias("n_distinct_temp_c"),
            F.min("weather_id").alias("first_weather_id"),
            F.max("weather_id").alias("last_weather_id"),
        )
        .where(F.col("n_rows") > 1)
    )


def readings_without_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per station: distinct reading days, and those with no weather row."""
    days = _keyed(readings).select(*KEYS).distinct()
    have = _keyed(weather).select(*KEYS).distinct().withColumn("_w", F.lit(1))
    joined = days.join(have, KEYS, "left")
    return joined.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reading_days"),
        F.count(F.when(F.col("_w").isNull(), 1)).alias("days_without_weather"),
    )


def unregistered_stations(readings: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids reporting readings or weather that the registry lacks (exact text)."""
    r = readings.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    w = weather.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    seen = (
        r.select("station_id", F.lit(True).alias("r"), F.lit(False).alias("w"))
        .unionByName(w.select("station_id", F.lit(False).alias("r"), F.lit(True).alias("w")))
        .groupBy("station_id")
        .agg(F.max("r").alias("in_readings"), F.max("w").alias("in_weather"))
    )
    return seen.join(stations.select("station_id").distinct(), "station_id", "left_anti")


def registry_conflicts(stations: DataFrame) -> DataFrame:
    """Stations registered more than once, and how the registrations differ."""
    return (
        stations.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("city").alias("n_cities"),
            F.countDistinct("lat", "lon").alias("n_positions"),
            F.min("installed_on").alias("first_installed_on"),
            F.max("installed_on").alias("last_installed_on"),
        )
        .where(F.col("n_rows") > 1)
    )


def current_stations(stations: DataFrame) -> DataFrame:
    """The latest registration of each station; ties go to the smallest name."""
    order = F.struct(F.negative(F.unix_date("installed_on")).alias("o1"), F.col("station_name").alias("o2"))
    cols = ["station_name", "city", "lat", "lon", "installed_on", "status"]
    return (
        stations.groupBy("station_id")
        .agg(F.min_by(F.struct(*cols), order).alias("r"), F.count(F.lit(1)).alias("n_registrations"))
        .select("station_id", *[F.col("r")[c].alias(c) for c in cols], "n_registrations")
    )


def readings_with_station_info(readings_raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct reading with city and position from its current registration."""
    reg = current_stations(stations).select("station_id", F.col("city").alias("_city"), "lat", "lon")
    r = readings_raw.select("reading_id", "station_id").dropDuplicates(["reading_id"])
    out = r.join(reg, "station_id", "left")
    return out.select(
        "reading_id",
        "station_id",
        F.coalesce("_city", F.lit("Unknown")).alias("city"),
        "lat",
        "lon",
    )


def range_violations(readings: DataFrame, weather: DataFrame, shares: DataFrame) -> DataFrame:
    """Measure values outside their physical or documented ranges; nulls never offend."""

    def offending(df: DataFrame, table: str, id_col: str, checks: dict) -> DataFrame:
        items = [
            F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value"), bad.alias("bad"))
            for name, bad in checks.items()
        ]
        return (
            df.select(F.col(id_col).alias("row_id"), F.explode(F.array(*items)).alias("x"))
            .where(F.col("x.bad"))
            .select(F.lit(table).alias("source_table"), "row_id", "x.column_name", "x.value")
        )

    aq = offending(
        readings,
        "air_quality",
        "reading_id",
        {"aqi": ~F.col("aqi").between(0, 500), "co2_ppm": F.col("co2_ppm") <= 0},
    ).dropDuplicates(["row_id", "column_name"])
    we = offending(
        weather,
        "weather",
        "weather_id",
        {"humidity": ~F.col("humidity").between(0, 100), "precip_mm": F.col("precip_mm") < 0},
    )
    sh = offending(shares, "renewables", "line_no", {"renewable_share": ~F.col("renewable_share").between(0, 1)})
    return aq.unionByName(we).unionByName(sh)


def fahrenheit_from_celsius(weather: DataFrame) -> DataFrame:
    """Every weather row's Celsius temperature converted to Fahrenheit."""
    return weather.select("weather_id", "temp_c", celsius_to_fahrenheit("temp_c").alias("temp_f_from_c"))


def unit_mismatches(weather: DataFrame) -> DataFrame:
    """Weather rows whose stored Fahrenheit disagrees with the converted Celsius."""
    expected = celsius_to_fahrenheit("temp_c")
    return weather.where(
        F.col("temp_c").isNotNull() & F.col("temp_f").isNotNull() & (F.col("temp_f") != expected)
    ).select("weather_id", "station_id", "temp_c", "temp_f", expected.alias("expected_temp_f"))


def late_readings(readings: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per station: readings, dated readings, late ones, and the largest delay in hours.

    A reading's day ends at the midnight UTC after its date; it is late when
    it arrived more than ``late_after_hours`` after that.  Computed on epoch
    microseconds, so the session time zone plays no part.
    """
    r = distinct_readings(readings.where(F.col("station_id").isNotNull()))
    day_end = (F.unix_date("date").cast("long") + 1) * _MICROS_PER_DAY
    delay = F.unix_micros("received_at") - day_end
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("date").alias("n_dated"),
        F.count(F.when(delay > late_after_hours * _MICROS_PER_HOUR, 1)).alias("n_late"),
        (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def flag_bad_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with bad_date / bad_aqi flags.

    A text is bad when it is present, not blank, not 'NaN' (for AQI), and
    still fails to type.  Null, blank and 'NaN' are missing values.
    """
    date_t = strip_ws("date_text")
    aqi_t = strip_ws("aqi_text")
    both = raw.select(
        "reading_id",
        "station_id",
        F.col("date").alias("date_text"),
        F.col("aqi").alias("aqi_text"),
        parse_day("date").alias("_date"),
        parse_decimal("aqi").alias("_aqi"),
    )
    bad_date = F.col("date_text").isNotNull() & (date_t != "") & F.col("_date").isNull()
    bad_aqi = F.col("aqi_text").isNotNull() & (aqi_t != "") & (F.lower(aqi_t) != "nan") & F.col("_aqi").isNull()
    return both.select("reading_id", "station_id", "date_text", "aqi_text", bad_date.alias("bad_date"), bad_aqi.alias("bad_aqi"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: its null count and the table's row count (one pass)."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    )
    return counts.select(stacked.alias("x"), F.col("_total").alias("total_rows")).select(
        "x.column_name", "x.null_count", "total_rows"
    )


def weather_by_station(weather: DataFrame) -> DataFrame:
    """One row per station-day (null equal to null): the first-delivered weather row."""
    cols = ["weather_id", "city", "lat", "lon", "temp_c", "temp_f", "humidity", "precip_mm"]
    first = keep_first(weather, KEYS, ["weather_id"], cols)
    return first.select(
        *KEYS,
        "weather_id",
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        "lat",
        "lon",
        "temp_c",
        "temp_f",
        "humidity",
        "precip_mm",
    )


def station_dimension(weather: DataFrame) -> DataFrame:
    """One row per station seen in weather: city and position of its first row."""
    first = keep_first(weather.where(F.col("station_id").isNotNull()), ["station_id"], ["weather_id"], ["city", "lat", "lon"])
    return first.select("station_id", F.coalesce("city", F.lit("Unknown")).alias("city"), "lat", "lon")


def weather_null_audit(by_station: DataFrame) -> DataFrame:
    """One row: missing Celsius and Fahrenheit values (0 and 0 on an empty table)."""
    return by_station.agg(
        F.count(F.when(F.col("temp_c").isNull(), 1)).alias("null_temp_c"),
        F.count(F.when(F.col("temp_f").isNull(), 1)).alias("null_temp_f"),
    )
