"""Enrichment: readings joined to same-day weather and city renewable share,
gaps imputed with medians, one row per station and day.

Semantics.  Every reading row (replays included) joins every weather row of
the same ``(station_id, date)``, null equal to null, or keeps null weather.
The city is the weather's, null becoming ``'Unknown'``; each such row joins
every share row of exactly that city, or none.  Medians of ``temp_c``,
``humidity``, ``precip_mm`` and ``renewable_share`` are taken over all these
joined rows before deduplication and fill those columns' nulls.  Per
station-day the joined row kept is the first by reading order, then weather
order, then share-sheet line.

Plan.  Neither the fan-out join nor the deduplication needs every joined row:

* The kept row of a station-day is its first reading with the first weather
  row of that key and the first share row of that city.  Readings are first
  collapsed to one row per station-day (a map-side-combined ``min_by``), so
  the join runs on station-days, not readings.
* The joined multiset for the medians is described exactly by weights: a
  weather row of a key with ``n_r`` readings, whose city has ``n_s`` share
  rows, stands for ``n_r * max(n_s, 1)`` joined rows; a share row of city
  ``c`` occurs once per reading-weather pair of that city.  Only per-key
  counts are joined, and the medians run on value histograms
  (``operators.medians``).

The share sheet is aggregated to one row per city before it is joined, and
the one-row medians table is broadcast; everything else is left to the
optimizer and adaptive execution (sort-merge or broadcast by measured size,
skew splitting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.measures import celsius_to_fahrenheit
from airshed.operators.dedup import first_of, join_null_safe, keep_first
from airshed.operators.medians import histogram, weighted_medians
from airshed.session import checkpoint
from airshed.sources.schemas import require_columns

KEYS = ["station_id", "date"]
UNKNOWN_CITY = "Unknown"
READING_MEASURES = ["aqi", "co2_ppm", "pm25", "pm10", "o3"]
WEATHER_COLUMNS = ["city", "lat", "lon", "temp_c", "humidity", "precip_mm", "temp_f"]
IMPUTED = ["temp_c", "humidity", "precip_mm", "renewable_share"]
ENRICHED_COLUMNS = [
    "station_id",
    "date",
    *READING_MEASURES,
    "city",
    "lat",
    "lon",
    "temp_c",
    "humidity",
    "precip_mm",
    "renewable_share",
    "temp_f",
]
MEDIAN_COLUMNS = ["joined_rows"] + [f"median_{c}" for c in IMPUTED]


def _check_inputs(readings: DataFrame, weather: DataFrame, shares: DataFrame, reading_order, weather_order) -> None:
    require_columns("readings", readings.columns, KEYS + READING_MEASURES + list(reading_order))
    require_columns("weather", weather.columns, KEYS + WEATHER_COLUMNS + list(weather_order))
    require_columns("renewables", shares.columns, ["line_no", "city", "renewable_share"])
    clash = set(readings.columns) & set(WEATHER_COLUMNS)
    if clash:
        raise ValueError(f"readings and weather both carry {sorted(clash)}")


def reading_days(
    readings: DataFrame, reading_order: Sequence[str] = ("reading_id",), extra: Sequence[str] = ()
) -> DataFrame:
    """Per station-day: the number of reading rows and the first reading's measures and ``extra`` columns.

    One map-side-combined aggregate serves both the median weights and the
    kept rows, so the readings are scanned once.
    """
    return readings.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_r"), *first_of([*READING_MEASURES, *extra], list(reading_order))
    ).select(*KEYS, "n_r", *READING_MEASURES, *extra)


def joined_histogram(days: DataFrame, weather: DataFrame, shares: DataFrame, materialize: bool = True) -> DataFrame:
    """Value histograms of the joined rows, from per-key reading counts.

    A weather row of a key with ``n_r`` readings, whose city has ``n_s``
    share rows, stands for ``n_r * max(n_s, 1)`` joined rows; a reading key
    without weather stands for ``n_r * max(n_s('Unknown'), 1)`` rows with
    null weather.  A share row of city ``c`` occurs once per reading-weather
    pair of that city.  The histogram also carries the joined row count
    under the name ``joined_rows``.
    """
    w = weather.select(*KEYS, "city", *IMPUTED[:3])
    pairs = join_null_safe(days.select(*KEYS, "n_r"), w, KEYS, "left").withColumn(
        "city", F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY))
    )
    share_counts = shares.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n_s"))
    pairs = pairs.join(share_counts, "city", "left").withColumn(
        "m", F.col("n_r") * F.greatest(F.coalesce(F.col("n_s"), F.lit(0)), F.lit(1))
    )
    items = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in IMPUTED[:3]]
    items.append(F.struct(F.lit("joined_rows").alias("name"), F.lit(0.0).alias("value")))
    weather_values = pairs.select(F.explode(F.array(*items)).alias("v"), F.col("m").alias("weight")).select(
        "v.name", "v.value", "weight"
    )
    pairs_per_city = pairs.groupBy("city").agg(F.sum("n_r").alias("weight"))
    share_values = shares.join(pairs_per_city, "city").select(
        F.lit("renewable_share").alias("name"), F.col("renewable_share").cast("double").alias("value"), "weight"
    )
    return histogram(weather_values.unionByName(share_values), materialize)


def medians_from_histogram(hist: DataFrame, lower: bool = False) -> DataFrame:
    """One row: ``joined_rows`` and the four exact medians (``lower``: the lower middle values)."""
    medians = weighted_medians(hist.where(F.col("name") != "joined_rows"), IMPUTED, lower=lower)
    total = hist.where(F.col("name") == "joined_rows").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("joined_rows")
    )
    return total.crossJoin(medians).select(*MEDIAN_COLUMNS)


def joined_medians(
    readings: DataFrame, weather: DataFrame, shares: DataFrame, reading_order: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """One row: ``joined_rows`` and exact medians over the joined rows."""
    return medians_from_histogram(joined_histogram(reading_days(readings, reading_order), weather, shares))


def approx_joined_medians(readings: DataFrame, weather: DataFrame, shares: DataFrame) -> DataFrame:
    """One row: ``joined_rows`` and, per column, the lower of its two middle joined values.

    It is always a value that occurs, at most half a rank from the median.  Like
    the exact medians it comes from weighted counts, so a station-day with many
    readings and many weather rows is never expanded into their pairs.
    """
    return medians_from_histogram(joined_histogram(reading_days(readings), weather, shares), lower=True)


def enrich(
    readings: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    reading_order: Sequence[str] = ("reading_id",),
    weather_order: Sequence[str] = ("weather_id",),
    medians: DataFrame | None = None,
    add_fahrenheit: bool = False,
    materialize: bool = True,
    fill_gaps: bool = True,
) -> DataFrame:
    """Enriched station-days, one row per ``(station_id, date)`` of the readings.

    ``readings`` carry ``station_id, date, aqi, co2_ppm, pm25, pm10, o3`` and
    the ``reading_order`` columns; ``weather`` carries ``station_id, date,
    city, lat, lon, temp_c, humidity, precip_mm, temp_f`` and the
    ``weather_order`` columns; ``shares`` carries ``line_no, city,
    renewable_share``.  ``medians`` defaults to the exact joined medians;
    pass ``approx_joined_medians(...)`` to trade exactness for speed.  With
    ``add_fahrenheit`` the stored ``temp_f`` is replaced by the conversion of
    the filled ``temp_c``.  With ``materialize`` (the default) the
    station-day reading aggregate and the value histogram are checkpointed
    to the shared checkpoint folder, so the readings are scanned once and a
    lost executor re-reads the checkpoint instead of rerunning the scan.
    With ``fill_gaps=False`` the medians are neither computed nor applied;
    the rows, cities and reading measures are the same, which is all that
    plans reading only those columns (daily means, AQI buckets) need.
    """
    _check_inputs(readings, weather, shares, reading_order, weather_order)
    days = reading_days(readings, reading_order)
    if materialize and fill_gaps:  # else the rows are read once
        days = checkpoint(days)
    return enrich_days(days, weather, shares, weather_order, medians, add_fahrenheit, materialize, fill_gaps)


def enrich_days(
    days: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    weather_order: Sequence[str] = ("weather_id",),
    medians: DataFrame | None = None,
    add_fahrenheit: bool = False,
    materialize: bool = True,
    fill_gaps: bool = True,
    weather_extra: Sequence[str] = (),
    share_extra: Sequence[str] = (),
) -> DataFrame:
    """``enrich`` from a ``reading_days`` aggregate (counts and first readings per key).

    Further columns of ``days``, and those named of the other inputs, come from
    the kept rows and stand last.
    """
    extra = [c for c in days.columns if c not in (*KEYS, "n_r", *READING_MEASURES)] + [*weather_extra, *share_extra]
    if fill_gaps and medians is None:
        medians = medians_from_histogram(joined_histogram(days, weather, shares, materialize))

    first_reading = days.drop("n_r")
    first_weather = keep_first(weather, KEYS, list(weather_order), [*WEATHER_COLUMNS, *weather_extra])
    first_share = keep_first(shares.where(F.col("city").isNotNull()), ["city"], ["line_no"], ["renewable_share", *share_extra])

    rows = join_null_safe(first_reading, first_weather, KEYS, "left").withColumn(
        "city", F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY))
    )
    rows = rows.join(first_share, "city", "left")
    if fill_gaps:
        rows = rows.crossJoin(F.broadcast(medians.select(*[f"median_{c}" for c in IMPUTED])))
        for c in IMPUTED:
            rows = rows.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"median_{c}")))
    if add_fahrenheit:
        rows = rows.withColumn("temp_f", celsius_to_fahrenheit("temp_c"))
    return rows.select(*ENRICHED_COLUMNS, *extra)


def enrich_sources(readings: DataFrame, weather: DataFrame, shares: DataFrame) -> DataFrame:
    """``enrich`` for sources that lack optional columns or carry further ones.

    Required are the keys, ``aqi`` and ``co2_ppm`` of readings, the keys and
    ``city`` of weather, ``city`` of shares, and the ids that order each source's
    rows.  Optional measures that are absent are absent from the output, but
    ``temp_f`` is then converted from the filled ``temp_c``.  All other columns,
    the ids included, come unchanged from the rows kept for a station-day; two
    sources may not carry the same one.
    """
    require_columns("readings", readings.columns, [*KEYS, "aqi", "co2_ppm", "reading_id"])
    require_columns("weather", weather.columns, [*KEYS, "city", "weather_id"])
    require_columns("renewables", shares.columns, ["city", "line_no"])
    known = [(readings, READING_MEASURES), (weather, WEATHER_COLUMNS), (shares, ["renewable_share"])]
    absent = [c for df, columns in known for c in columns if c not in df.columns]
    convert = "temp_f" in absent and "temp_c" not in absent
    extras = [[c for c in df.columns if c not in (*KEYS, "city", *columns)] for df, columns in known]
    names = [c for extra in extras for c in extra]
    clash = {c for c in names if names.count(c) > 1 or c in (*ENRICHED_COLUMNS, "n_r")}
    if clash:
        raise ValueError(f"more than one source carries {sorted(clash)}")
    full = [
        df.withColumns({c: F.lit(None).cast("double") for c in columns if c in absent}) for df, columns in known
    ]
    days = checkpoint(reading_days(full[0], extra=extras[0]))
    rows = enrich_days(days, full[1], full[2], add_fahrenheit=convert, weather_extra=extras[1], share_extra=extras[2])
    return rows.drop(*[c for c in absent if not (convert and c == "temp_f")])
