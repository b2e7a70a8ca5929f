"""Landed weather API responses: record lists, shape audit and weather rows.

Bodies are parsed once with ``try_parse_json`` into a VARIANT; invalid JSON
and empty text give null instead of failing the job.  The record list is the
``results`` member of an object body when that is an array, or the body
itself when it is an array.  Records are pulled out with ``posexplode`` and
their fields with ``try_variant_get``, all JVM-side; a response is one row,
so a large response is handled by one task without touching the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airshed.functions.parsing import parse_decimal, parse_iso_day

SHAPE_RESULTS = "results"
SHAPE_ARRAY = "array"
SHAPE_NO_RECORDS = "no_records"
SHAPE_MALFORMED = "malformed"

WEATHER_COLUMNS = [
    "payload_id",
    "pos",
    "station_id",
    "city",
    "lat",
    "lon",
    "date",
    "temp_c",
    "humidity",
    "precip_mm",
]


def _first(records: Column | str, limit: int | None) -> Column:
    return F.col(records) if limit is None and isinstance(records, str) else records if limit is None else F.slice(records, 1, limit)


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _is_object(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def _text(v: Column, path: str) -> Column:
    """The member as text when it is a non-empty string, else null."""
    t = _get(v, path, "string")
    is_string = F.schema_of_variant(_get(v, path, "variant")) == F.lit("STRING")
    return F.when(is_string & (F.length(t) > 0), t)


def with_record_list(payloads: DataFrame) -> DataFrame:
    """Add ``shape`` and ``records`` (array of VARIANT, null when there are none)."""
    # The parser stops after the first value; as the only element of an array, the body must be exactly one.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    parsed = payloads.withColumn("_v", F.when(F.size(whole) == 1, F.get(whole, F.lit(0))))
    results = _get(F.col("_v"), "$.results", "array<variant>")
    array = _get(F.col("_v"), "$", "array<variant>")
    shape = (
        F.when(F.col("_v").isNull(), F.lit(SHAPE_MALFORMED))
        .when(array.isNotNull(), F.lit(SHAPE_ARRAY))
        .when(results.isNotNull(), F.lit(SHAPE_RESULTS))
        .otherwise(F.lit(SHAPE_NO_RECORDS))
    )
    return parsed.withColumn("shape", shape).withColumn("records", F.coalesce(array, results)).drop("_v")


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per element of each record list, at every position, as JSON text."""
    listed = with_record_list(payloads).select("payload_id", F.posexplode("records").alias("pos", "_e"))
    return listed.select("payload_id", F.col("pos").cast("int").alias("pos"), F.to_json("_e").alias("record"))


def shape_audit(payloads: DataFrame, max_records: int | None = None) -> DataFrame:
    """Per response: shape, and how many records it gives, keeps and drops."""
    listed = with_record_list(payloads)
    records = F.coalesce(F.col("records"), F.array().cast("array<variant>"))
    n_objects = F.size(F.filter(records, _is_object))
    n_kept = F.size(F.filter(_first(records, max_records), _is_object))
    return listed.select(
        "payload_id",
        "shape",
        F.size(records).cast("long").alias("n_elements"),
        n_objects.cast("long").alias("n_objects"),
        n_kept.cast("long").alias("n_kept"),
    )


def answered_windows(payloads: DataFrame) -> DataFrame:
    """Per response: what it was asked for, when, and whether it holds any record (``usable``)."""
    usable = F.coalesce(F.exists("records", _is_object), F.lit(False))
    return with_record_list(payloads).select("provider", "window_start", "window_end", "fetched_at", usable.alias("usable"))


def weather_from_payloads(
    payloads: DataFrame, max_records: int | None = None, observation: Observation | None = None
) -> DataFrame:
    """Weather rows from the object records, at positions below ``max_records`` if it is given.

    * ``station_id``: first non-empty text of ``location``, then ``station_id``
    * ``city``: first non-empty text of ``city``, then ``place``, else 'Unknown'
    * ``lat``/``lon``: ``coordinates.latitude``/``longitude`` (zero kept)
    * ``date``: day of the first ten characters of a non-empty ``date.utc``
      (null if not a real day); otherwise the response's ``window_start``
    * ``temp_c``/``humidity``/``precip_mm``: ``temperature``/``humidity``/
      ``precipitation`` when a number or numeric text, else null

    With an ``observation``, the job's action also gathers the number of
    responses without records (malformed or no list), non-object elements
    skipped and records dropped beyond the cap.
    """
    listed = with_record_list(payloads)
    if observation is not None:
        records = F.coalesce(F.col("records"), F.array().cast("array<variant>"))
        objects = F.size(F.filter(records, _is_object))
        kept = F.size(F.filter(_first(records, max_records), _is_object))
        listed = listed.observe(
            observation,
            F.count(F.lit(1)).alias("payloads"),
            F.sum(F.when(F.col("shape") == SHAPE_MALFORMED, 1).otherwise(0)).alias("malformed"),
            F.sum(F.when(F.col("shape") == SHAPE_NO_RECORDS, 1).otherwise(0)).alias("without_records"),
            F.sum(F.size(records) - objects).alias("non_objects_skipped"),
            F.sum(objects - kept).alias("records_over_cap"),
        )
    return weather_from_listed(listed, max_records)


def weather_from_listed(listed: DataFrame, max_records: int | None = None) -> DataFrame:
    """Weather rows from responses that already carry ``records`` (see ``with_record_list``)."""
    return _weather_rows(listed, max_records).select(*WEATHER_COLUMNS)


def dated_weather(payloads: DataFrame) -> DataFrame:
    """All weather rows of the responses, with ``fetched_at`` and whether the date is the record's own."""
    return _weather_rows(with_record_list(payloads), None, "fetched_at")


def _weather_rows(listed: DataFrame, max_records: int | None, *carried: str) -> DataFrame:
    elements = listed.select(
        "payload_id",
        "window_start",
        *carried,
        F.posexplode(_first("records", max_records)).alias("pos", "e"),
    ).where(_is_object(F.col("e")))
    e = F.col("e")
    utc = _get(e, "$.date.utc", "string")
    date = F.when(F.length(utc) > 0, parse_iso_day(F.substring(utc, 1, 10))).otherwise(F.col("window_start"))
    return elements.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(_text(e, "$.location"), _text(e, "$.station_id")).alias("station_id"),
        F.coalesce(_text(e, "$.city"), _text(e, "$.place"), F.lit("Unknown")).alias("city"),
        _get(e, "$.coordinates.latitude", "double").alias("lat"),
        _get(e, "$.coordinates.longitude", "double").alias("lon"),
        date.alias("date"),
        parse_decimal(_get(e, "$.temperature", "string")).alias("temp_c"),
        parse_decimal(_get(e, "$.humidity", "string")).alias("humidity"),
        parse_decimal(_get(e, "$.precipitation", "string")).alias("precip_mm"),
        F.coalesce(F.length(utc) > 0, F.lit(False)).alias("own_date"),
        *carried,
    )
