"""Declared schemas of the input tables and the check made before reading.

Inputs are read with these schemas, so a plan never depends on inference.
The check compares each declared column, by name, with the stored file's
footer schema; it reads no rows.  Extra stored columns are allowed and
ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaError(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AIR_QUALITY = _struct(
    ("reading_id", T.LongType()),
    ("station_id", T.StringType()),
    ("date", T.StringType()),
    ("aqi", T.StringType()),
    ("co2_ppm", T.DoubleType()),
    ("pm25", T.DoubleType()),
    ("pm10", T.DoubleType()),
    ("o3", T.DoubleType()),
    ("received_at", T.TimestampType()),
)

WEATHER = _struct(
    ("weather_id", T.LongType()),
    ("station_id", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("date", T.StringType()),
    ("temp_c", T.DoubleType()),
    ("temp_f", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("precip_mm", T.DoubleType()),
)

WEATHER_PAYLOADS = _struct(
    ("payload_id", T.LongType()),
    ("provider", T.StringType()),
    ("window_start", T.DateType()),
    ("window_end", T.DateType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
)

STATIONS = _struct(
    ("station_id", T.StringType()),
    ("station_name", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("installed_on", T.DateType()),
    ("status", T.StringType()),
)

AQ_CORRECTIONS = _struct(
    ("correction_id", T.LongType()),
    ("station_id", T.StringType()),
    ("date", T.DateType()),
    ("aqi", T.DoubleType()),
    ("co2_ppm", T.DoubleType()),
    ("corrected_at", T.TimestampType()),
    ("reason", T.StringType()),
)

RENEWABLES = _struct(
    ("line_no", T.LongType()),
    ("city", T.StringType()),
    ("renewable_share", T.StringType()),
)

DECLARED = {
    "air_quality": AIR_QUALITY,
    "weather": WEATHER,
    "weather_payloads": WEATHER_PAYLOADS,
    "stations": STATIONS,
    "aq_corrections": AQ_CORRECTIONS,
    "renewables": RENEWABLES,
}

# Stored types accepted for a declared type (wider integer and timestamp forms).
_COMPATIBLE = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType(), T.LongType(), T.IntegerType()),
    T.TimestampType(): (T.TimestampType(), T.TimestampNTZType()),
}


def check_schema(name: str, stored: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise SchemaError unless every declared column is stored with a compatible type."""
    declared = declared or DECLARED[name]
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
            continue
        ok = _COMPATIBLE.get(field.dataType, (field.dataType,))
        if by_name[field.name] not in ok:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"table {name}: " + "; ".join(problems))


def require_columns(name: str, columns: list[str], required: list[str]) -> None:
    """Raise SchemaError when a plan's input lacks columns it needs."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise SchemaError(f"{name}: missing required columns {missing}")
