"""Column expressions shared by the operators."""

from airshed.functions.measures import aqi_bucket, alignment_flag, celsius_to_fahrenheit
from airshed.functions.parsing import (
    nan_to_null,
    parse_day,
    parse_decimal,
    parse_iso_day,
    parse_list,
    strip_ws,
)

__all__ = [
    "aqi_bucket",
    "alignment_flag",
    "celsius_to_fahrenheit",
    "nan_to_null",
    "parse_day",
    "parse_decimal",
    "parse_iso_day",
    "parse_list",
    "strip_ws",
]
