"""Column expressions that type raw text and clean measures.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A day as text: YYYY-MM-DD, alone or followed by 'T' or one space and a time
# hh:mm:ss, optionally followed by 'Z' or a +hh:mm / -hh:mm offset.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?$"

# Exactly YYYY-MM-DD.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of raw text: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_decimal(c: Column | str) -> Column:
    """Text to double when, trimmed, it is a decimal number; otherwise null.

    Empty text, 'NaN', 'N/A', comma decimals and suffixed forms such as '12d'
    give null.  Values are never rescaled: sentinels such as -1 or 999 stay.
    """
    text = strip_ws(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_day(c: Column | str) -> Column:
    """The calendar day written at the start of a date or timestamp text.

    A zone suffix never shifts the day: '2025-01-01T23:30:00-06:00' is
    2025-01-01.  Text of another shape, or an impossible day such as
    2025-02-30, gives null.
    """
    text = strip_ws(c)
    return F.when(text.rlike(DAY_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_iso_day(c: Column | str) -> Column:
    """Exactly YYYY-MM-DD text naming a real day, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: turn it into null so aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_list(text: str | None) -> list[str]:
    """Comma-separated parameter text to a list of trimmed, non-blank items."""
    if text is None:
        return []
    return [item.strip() for item in text.split(",") if item.strip()]
