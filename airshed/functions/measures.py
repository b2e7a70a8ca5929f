"""Unit conversion and the labels the KPIs assign."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AQI category upper bounds (inclusive) and their labels, in ascending order;
# anything above the last bound, or a missing AQI, is UNHEALTHY_PLUS.
AQI_BUCKETS = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for SG")]
UNHEALTHY_PLUS = "Unhealthy+"

# Clean-energy alignment labels and thresholds: aligned when the renewable
# share is at least 0.5 and the AQI is at most 100.
ALIGNED = "Aligned"
NEEDS_IMPROVEMENT = "Needs Improvement"
MIN_ALIGNED_SHARE = 0.5
MAX_ALIGNED_AQI = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def celsius_to_fahrenheit(c: Column | str) -> Column:
    """Fahrenheit rounded to one decimal, like Python's ``round(x, 1)``.

    ``c * 9 / 5 + 32`` is evaluated in that order on doubles, then rounded to
    the nearest one-decimal number using the exact binary value, with exact
    ties to the even digit.  ``format_number`` rounds that way (half-even on
    the exact value), whereas ``round``/``bround`` first move to a decimal
    representation and disagree on some inputs.  Null stays null.
    """
    f = _col(c) * F.lit(9) / F.lit(5) + F.lit(32)
    text = F.regexp_replace(F.call_function("format_number", f, F.lit("0.0")), ",", "")
    return F.when(f.isNotNull() & ~F.isnan(f), text.try_cast("double"))


def aqi_bucket(aqi: Column | str) -> Column:
    """AQI category label.  A missing AQI falls in the worst bucket."""
    a = _col(aqi)
    expr = None
    for bound, label in AQI_BUCKETS:
        expr = F.when(a <= bound, label) if expr is None else expr.when(a <= bound, label)
    return expr.otherwise(UNHEALTHY_PLUS)


def alignment_flag(share: Column | str, avg_aqi: Column | str) -> Column:
    """'Aligned' when share >= 0.5 and AQI <= 100, else 'Needs Improvement' (nulls included)."""
    cond = (_col(share) >= MIN_ALIGNED_SHARE) & (_col(avg_aqi) <= MAX_ALIGNED_AQI)
    return F.when(cond, ALIGNED).otherwise(NEEDS_IMPROVEMENT)
