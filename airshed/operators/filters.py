"""Input restrictions applied before enrichment: a station list and a date window.

Both are plain predicates on scan columns, so Catalyst pushes them into the
Parquet scan where the column is stored typed; restricting before the
enrichment means medians and rolling means see only the chosen data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_STATIONS = "ST9990001,ST0000001"
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-03-31"


def _day(d: dt.date | str | None) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(d)


def station_predicate(station_ids: Sequence[str], col: str = "station_id") -> Column:
    """Exact match against the ids; no ids matches nothing, null never matches."""
    ids = list(station_ids)
    if not ids:
        return F.lit(False)
    return F.col(col).isin(ids)


def window_predicate(start: dt.date | str | None, end: dt.date | str | None, col: str = "date") -> Column:
    """Inclusive window; an absent bound does not restrict; null dates fail any bound."""
    start, end = _day(start), _day(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return cond


def for_stations(df: DataFrame, station_ids: Sequence[str]) -> DataFrame:
    return df.where(station_predicate(station_ids))


def in_window(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    return df.where(window_predicate(start, end))
