"""Keep-first deduplication.

``keep_first`` keeps, per key, the whole row that sorts first by the order
columns.  It is a grouped ``min_by`` aggregate rather than a ranking window:
the aggregate combines map-side, so a key holding a large share of all rows
(a reference-grade station, or the null key) is reduced inside every task
before the shuffle instead of landing whole in one window partition.  Null
keys form one group, as null equals null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    ``columns`` (default: every non-key column) are taken from that row.
    Ties on the order columns pick any of the tied rows, so the order must
    identify a row or tied rows must be identical; an empty order is for
    inputs whose keys are already unique.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    columns = list(columns)
    return df.groupBy(*keys).agg(*first_of(columns, order)).select(*keys, *columns)


def first_of(columns: Sequence[str], order: Sequence[str]) -> list:
    """Aggregates taking each column from the row first by ``order``.

    With one order column each column gets its own ``min_by``: numeric
    columns then keep fixed-width aggregation buffers and Spark can use the
    hash aggregate, where a ``min_by`` over a struct forces the sort-based
    one.  All columns come from the same row because the order identifies
    it (or the tied rows are identical).
    """
    if not order:
        return [F.min_by(F.col(c), F.lit(0)).alias(c) for c in columns]
    if len(order) == 1:
        return [F.min_by(F.col(c), F.col(order[0])).alias(c) for c in columns]
    first = F.min_by(F.struct(*columns), F.struct(*order))
    return [first[c].alias(c) for c in columns]


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key (null keys grouped together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` with null equal to null, keeping the left key columns once."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
