"""Daily series of a station: gaps filled in time, and the day on which a level changed.

Both take one row per station and day, so a station's series is bounded by the calendar
however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_GAP = 7
LEAST_DAYS = 7
SAME = 1e-9
"""Relative difference below which two values count as equal."""


def filled_temperatures(days: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Every day from a station's first to its last: station_id, date, temp_c and status.

    Up to ``longest_gap`` unknown days between two measured ones lie on the line between
    them (``interpolated``); all other unknown days are ``missing``.
    """
    by_day = Window.partitionBy("station_id").orderBy("date")
    edge = F.lag("date").over(by_day).isNull() | F.lead("date").over(by_day).isNull()
    keyed = days.where("station_id is not null and date is not null").select("station_id", "date", "temp_c", edge.alias("edge"))
    # A span runs from a measured day, or the first or last one, to the day before the next such day.
    spans = keyed.where("temp_c is not null or edge").select(
        "station_id",
        "date",
        F.col("temp_c").alias("begin"),
        F.lead("temp_c").over(by_day).alias("end"),
        F.coalesce(F.datediff(F.lead("date").over(by_day), "date"), F.lit(1)).alias("length"),
    )
    each = spans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
    between = F.col("begin") + (F.col("end") - F.col("begin")) * F.col("step") / F.col("length")
    temp = F.when(F.col("step") == 0, F.col("begin")).when(F.col("length") <= longest_gap + 1, between)
    status = F.when(F.col("temp_c").isNull(), "missing").when(F.col("step") == 0, "measured").otherwise("interpolated")
    filled = each.select("station_id", F.date_add("date", F.col("step")).alias("date"), temp.alias("temp_c"), "step")
    return filled.select("station_id", "date", "temp_c", status.alias("status"))


def level_shifts(days: DataFrame, value: str, least_days: int = LEAST_DAYS) -> DataFrame:
    """The split of each station's series into two levels that leaves the least squared deviations.

    Each part has ``least_days`` or more; of equal splits the earliest counts.  ``explained``
    is the share of all squared deviations that the two levels account for.  Stations with
    too few days or one constant value have no row.
    """
    station = Window.partitionBy("station_id")
    before = station.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.where(F.col("station_id").isNotNull() & F.col("date").isNotNull() & F.col(value).isNotNull())
    centred = known.select(
        "station_id",
        "date",
        F.count(F.lit(1)).over(station).alias("n"),
        F.avg(value).over(station).alias("mean"),
        (F.max(value).over(station) - F.min(value).over(station) > SAME * F.max(F.abs(value)).over(station)).alias("varies"),
        (F.col(value) - F.avg(value).over(station)).alias("off"),
    )
    sums = centred.where("varies").withColumns(
        {"k": F.count(F.lit(1)).over(before), "head": F.sum("off").over(before), "total": F.sum(F.col("off") * F.col("off")).over(station)}
    )
    splits = sums.where((F.col("k") >= least_days) & (F.col("n") - F.col("k") >= least_days))
    # With deviations from the common mean, the two parts' sums are head and -head.
    rest = F.col("total") - F.col("head") * F.col("head") * F.col("n") / (F.col("k") * (F.col("n") - F.col("k")))
    splits = splits.withColumn("rest", F.greatest(rest, F.lit(0.0))).withColumn("least", F.min("rest").over(station))
    first = splits.where(F.col("rest") <= F.col("least") * (1 + SAME)).groupBy("station_id").agg(
        F.min_by(F.struct("n", "date", "mean", "head", "k", "rest", "total"), "date").alias("s")
    )
    return first.select(
        "station_id",
        F.col("s.n").alias("n_days"),
        F.col("s.date").alias("shift_date"),
        (F.col("s.mean") + F.col("s.head") / F.col("s.k")).alias("mean_before"),
        (F.col("s.mean") - F.col("s.head") / (F.col("s.n") - F.col("s.k"))).alias("mean_after"),
        (1 - F.col("s.rest") / F.col("s.total")).alias("explained"),
    )
