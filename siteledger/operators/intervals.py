"""Interval building blocks: clipping, sweep-line load segments and month splitting.

All interval arithmetic here treats both ends as inclusive.  Instead of expanding every interval
into its days, an interval becomes two change points (``+w`` on its first day, ``-w`` on the day
after its last).  Change points are summed per key and day first, so the partial aggregation runs
map-side and a key's later window holds at most one row per distinct change day, however many
intervals the key carries.  A hot site with millions of bookings therefore costs no more in the
window than a quiet one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def valid_period(start: Column, end: Column) -> Column:
    return start.isNotNull() & end.isNotNull() & (start <= end)


def clip_period(df: DataFrame, start: Column, end: Column, window_start, window_end,
                s_name: str = "s", e_name: str = "e") -> DataFrame:
    """Keeps rows whose valid period meets the window and adds the clipped bounds."""
    w0, w1 = lit_date(window_start), lit_date(window_end)
    return (
        df.where(valid_period(start, end) & (start <= w1) & (end >= w0))
        .withColumn(s_name, F.greatest(start, w0))
        .withColumn(e_name, F.least(end, w1))
    )


def change_points(df: DataFrame, keys: Sequence[str], s: str, e: str, weights: dict[str, Column]) -> DataFrame:
    """Per key and day, the summed change of each weight: ``+w`` at ``s`` and ``-w`` at ``e + 1``.

    ``weights`` maps output names to weight expressions evaluated on the interval rows.  Both
    change points come from one scan: each row emits a two-element array that is exploded, and
    the partial sums run before the shuffle.
    """
    keys = list(keys)
    opening = F.struct(F.col(s).alias("day"), *[w.alias(n) for n, w in weights.items()])
    closing = F.struct(F.date_add(F.col(e), 1).alias("day"), *[(-w).alias(n) for n, w in weights.items()])
    points = df.select(*keys, F.explode(F.array(opening, closing)).alias("_p")).select(*keys, "_p.*")
    return points.groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in weights])


def segments(points: DataFrame, keys: Sequence[str], weights: Sequence[str]) -> DataFrame:
    """Turns change points into constant-load segments ``[seg_start, seg_end]`` per key.

    The running sum of each weight is the load on the segment.  The last change of a key closes
    every interval, so it opens no segment.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("day")
    running = [F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in weights]
    return (
        points.select(*keys, "day", *running, F.lead("day").over(w).alias("_next"))
        .where(F.col("_next").isNotNull())
        .select(*keys, F.col("day").alias("seg_start"), F.date_sub("_next", 1).alias("seg_end"), *weights)
    )


def split_by_month(df: DataFrame, start: str = "seg_start", end: str = "seg_end") -> DataFrame:
    """Cuts each row's period at month ends: one row per month touched, with ``month`` (first
    day), ``p_start``, ``p_end`` and ``p_days``."""
    months = F.explode(F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"),
                                  F.expr("interval 1 month")))
    out = df.withColumn("month", months)
    return (
        out.withColumn("p_start", F.greatest(F.col(start), F.col("month")))
        .withColumn("p_end", F.least(F.col(end), F.last_day("month")))
        .withColumn("p_days", F.datediff("p_end", "p_start") + 1)
    )


def months_touched(start: Column, end: Column) -> Column:
    """Number of calendar months an inclusive period touches."""
    return (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start)) + 1
