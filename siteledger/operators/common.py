"""Generic keyed operators: newest row per key, flags for superseded rows, panel dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.text import fold, upper_trim

DEFAULT_DIGITAL_CAPACITY = 16


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compare structs field by field;
    nulls sort lowest).  Runs as a hash aggregate with ``max_by``, so it combines map-side before
    the shuffle and a hot key never gathers its rows in one task."""
    cols = df.columns
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_row"))
        .select("_row.*")
    )


def flag_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: str = "is_latest") -> DataFrame:
    """Keeps every row and marks the newest one per key (the losers are flagged, not dropped)."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn(flag, F.row_number().over(w) == 1)


def panel_capacity(panels: DataFrame) -> DataFrame:
    """Per site: digital flag and slot capacity ``K`` (face count for digital sites, 16 when it is
    null or 0; 1 for static sites)."""
    digital = fold("panel_type") == "DIGITAL"
    k = F.when(
        digital,
        F.when(F.coalesce(F.col("face_count"), F.lit(0)) == 0, F.lit(DEFAULT_DIGITAL_CAPACITY)).otherwise(
            F.col("face_count")
        ),
    ).otherwise(F.lit(1))
    return panels.select("site_id", digital.alias("digital"), k.cast("int").alias("K"))


def panel_faces(panels: DataFrame) -> DataFrame:
    """One row per sellable face: site, trimmed upper-case face code, digital flag and ``K``."""
    cap = panel_capacity(panels)
    faces = (
        panels.select("site_id", F.explode("faces").alias("face"))
        .select("site_id", upper_trim("face").alias("face"))
        .where(F.col("face").isNotNull() & (F.col("face") != ""))
        .distinct()
    )
    return faces.join(cap, "site_id")


def with_month_spine(df: DataFrame, window_start, window_end, name: str = "month") -> DataFrame:
    """Adds one row per window month to every row of ``df`` (a per-row explode, not a join)."""
    from siteledger.operators.intervals import lit_date

    seq = F.sequence(F.trunc(lit_date(window_start), "month"), F.trunc(lit_date(window_end), "month"),
                     F.expr("interval 1 month"))
    return df.withColumn(name, F.explode(seq))
