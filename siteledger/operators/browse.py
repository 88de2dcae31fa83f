"""Browsing helpers for filter menus and searches: free-text and value filters, facet values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteledger.functions.text import upper_trim
from siteledger.operators.intervals import lit_date

MAX_FACET_VALUES = 80


def filter_table(df: DataFrame, text: str | None = None, values: dict[str, Sequence[str]] | None = None,
                 date_ranges: dict[str, tuple] | None = None) -> DataFrame:
    """Rows where some text column contains ``text`` (ignoring case), every listed column's
    trimmed upper-case value is in its list, and every date column lies in its inclusive range.
    Null values never match."""
    cond = F.lit(True)
    if text:
        t = text.lower()
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        any_col = F.lit(False)
        for c in cols:
            any_col = any_col | F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
        cond = cond & any_col
    for c, allowed in (values or {}).items():
        cond = cond & F.coalesce(upper_trim(c).isin(*[str(v).strip().upper() for v in allowed]), F.lit(False))
    for c, (lo, hi) in (date_ranges or {}).items():
        cond = cond & F.coalesce(F.col(c).between(lit_date(lo), lit_date(hi)), F.lit(False))
    return df.where(cond)


def facet_values(df: DataFrame, columns: Sequence[str], limit: int = MAX_FACET_VALUES) -> DataFrame:
    """Sorted distinct non-blank values per column as text, positions 1..n; a column with more
    than ``limit`` distinct values gives no rows."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.trim(F.col(c).cast("string")).alias("value")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    per_col = Window.partitionBy("column_name")
    counted = pairs.withColumn("_n", F.count(F.lit(1)).over(per_col)).where(F.col("_n") <= limit)
    return counted.select("column_name", "value", F.row_number().over(per_col.orderBy("value")).cast("int").alias("position"))
