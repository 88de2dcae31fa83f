"""Site cost lookups: as-of monthly cost, nearest-year cost and cost composition.

``site_costs`` holds three forms: monthly totals (month set, category null), yearly totals (month
null) and monthly amounts by category.  Periods may be loaded again later; the newest load wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.common import latest_per_key


def monthly_totals(costs: DataFrame) -> DataFrame:
    """Newest monthly total per (site, year, month): ``site_id, period, amount``."""
    rows = costs.where(F.col("month").isNotNull() & F.col("category").isNull()).select(
        "site_id", "year", "month", "amount", "loaded_at", "cost_id"
    )
    newest = latest_per_key(rows, ["site_id", "year", "month"], [F.col("loaded_at"), F.col("cost_id")])
    return newest.select("site_id", F.make_date("year", "month", F.lit(1)).alias("period"), "amount")


def asof_monthly_cost(site_months: DataFrame, costs: DataFrame, month_col: str = "month") -> DataFrame:
    """As-of join: for every ``(site_id, month)`` row, the amount of the latest monthly total at
    or before that month (0 when there is none or its amount is null).

    Cost periods and requested months are unioned per site and a running ``last`` carries the
    newest period forward; no range join is needed and a site's window holds only its own cost
    periods and requested months.
    """
    periods = monthly_totals(costs).select(
        "site_id", F.col("period").alias("_t"), F.struct(F.col("amount").alias("a")).alias("_c"),
        F.lit(0).alias("_req"),
    )
    wanted = site_months.select("site_id", F.col(month_col).alias("_t"),
                                F.lit(None).cast("struct<a:decimal(19,2)>").alias("_c"), F.lit(1).alias("_req"))
    w = Window.partitionBy("site_id").orderBy("_t", "_req").rowsBetween(Window.unboundedPreceding, 0)
    carried = periods.unionByName(wanted).select(
        "site_id", "_t", "_req", F.last("_c", ignorenulls=True).over(w).alias("_c")
    )
    found = carried.where(F.col("_req") == 1).select(
        "site_id", F.col("_t").alias(month_col), F.coalesce(F.col("_c.a"), F.lit(0)).cast("decimal(19,2)").alias("monthly_cost")
    ).distinct()
    return site_months.join(found, ["site_id", month_col], "left").withColumn(
        "monthly_cost", F.coalesce("monthly_cost", F.lit(0).cast("decimal(19,2)"))
    )


def yearly_cost_segments(costs: DataFrame) -> DataFrame:
    """Yearly totals as ranges of period years they apply to.

    The nearest-year rule (closest year not after the period, otherwise the closest later year)
    makes each yearly total cover the period years from its own year up to the year before the
    next total; the first total also covers all earlier years and the last all later ones.
    Returns ``site_id, y_lo, y_hi, amount`` with the newest load (then highest id) per year and a
    null amount counted as 0.
    """
    rows = costs.where(F.col("month").isNull() & F.col("category").isNull()).select(
        "site_id", "year", "amount", "loaded_at", "cost_id"
    )
    per_year = latest_per_key(rows, ["site_id", "year"], [F.col("loaded_at"), F.col("cost_id")])
    w = Window.partitionBy("site_id").orderBy("year")
    return per_year.select(
        "site_id",
        F.when(F.lag("year").over(w).isNull(), F.lit(-1_000_000)).otherwise(F.col("year")).alias("y_lo"),
        F.coalesce(F.lead("year").over(w) - 1, F.lit(1_000_000)).alias("y_hi"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(19,2)").alias("amount"),
    )


def yearly_cost_over_months(ranges: DataFrame, costs: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """Sum of monthly cost (yearly amount / 12, nearest year) over every month from ``first`` to
    ``last`` (month starts, inclusive) for each row of ``ranges``, identified by ``keys`` (which
    include ``site_id``).

    Months are counted arithmetically per yearly segment, so even an open-ended range (to year
    9999) costs one joined row per segment rather than one row per month.  Adds ``cost`` (double).
    """
    seg = yearly_cost_segments(costs)
    first_idx = F.year(first) * 12 + F.month(first) - 1
    last_idx = F.year(last) * 12 + F.month(last) - 1
    bounds = ranges.select(*keys, first_idx.alias("_f"), last_idx.alias("_l"))
    joined = bounds.join(seg, "site_id")
    lo = F.greatest(F.col("_f"), F.col("y_lo") * 12)
    hi = F.least(F.col("_l"), F.col("y_hi") * 12 + 11)
    months = F.greatest(hi - lo + 1, F.lit(0))
    totals = joined.groupBy(*keys).agg((F.sum(months * F.col("amount")).cast("double") / 12.0).alias("cost"))
    return ranges.join(totals, keys, "left").withColumn("cost", F.coalesce("cost", F.lit(0.0)))


def cost_composition(costs: DataFrame, as_of) -> DataFrame:
    """Cost by category in each site's latest categorised month at or before ``as_of``'s month;
    only categories whose summed amount is positive, with their share of the month's positive
    total."""
    from siteledger.operators.intervals import lit_date

    cutoff = F.year(lit_date(as_of)) * 12 + F.month(lit_date(as_of))
    rows = costs.where(F.col("category").isNotNull() & F.col("month").isNotNull()).where(
        F.col("year") * 12 + F.col("month") <= cutoff
    )
    latest = rows.groupBy("site_id").agg(F.max(F.col("year") * 12 + F.col("month")).alias("_p"))
    picked = rows.join(latest, "site_id").where(F.col("year") * 12 + F.col("month") == F.col("_p"))
    by_cat = picked.groupBy("site_id", "year", "month", "category").agg(
        F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(19,2)").alias("amount")
    ).where(F.col("amount") > 0)
    w = Window.partitionBy("site_id")
    return by_cat.select(
        "site_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "category",
        "amount", (F.col("amount").cast("double") * 100.0 / F.sum(F.col("amount").cast("double")).over(w)).alias("share_pct"),
    )
