"""Macro time series: newest loaded values, daily rate annualisation, monthly features and
incremental refresh bounds.

The series table is long: ``(series_id, day, value, loaded_at)``, one row per load.  Every
window here is partitioned by ``series_id``; a series has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.intervals import lit_date

# Series codes of the central-bank time series used by the business.
DAILY_RATE_A = "12"
DAILY_RATE_B = "11"
INFLATION_SERIES = ("433", "189")
ACTIVITY_SERIES = ("24364", "24363")
DEFAULT_RATE_SERIES = ("21082", "21083")
MONTHLY_SERIES = INFLATION_SERIES + ACTIVITY_SERIES + DEFAULT_RATE_SERIES
BUSINESS_DAYS_PER_YEAR = 252


def latest_values(series: DataFrame) -> DataFrame:
    """Per (series_id, day): value and loaded_at of the newest load (ties: larger value, null
    last) and the number of loads seen."""
    return series.groupBy("series_id", "day").agg(
        F.max_by(F.struct("value", "loaded_at"), F.struct("loaded_at", "value")).alias("_v"),
        F.count(F.lit(1)).alias("n_loads"),
    ).select("series_id", "day", "_v.value", "_v.loaded_at", "n_loads")


def series_values(series: DataFrame, ids: tuple[str, ...] | None = None) -> DataFrame:
    """Newest non-null value per series and day: ``series_id, day, value``."""
    src = series if ids is None else series.where(F.col("series_id").isin(*ids))
    return latest_values(src).where(F.col("value").isNotNull()).select("series_id", "day", "value")


def annualize(rate: Column) -> Column:
    """Percent per business day to percent per year: ``((1 + r/100)^252 - 1) * 100``, half-up to
    2 places."""
    yearly = (F.pow(F.lit(1.0) + rate.cast("double") / 100.0, BUSINESS_DAYS_PER_YEAR) - 1.0) * 100.0
    return F.round(yearly.cast("decimal(38,12)"), 2).cast("decimal(18,2)")


def daily_rates(series: DataFrame) -> DataFrame:
    """The two daily interest rates aligned by day, each annualised."""
    v = series_values(series, (DAILY_RATE_A, DAILY_RATE_B))
    per_day = v.groupBy("day").agg(
        F.max(F.when(F.col("series_id") == DAILY_RATE_A, F.col("value"))).alias("rate_a"),
        F.max(F.when(F.col("series_id") == DAILY_RATE_B, F.col("value"))).alias("rate_b"),
    )
    return per_day.select(
        "day", F.col("rate_a").cast("decimal(18,6)").alias("rate_a"), F.col("rate_b").cast("decimal(18,6)").alias("rate_b"),
        annualize(F.col("rate_a")).alias("annual_a"), annualize(F.col("rate_b")).alias("annual_b"),
    )


def _rows_window(n: int) -> Window:
    return Window.partitionBy("series_id").orderBy("day").rowsBetween(-(n - 1), 0)


def _full(expr: Column, n: int) -> Column:
    """``expr`` over the last ``n`` rows, null until ``n`` rows exist (rows, not months)."""
    return F.when(F.count(F.lit(1)).over(_rows_window(n)) == n, expr)


def inflation_features(series: DataFrame, ids: tuple[str, ...] = INFLATION_SERIES) -> DataFrame:
    """Monthly inflation features per series: factor, compounded 3/6/12-row and year-to-date
    rates, moving means and the first month the value may be used."""
    v = series_values(series, ids).withColumn("v", F.col("value").cast("double"))
    factor = F.lit(1.0) + F.col("v") / 100.0
    v = v.withColumn("factor", factor)
    ytd_w = Window.partitionBy("series_id", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cols = [
        F.col("series_id"), F.col("day").alias("month"), F.col("value"), F.col("factor"),
        *[(_full(F.product("factor").over(_rows_window(n)), n) - 1.0).alias(f"_a{n}") for n in (3, 6, 12)],
        ((F.product("factor").over(ytd_w) - 1.0) * 100.0).alias("ytd"),
        *[_full(F.avg("v").over(_rows_window(n)), n).alias(f"mean_{n}") for n in (3, 6, 12)],
        F.add_months(F.trunc("day", "month"), 2).alias("usable_from"),
    ]
    out = v.select(*cols)
    for n in (3, 6, 12):
        out = out.withColumn(f"acc_{n}", F.col(f"_a{n}") * 100.0).drop(f"_a{n}")
    return out.select("series_id", "month", "value", "factor", "acc_3", "acc_6", "acc_12", "ytd",
                      "mean_3", "mean_6", "mean_12", "usable_from")


def activity_index_features(series: DataFrame, ids: tuple[str, ...] = ACTIVITY_SERIES) -> DataFrame:
    """Percent change of an index level at lags of 1, 3, 6 and 12 rows and moving means."""
    v = series_values(series, ids).withColumn("v", F.col("value").cast("double"))
    w = Window.partitionBy("series_id").orderBy("day")
    pct = [
        (100.0 * (F.col("v") / F.when(F.lag("v", k).over(w) != 0, F.lag("v", k).over(w)) - 1.0)).alias(f"pct_{k}")
        for k in (1, 3, 6, 12)
    ]
    means = [_full(F.avg("v").over(_rows_window(n)), n).alias(f"mean_{n}") for n in (3, 6, 12)]
    return v.select("series_id", F.col("day").alias("month"), "value", *pct, *means)


def default_rate_features(series: DataFrame, ids: tuple[str, ...] = DEFAULT_RATE_SERIES) -> DataFrame:
    """Point differences of a rate at lags of 1, 3, 6 and 12 rows, relative monthly change and
    moving means; rates are never compounded."""
    v = series_values(series, ids).withColumn("v", F.col("value").cast("double"))
    w = Window.partitionBy("series_id").orderBy("day")
    diffs = [(F.col("v") - F.lag("v", k).over(w)).alias(f"diff_{k}") for k in (1, 3, 6, 12)]
    prev = F.lag("v", 1).over(w)
    rel = (100.0 * (F.col("v") / F.when(prev != 0, prev) - 1.0)).alias("rel_1")
    means = [_full(F.avg("v").over(_rows_window(n)), n).alias(f"mean_{n}") for n in (3, 6, 12)]
    return v.select("series_id", F.col("day").alias("month"), "value", *diffs, rel, *means)


def latest_weekday_before(as_of) -> Column:
    d = F.date_sub(lit_date(as_of), 1)
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_sub(d, 2)).otherwise(d)


def refresh_bounds(series: DataFrame, as_of) -> DataFrame:
    """What an incremental refresh must read and rewrite per series as of a date.

    Monthly series rewrite from 13 months before their last value and read 12 more months as
    warm-up, up to the first day of ``as_of``'s month.  Daily series read from the day after
    their last value up to the latest weekday before ``as_of``.
    """
    last = series_values(series).groupBy("series_id").agg(F.max("day").alias("last_day"))
    monthly = F.col("series_id").isin(*MONTHLY_SERIES)
    rewrite_from = F.when(monthly, F.add_months("last_day", -13)).otherwise(F.date_add("last_day", 1))
    out = last.withColumn("rewrite_from", rewrite_from).withColumn(
        "read_from", F.when(monthly, F.add_months("rewrite_from", -12)).otherwise(F.col("rewrite_from"))
    ).withColumn(
        "read_to", F.when(monthly, F.trunc(lit_date(as_of), "month")).otherwise(latest_weekday_before(as_of))
    )
    return out.select("series_id", "last_day", "read_from", "rewrite_from", "read_to",
                      (F.col("read_from") > F.col("read_to")).alias("nothing_to_do"))


def monthly_summary(series: DataFrame) -> DataFrame:
    """Value, mean of twelve months and change over twelve months of every monthly series: compounded
    for inflation, in percent for activity and in points for default rates."""
    parts = (
        (inflation_features(series), "acc_12"), (activity_index_features(series), "pct_12"), (default_rate_features(series), "diff_12"),
    )
    columns = [f.select("series_id", "month", F.col("value").cast("decimal(18,6)").alias("value"), "mean_12", F.col(c).alias("change_12")) for f, c in parts]
    return columns[0].unionByName(columns[1]).unionByName(columns[2])


def refresh_monthly(series: DataFrame, held: DataFrame | None, run) -> tuple[DataFrame, DataFrame]:
    """What an incremental run on the day ``run`` writes: rows as in ``monthly_summary`` with
    ``written_on``, and per series the range it read, the range it wrote and the rows.

    A series is rewritten from 13 months before its latest month held, at most from January six years
    before the run, and from there if nothing is held.  Twelve more months are read before that.
    Only loads before the day of the run are seen.
    """
    run_day = lit_date(run)
    seen = series.where(F.col("series_id").isin(*MONTHLY_SERIES) & (F.col("loaded_at") < run_day.cast("timestamp_ntz")))
    earliest = F.make_date(F.year(run_day) - 6, F.lit(1), F.lit(1))
    ranges = seen.select("series_id").distinct()
    if held is not None:
        ranges = ranges.join(held.groupBy("series_id").agg(F.max("month").alias("last")), "series_id", "left")
    else:
        ranges = ranges.withColumn("last", F.lit(None).cast("date"))
    # One row per series code in use.
    ranges = ranges.select("series_id", F.greatest(F.add_months("last", -13), earliest).alias("write_from"))
    ranges = F.broadcast(ranges.withColumn("read_from", F.add_months("write_from", -12)))
    read = seen.join(ranges, "series_id").where("day >= read_from").select(series.columns)
    rows = monthly_summary(read).join(ranges, "series_id").where("month >= write_from")
    report = rows.groupBy("series_id", "read_from", "write_from").agg(F.max("month").alias("write_to"), F.count(F.lit(1)).alias("n_rows"))
    return rows.drop("read_from", "write_from").withColumn("written_on", run_day), report.withColumn("run", run_day)
