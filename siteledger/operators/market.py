"""Market data: intraday FX quotes, daily bars, currency conversion and chained indices.

Market tables have one row per symbol and day (a handful of symbols), so their size is bounded by
the calendar rather than by business volume.  Per-symbol windows are partitioned by symbol.  The
index chains (a running product over days) and the FX carry-forward run over a single daily
series; those windows have no partition key by nature and hold one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.intervals import lit_date
from siteledger.operators.series import DAILY_RATE_A, latest_values

FX_SYMBOL = "USDBRL"
BASKET = "OOH_BASKET"
BASKET_SIZE = 23
# Weights of the composite media index by block, and the daily interest rate it subtracts.
COMPOSITE_WEIGHTS = {"OOH_BASKET": 0.60, "CONSUMO": 0.15, "IMOBILIARIO": 0.10, "INDUSTRIAL": 0.10}
RATE_WEIGHT = 0.05
RATE_SCALE_THRESHOLD = 0.01
RETURN_LOOKBACK_DAYS = 10


def _round_half_up_double(c: Column, scale: int, precision: int = 18) -> Column:
    return F.round(c.cast("decimal(38,12)"), scale).cast(f"decimal({precision},{scale})")


def round_to_millis(ts: Column) -> Column:
    """Rounds a timestamp to the nearest millisecond, half up."""
    whole = F.date_trunc("second", ts)
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000
    millis = F.floor((micros + 500) / 1000)
    return (whole + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (millis / 1000.0).cast("decimal(8,6)"))).cast(
        "timestamp_ntz"
    )


def fx_quotes(quotes: DataFrame) -> DataFrame:
    """Clean intraday dollar quotes: complete quotes only, time to the millisecond, prices to 5
    places (half up), highest bid and highest ask per timestamp."""
    q = quotes.where(
        (F.col("kind") == "QUOTE") & (F.col("symbol") == FX_SYMBOL)
        & F.col("quoted_at").isNotNull() & F.col("bid").isNotNull() & F.col("ask").isNotNull()
    )
    return q.select(
        round_to_millis(F.col("quoted_at")).alias("quoted_at"),
        _round_half_up_double(F.col("bid"), 5).alias("bid"),
        _round_half_up_double(F.col("ask"), 5).alias("ask"),
    ).groupBy("quoted_at").agg(F.max("bid").alias("bid"), F.max("ask").alias("ask"))


def daily_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (symbol, day): the newest fetch (ties: larger close) among bars with a close."""
    bars = quotes.where((F.col("kind") == "BAR") & F.col("close").isNotNull())
    return bars.groupBy("symbol", "day").agg(
        F.max_by(F.struct("segment", "currency", "close"), F.struct("fetched_at", "close")).alias("_b")
    ).select("symbol", "day", "_b.segment", "_b.currency", "_b.close")


def with_returns(bars: DataFrame) -> DataFrame:
    """Adds ``ret``: close over the symbol's previous bar's close, minus 1."""
    w = Window.partitionBy("symbol").orderBy("day")
    return bars.withColumn("ret", F.col("close") / F.lag("close").over(w) - 1.0)


def chain_index(daily: DataFrame, factor_col: str, out: str, base: float = 100.0) -> DataFrame:
    """``out`` is ``base`` on the first day and the previous value times the day's factor after."""
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(Window.orderBy("day")) == 1
    factor = F.when(first, F.lit(1.0)).otherwise(F.col(factor_col))
    return daily.withColumn("_f", factor).withColumn(out, F.lit(base) * F.product("_f").over(w)).drop("_f")


def daily_fx_rate(quotes: DataFrame, days: DataFrame) -> DataFrame:
    """For every day of ``days``: the bid of the latest clean quote of that day, carried forward
    from earlier days without quotes."""
    fx = fx_quotes(quotes)
    per_day = fx.groupBy(F.to_date("quoted_at").alias("day")).agg(
        F.max_by("bid", "quoted_at").cast("double").alias("_rate")
    )
    cal = days.select("day").distinct().join(per_day, "day", "full_outer")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return cal.select("day", F.last("_rate", ignorenulls=True).over(w).alias("fx"))


def convert_prices(quotes: DataFrame, segment: str = "OOH_GLOBAL", currency: str = "USD") -> DataFrame:
    """Dollar-priced media stocks converted to reais with the day's last quote carried forward;
    starts on the first day every such symbol has a bar and a rate exists."""
    bars = daily_bars(quotes).where((F.col("segment") == segment) & (F.col("currency") == currency))
    rates = daily_fx_rate(quotes, bars)
    n_symbols = bars.agg(F.countDistinct("symbol")).scalar()
    start = (
        bars.groupBy("day").agg(F.countDistinct("symbol").alias("k")).join(rates, "day")
        .where(F.col("fx").isNotNull() & (F.col("k") == n_symbols)).agg(F.min("day")).scalar()
    )
    kept = bars.join(rates, "day").where(F.col("day") >= start)
    w = Window.partitionBy("symbol").orderBy("day")
    kept = kept.select("symbol", "day", F.col("close").alias("close_usd"), "fx",
                       (F.col("close") * F.col("fx")).alias("close_brl"))
    return kept.select(
        "*",
        (100.0 * (F.col("close_usd") / F.lag("close_usd").over(w) - 1.0)).alias("pct_usd"),
        (100.0 * (F.col("close_brl") / F.lag("close_brl").over(w) - 1.0)).alias("pct_brl"),
    )


def weighted_index(quotes: DataFrame, segment: str = BASKET, n_members: int = BASKET_SIZE) -> DataFrame:
    """Equal-weight basket index chained from 100; members without a return on a day are left
    out and the weights of the others renormalised."""
    bars = with_returns(daily_bars(quotes).where(F.col("segment") == segment))
    weight = 1.0 / n_members
    per_day = bars.groupBy("day").agg(
        F.sum(F.when(F.col("ret").isNotNull(), F.col("ret") * weight)).alias("_wr"),
        F.sum(F.when(F.col("ret").isNotNull(), F.lit(weight))).alias("_w"),
        F.count("ret").cast("int").alias("n_members"),
    )
    daily = per_day.withColumn(
        "day_return", F.when(F.col("n_members") > 0, F.col("_wr") / F.col("_w")).otherwise(F.lit(0.0))
    ).withColumn("_factor", 1.0 + F.col("day_return"))
    return chain_index(daily, "_factor", "index_value").select("day", "index_value", "day_return", "n_members")


def _rate_series(series: DataFrame, series_id: str = DAILY_RATE_A) -> DataFrame:
    v = latest_values(series.where(F.col("series_id") == series_id)).select("day", F.col("value").cast("double").alias("r"))
    med = v.agg(F.median(F.abs("r"))).scalar()
    return v.select("day", F.when(med > RATE_SCALE_THRESHOLD, F.col("r") / 100.0).otherwise(F.col("r")).alias("rate"))


def composite_index(quotes: DataFrame, series: DataFrame) -> DataFrame:
    """Composite media index: weighted block returns minus a share of the daily interest rate,
    on the union of block and rate days (missing parts count 0), chained from 100."""
    bars = with_returns(daily_bars(quotes).where(F.col("segment").isin(*COMPOSITE_WEIGHTS)))
    blocks = bars.groupBy("day").agg(*[
        F.avg(F.when(F.col("segment") == seg, F.col("ret"))).alias(seg) for seg in COMPOSITE_WEIGHTS
    ])
    rate = _rate_series(series)
    days = blocks.join(rate, "day", "full_outer")
    parts = {seg: F.coalesce(F.col(seg), F.lit(0.0)) for seg in COMPOSITE_WEIGHTS}
    r = F.coalesce(F.col("rate"), F.lit(0.0))
    composite = sum((F.lit(w) * parts[seg] for seg, w in COMPOSITE_WEIGHTS.items()), F.lit(0.0)) - RATE_WEIGHT * r
    daily = days.select(
        "day",
        parts["OOH_BASKET"].alias("basket"), parts["CONSUMO"].alias("consumer"),
        parts["IMOBILIARIO"].alias("property"), parts["INDUSTRIAL"].alias("industrial"),
        r.alias("rate"), composite.alias("composite"),
    ).withColumn("_factor", 1.0 + F.col("composite"))
    return chain_index(daily, "_factor", "index_value").drop("_factor")


def global_index(converted: DataFrame) -> DataFrame:
    """Equal-weight index of the converted stocks in dollars and reais, only on days where every
    symbol has a return; chained from 100."""
    n = converted.agg(F.countDistinct("symbol")).scalar()
    per_day = converted.where(F.col("pct_usd").isNotNull()).groupBy("day").agg(
        F.countDistinct("symbol").alias("_k"),
        F.avg(F.col("pct_usd") / 100.0).alias("ret_usd"),
        F.avg(F.col("pct_brl") / 100.0).alias("ret_brl"),
    )
    common = per_day.where(F.col("_k") == n).select("day", "ret_usd", "ret_brl")
    out = chain_index(common.withColumn("_fu", 1.0 + F.col("ret_usd")), "_fu", "index_usd")
    out = chain_index(out.withColumn("_fb", 1.0 + F.col("ret_brl")), "_fb", "index_brl")
    return out.select("day", "index_usd", "index_brl")


def benchmark_returns(quotes: DataFrame, window_start, window_end) -> DataFrame:
    """Monthly compounded and accumulated returns per symbol over window months; daily returns
    use the previous priced day when it is at most 10 days earlier; the first month is 0."""
    price = quotes.where((F.col("kind") == "BAR") & F.col("close").isNotNull()).groupBy("symbol", "day").agg(
        F.max("close").alias("price")
    )
    w = Window.partitionBy("symbol").orderBy("day")
    prev_day, prev_price = F.lag("day").over(w), F.lag("price").over(w)
    daily = price.select(
        "symbol", "day",
        F.when(F.datediff(F.col("day"), prev_day) <= RETURN_LOOKBACK_DAYS, F.col("price") / prev_price - 1.0).alias("ret"),
    )
    m0, m1 = F.trunc(lit_date(window_start), "month"), F.trunc(lit_date(window_end), "month")
    monthly = daily.where(F.col("ret").isNotNull() & (1.0 + F.col("ret") > 0)).withColumn(
        "month", F.trunc("day", "month")
    ).where(F.col("month").between(m0, m1)).groupBy("symbol", "month").agg(F.product(1.0 + F.col("ret")).alias("_f"))
    symbols = price.select("symbol").distinct()
    spine = symbols.withColumn("month", F.explode(F.sequence(m0, m1, F.expr("interval 1 month"))))
    out = spine.join(monthly, ["symbol", "month"], "left").withColumn("_f", F.coalesce("_f", F.lit(1.0)))
    wm = Window.partitionBy("symbol").orderBy("month")
    first = F.row_number().over(wm) == 1
    acc_factor = F.product(F.when(first, F.lit(1.0)).otherwise(F.col("_f"))).over(
        wm.rowsBetween(Window.unboundedPreceding, 0)
    )
    return out.select("symbol", "month", ((F.col("_f") - 1.0) * 100.0).alias("month_return"),
                      ((acc_factor - 1.0) * 100.0).alias("accumulated"))


def period_return(series: DataFrame, quotes: DataFrame, start, end,
                  rate_ids: tuple[str, ...] = ("12", "11")) -> DataFrame:
    """Return over one period of each daily rate (days, sum, compounded factor) and each stock
    (days, first and last price, chained factor)."""
    s, e = lit_date(start), lit_date(end)
    rates = latest_values(series.where(F.col("series_id").isin(*rate_ids))).where(
        F.col("value").isNotNull() & F.col("day").between(s, e)
    ).groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum(F.col("value").cast("double")).alias("total"),
        F.product(1.0 + F.col("value").cast("double") / 100.0).alias("factor"),
    ).select(
        F.col("series_id").alias("name"), F.lit("RATE").alias("kind"), "n_days", "total",
        F.lit(None).cast("double").alias("first_price"), F.lit(None).cast("double").alias("last_price"), "factor",
    )
    bars = daily_bars(quotes).where(F.col("day").between(s, e))
    w = Window.partitionBy("symbol").orderBy("day")
    chained = bars.withColumn("_r", F.col("close") / F.lag("close").over(w))
    prices = chained.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min_by("close", "day").alias("first_price"),
        F.max_by("close", "day").alias("last_price"),
        F.product("_r").alias("_chain"),
        F.count("_r").alias("_pairs"),
    ).select(
        F.col("symbol").alias("name"), F.lit("PRICE").alias("kind"), "n_days", F.lit(None).cast("double").alias("total"),
        "first_price", "last_price",
        F.when(F.col("_pairs") > 0, F.col("_chain"))
        .when(F.col("first_price") != 0, F.col("last_price") / F.col("first_price"))
        .otherwise(F.lit(1.0)).alias("factor"),
    )
    return rates.unionByName(prices)
