"""Occupancy, revenue, cost and margin over date windows, for all sites at once.

Occupancy is computed with a sweep line (see ``intervals``): per site or face, bookings become
change points, a running sum gives constant-load segments, segments are cut at month ends and
``min(K, load) * days`` is summed.  Slot weights that depend on the panel (digital or static) are
carried as two alternative weights through the change-point aggregation, so the large item table
is aggregated before it meets the panel dimension and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.text import upper_trim
from siteledger.operators.common import panel_capacity, panel_faces, with_month_spine
from siteledger.operators.costs import asof_monthly_cost, yearly_cost_over_months
from siteledger.operators.intervals import (
    change_points,
    clip_period,
    lit_date,
    months_touched,
    segments,
    split_by_month,
    valid_period,
)

SLOT_BASE = 1080


def _status_is(status_col: str, values: tuple[str, ...], null_as: str | None = None):
    s = F.col(status_col)
    if null_as is not None:
        s = F.coalesce(s, F.lit(null_as))
    return upper_trim(s).isin(*values)


def _window_days(window_start, window_end):
    return F.datediff(lit_date(window_end), lit_date(window_start)) + 1


# ---------------------------------------------------------------------------------------------
# Occupancy
# ---------------------------------------------------------------------------------------------


def monthly_occupancy(items: DataFrame, panels: DataFrame, window_start, window_end) -> DataFrame:
    """Occupancy percent of every panel site in every window month.

    Counted items are active (``A``) with a valid period, clipped to the window.  Digital sites
    have ``K`` slots and an item takes ``1080 div quota`` of them (0 for an invalid quota); static
    sites have one slot and every item takes it.  ``slot_days`` sums ``min(K, load)`` over the
    month's days and ``occupancy_pct = 100 * slot_days / (K * days in month)``.
    """
    it = clip_period(items.where(_status_is("status", ("A",))), F.col("start_date"), F.col("end_date"),
                     window_start, window_end)
    quota = F.col("quota")
    pts = change_points(
        it, ["site_id"], "s", "e",
        {"w_dig": F.when(quota > 0, F.floor(F.lit(SLOT_BASE) / quota)).otherwise(0).cast("long"),
         "w_stat": F.lit(1).cast("long")},
    )
    cap = panel_capacity(panels)
    loaded = pts.join(cap, "site_id").select(
        "site_id", "K", "day", F.when(F.col("digital"), F.col("w_dig")).otherwise(F.col("w_stat")).alias("w")
    )
    pieces = split_by_month(segments(loaded, ["site_id", "K"], ["w"]))
    used = pieces.groupBy("site_id", "month").agg(
        F.sum(F.least(F.col("K").cast("long"), F.col("w")) * F.col("p_days")).alias("slot_days")
    )
    spine = with_month_spine(cap.select("site_id", "K"), window_start, window_end)
    return (
        spine.join(used, ["site_id", "month"], "left")
        .select(
            "site_id",
            "month",
            F.coalesce("slot_days", F.lit(0)).cast("long").alias("slot_days"),
            (F.coalesce("slot_days", F.lit(0)) * 100.0 / (F.col("K") * F.dayofmonth(F.last_day("month")))).alias(
                "occupancy_pct"
            ),
        )
    )


def face_occupancy(items: DataFrame, panels: DataFrame, window_start, window_end) -> DataFrame:
    """Per face over the window: capped used slot-days, free slot-days, percent, uncapped peak
    daily load, days above capacity and a status (``com_conflito``, ``ocupado``, ``livre``).

    Here a digital item with quota 1080 takes two slots and every other item one.
    """
    it = clip_period(
        items.where(_status_is("status", ("A",), null_as="A")).withColumn("face", upper_trim("face")),
        F.col("start_date"), F.col("end_date"), window_start, window_end,
    )
    pts = change_points(
        it, ["site_id", "face"], "s", "e",
        {"w_dig": F.when(F.col("quota") == SLOT_BASE, 2).otherwise(1).cast("long"), "w_stat": F.lit(1).cast("long")},
    )
    faces = panel_faces(panels)
    loaded = pts.join(faces, ["site_id", "face"]).select(
        "site_id", "face", "K", "day", F.when(F.col("digital"), F.col("w_dig")).otherwise(F.col("w_stat")).alias("w")
    )
    seg = segments(loaded, ["site_id", "face", "K"], ["w"]).withColumn(
        "days", F.datediff("seg_end", "seg_start") + 1
    )
    per_face = seg.groupBy("site_id", "face").agg(
        F.sum(F.least(F.col("K").cast("long"), F.col("w")) * F.col("days")).alias("used"),
        F.max("w").alias("peak"),
        F.sum(F.when(F.col("w") > F.col("K"), F.col("days")).otherwise(0)).alias("conflict_days"),
    )
    total_days = _window_days(window_start, window_end)
    out = faces.join(per_face, ["site_id", "face"], "left").select(
        "site_id",
        "face",
        F.col("K").cast("int").alias("capacity"),
        F.coalesce("used", F.lit(0)).cast("long").alias("used_slot_days"),
        (F.col("K") * total_days - F.coalesce("used", F.lit(0))).cast("long").alias("free_slot_days"),
        (F.coalesce("used", F.lit(0)) * 100.0 / (F.col("K") * total_days)).alias("pct"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak"),
        F.coalesce("conflict_days", F.lit(0)).cast("long").alias("conflict_days"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("conflict_days") > 0, "com_conflito").when(F.col("pct") > 0, "ocupado").otherwise("livre"),
    )


def grid_intervals(items: DataFrame, bookings: DataFrame, window_start, window_end,
                   brand: str | None = None) -> DataFrame:
    """Intervals of the period grid: contract items (active or cancelled, ended early by their
    cancellation) plus open holds, clipped to the window.  Columns ``site_id, face, s, e, span,
    quota, net_monthly, brand, seller_id, origin``."""
    it = items.where(_status_is("status", ("A", "C"))).select(
        "site_id", upper_trim("face").alias("face"), F.col("start_date").alias("b"),
        F.coalesce("cancel_date", "end_date").alias("f"), F.lit(None).cast("int").alias("span"), "quota",
        "net_monthly", "brand", "seller_id", F.lit("CONTRATO").alias("origin"),
    )
    if brand is not None:
        it = it.where(upper_trim("brand") == brand.strip().upper())
    holds = bookings.where((upper_trim("origin") == "RESERVA") & (upper_trim("status") == "ATIVA")).select(
        "site_id", upper_trim("face").alias("face"), F.col("start_date").alias("b"), F.col("end_date").alias("f"),
        "span", "quota", F.lit(None).cast("decimal(19,2)").alias("net_monthly"), F.lit(None).cast("string").alias("brand"),
        F.lit(None).cast("long").alias("seller_id"), F.lit("RESERVA").alias("origin"),
    )
    both = it.unionByName(holds) if brand is None else it
    return clip_period(both, F.col("b"), F.col("f"), window_start, window_end)


def _grid_weights():
    quota = F.col("quota")
    return {
        "w_dig": F.coalesce(F.col("span"), F.when(quota > 0, F.floor(F.lit(SLOT_BASE) / quota)).otherwise(1)).cast("long"),
        "w_stat": F.coalesce(F.col("span"), F.lit(1)).cast("long"),
    }


def _face_month_pieces(intervals: DataFrame, faces: DataFrame) -> DataFrame:
    pts = change_points(intervals, ["site_id", "face"], "s", "e", _grid_weights())
    loaded = pts.join(faces, ["site_id", "face"]).select(
        "site_id", "face", "K", "day", F.when(F.col("digital"), F.col("w_dig")).otherwise(F.col("w_stat")).alias("w")
    )
    return split_by_month(segments(loaded, ["site_id", "face", "K"], ["w"]))


def period_grid(items: DataFrame, bookings: DataFrame, panels: DataFrame, window_start, window_end) -> DataFrame:
    """Per face and window month: capacity slot-days, used (capped) slot-days, percent, uncapped
    peak daily load and the earliest day reaching it (null without load)."""
    faces = panel_faces(panels)
    pieces = _face_month_pieces(grid_intervals(items, bookings, window_start, window_end), faces)
    per = pieces.groupBy("site_id", "face", "month").agg(
        F.sum(F.least(F.col("K").cast("long"), F.col("w")) * F.col("p_days")).alias("used"),
        F.max(F.struct("w", (-F.unix_date("p_start")).alias("d"))).alias("_pk"),
    )
    w0, w1 = lit_date(window_start), lit_date(window_end)
    spine = with_month_spine(faces.select("site_id", "face", "K"), window_start, window_end)
    days = F.datediff(F.least(F.last_day("month"), w1), F.greatest(F.col("month"), w0)) + 1
    out = spine.join(per, ["site_id", "face", "month"], "left")
    peak = F.coalesce(F.col("_pk.w"), F.lit(0))
    return out.select(
        "site_id",
        "face",
        "month",
        (F.col("K") * days).cast("long").alias("capacity_slot_days"),
        F.coalesce("used", F.lit(0)).cast("long").alias("used_slot_days"),
        (F.coalesce("used", F.lit(0)) * 100.0 / (F.col("K") * days)).alias("pct"),
        peak.cast("long").alias("peak_load"),
        F.when(peak > 0, F.date_from_unix_date(-F.col("_pk.d"))).alias("peak_day"),
    )


def period_margin(items: DataFrame, bookings: DataFrame, panels: DataFrame, costs: DataFrame,
                  window_start, window_end, brand: str | None = None) -> DataFrame:
    """Revenue, as-of monthly cost and margin per panel site and window month.

    Revenue prorates ``net_monthly`` by the item's active days in the month.  The month's cost is
    charged in the ratio of the filtered slot-days to all slot-days of the site (1 without a
    brand filter, 0 when the site has no slot-days in the month).
    """
    faces = panel_faces(panels)
    all_iv = grid_intervals(items, bookings, window_start, window_end)
    all_used = (
        _face_month_pieces(all_iv, faces)
        .groupBy("site_id", "month")
        .agg(F.sum(F.least(F.col("K").cast("long"), F.col("w")) * F.col("p_days")).alias("all_used"))
    )
    if brand is None:
        used = all_used.withColumn("flt_used", F.col("all_used"))
    else:
        flt = (
            _face_month_pieces(grid_intervals(items, bookings, window_start, window_end, brand), faces)
            .groupBy("site_id", "month")
            .agg(F.sum(F.least(F.col("K").cast("long"), F.col("w")) * F.col("p_days")).alias("flt_used"))
        )
        used = all_used.join(flt, ["site_id", "month"], "left")
    rev_iv = all_iv.where(F.col("origin") == "CONTRATO")
    if brand is not None:
        rev_iv = grid_intervals(items, bookings, window_start, window_end, brand)
    revenue = (
        split_by_month(rev_iv.withColumnRenamed("s", "seg_start").withColumnRenamed("e", "seg_end"))
        .groupBy("site_id", "month")
        .agg(F.sum(F.coalesce("net_monthly", F.lit(0)) * F.col("p_days") / F.dayofmonth(F.last_day("month"))).alias("revenue"))
    )
    sites = panel_capacity(panels).select("site_id")
    spine = with_month_spine(sites, window_start, window_end)
    costed = asof_monthly_cost(spine, costs)
    out = costed.join(revenue, ["site_id", "month"], "left").join(used, ["site_id", "month"], "left")
    ratio = F.when(F.coalesce("all_used", F.lit(0)) > 0,
                   F.coalesce("flt_used", F.lit(0)) / F.col("all_used")).otherwise(F.lit(0.0))
    rev = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    cost = F.col("monthly_cost").cast("double") * ratio
    return out.select(
        "site_id", "month", rev.alias("revenue"), cost.alias("cost"),
    ).withColumn(
        "margin_pct", F.when(F.col("revenue") > 0, 100.0 * (F.col("revenue") - F.col("cost")) / F.col("revenue"))
    )


def _used_slot_days(points: DataFrame, owner: list[str]) -> DataFrame:
    """Capped slot-days per site, month and ``owner`` from face change points (``K``, ``w``)."""
    keys = ["site_id", "face", "K", *owner]
    load = segments(points.groupBy(*keys, "day").agg(F.sum("w").alias("w")), keys, ["w"])
    return split_by_month(load.where("w > 0")).groupBy("site_id", "month", *owner).agg(
        F.sum(F.least(F.col("K").cast("long"), F.col("w")) * F.col("p_days")).alias("used")
    )


def seller_margin(items: DataFrame, bookings: DataFrame, panels: DataFrame, costs: DataFrame,
                  window_start, window_end) -> DataFrame:
    """Revenue, allocated site cost and margin per seller and window month.

    Each site's monthly cost is shared by slot-days: a seller bears its own capped slot-days over
    all of the site, open holds included.  Both come from the same change points, which are summed
    per seller and day first.  Only items on a face of their site count; items without seller form
    a seller of their own.  A seller's slot-days never exceed the site's, and revenue adds up over
    sellers to that of all counted items.
    """
    faces = panel_faces(panels)
    intervals = grid_intervals(items, bookings, window_start, window_end).withColumn("contracted", F.col("origin") == "CONTRATO")
    points = change_points(intervals, ["site_id", "face", "seller_id", "contracted"], "s", "e", _grid_weights())
    points = points.join(faces, ["site_id", "face"]).select(
        "site_id", "face", "K", "seller_id", "contracted", "day", F.when(F.col("digital"), F.col("w_dig")).otherwise(F.col("w_stat")).alias("w")
    )
    site = asof_monthly_cost(_used_slot_days(points, []), costs).withColumnRenamed("used", "all_used")
    own = _used_slot_days(points.where("contracted"), ["seller_id"]).join(site, ["site_id", "month"])
    share = F.when(F.col("all_used") > 0, F.col("used") / F.col("all_used")).otherwise(F.lit(0.0))
    borne = own.select("seller_id", "month", F.lit(0).cast("decimal(19,2)").alias("earned"), (F.col("monthly_cost").cast("double") * share).alias("cost"))

    sold = intervals.where("contracted").join(faces.select("site_id", "face"), ["site_id", "face"], "left_semi")
    earned = split_by_month(sold, "s", "e").select(
        "seller_id", "month",
        (F.coalesce("net_monthly", F.lit(0)) * F.col("p_days") / F.dayofmonth(F.last_day("month"))).alias("earned"), F.lit(0.0).alias("cost"),
    )
    total = earned.unionByName(borne).groupBy("seller_id", "month").agg(
        F.sum("earned").cast("double").alias("revenue"), F.sum("cost").alias("cost")
    )
    margin = 100.0 * (F.col("revenue") - F.col("cost")) / F.col("revenue")
    return total.withColumn("margin_pct", F.when(F.col("revenue") > 0, margin))


# ---------------------------------------------------------------------------------------------
# Revenue and profitability
# ---------------------------------------------------------------------------------------------


def _counted_items(items: DataFrame, window_start=None, window_end=None) -> DataFrame:
    it = items.where(_status_is("status", ("A",)) & valid_period(F.col("start_date"), F.col("end_date")))
    if window_start is not None:
        it = it.where((F.col("start_date") <= lit_date(window_end)) & (F.col("end_date") >= lit_date(window_start)))
    return it


def revenue_shares(items: DataFrame, window_start, window_end, clip: bool = True) -> DataFrame:
    """Per counted item and window month it touches: the item's equal monthly share of its total.

    With ``clip`` the total is divided among the months the item touches inside the window;
    without it, among all months it touches (only window months are returned)."""
    it = _counted_items(items, window_start, window_end).withColumn(
        "s", F.greatest("start_date", lit_date(window_start))
    ).withColumn("e", F.least("end_date", lit_date(window_end)))
    n = months_touched(F.col("s"), F.col("e")) if clip else months_touched(F.col("start_date"), F.col("end_date"))
    it = it.withColumn("share", F.coalesce(F.col("net_total"), F.lit(0)) / n)
    return split_by_month(it, "s", "e").select("site_id", "item_id", "month", "share", "p_days")


def monthly_revenue(items: DataFrame, window_start, window_end, clip: bool = True) -> DataFrame:
    """Revenue per site and window month from equal monthly shares of contract totals, with
    growth against the site's first positive month and an occupied flag."""
    shares = revenue_shares(items, window_start, window_end, clip)
    per = shares.groupBy("site_id", "month").agg(F.sum("share").alias("_rev"))
    sites = _counted_items(items, window_start, window_end).select("site_id").distinct()
    spine = with_month_spine(sites, window_start, window_end)
    out = spine.join(per, ["site_id", "month"], "left")
    w = Window.partitionBy("site_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rev = F.coalesce(F.col("_rev").cast("double"), F.lit(0.0))
    base = F.first(F.when(rev > 0, rev), ignorenulls=True).over(w)
    return out.select(
        "site_id", "month", rev.alias("revenue"),
        (100.0 * (rev / base - 1.0)).alias("growth_pct"),
        F.col("_rev").isNotNull().alias("occupied"),
    )


def covered_days(items: DataFrame, window_start, window_end) -> DataFrame:
    """Per site and window month, days covered by the union of counted item periods."""
    it = clip_period(_counted_items(items), F.col("start_date"), F.col("end_date"), window_start, window_end)
    pts = change_points(it, ["site_id"], "s", "e", {"n": F.lit(1).cast("long")})
    seg = segments(pts, ["site_id"], ["n"]).where(F.col("n") > 0)
    return split_by_month(seg).groupBy("site_id", "month").agg(F.sum("p_days").alias("covered"))


def monthly_profitability(items: DataFrame, costs: DataFrame, window_start, window_end) -> DataFrame:
    """Monthly revenue (clipped shares) less the nearest-year site cost charged for the share of
    the month's days covered by any counted item; margin 0 when revenue is 0."""
    rev = monthly_revenue(items, window_start, window_end, clip=True).select("site_id", "month", "revenue")
    cov = covered_days(items, window_start, window_end)
    with_cost = yearly_cost_over_months(rev, costs, ["site_id", "month"], "month", "month")
    out = with_cost.join(cov, ["site_id", "month"], "left")
    share = F.coalesce(F.col("covered"), F.lit(0)) / F.dayofmonth(F.last_day("month"))
    cost = F.col("cost") * share
    return out.select("site_id", "month", "revenue", cost.alias("cost")).withColumn(
        "profit", F.col("revenue") - F.col("cost")
    ).withColumn(
        "margin_pct", F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(100.0 * F.col("profit") / F.col("revenue"))
    )


def margin_matrix(items: DataFrame, costs: DataFrame, window_start, window_end) -> DataFrame:
    """Lifetime (``FULL``) and window (``PERIODO``) totals per site of unclipped revenue, whole
    monthly cost and margin.  Revenue in scope is computed per item arithmetically: the item's
    total times the share of its months that fall in scope, so open-ended items need no explode."""
    it = _counted_items(items)
    total = F.coalesce(F.col("net_total"), F.lit(0))
    n_all = months_touched(F.col("start_date"), F.col("end_date"))
    w0m, w1m = F.trunc(lit_date(window_start), "month"), F.trunc(lit_date(window_end), "month")
    in_lo = F.greatest(F.trunc("start_date", "month"), w0m)
    in_hi = F.least(F.trunc("end_date", "month"), w1m)
    n_in = F.when(in_lo <= in_hi, months_touched(in_lo, in_hi)).otherwise(0)
    per_site = it.groupBy("site_id").agg(
        F.sum(total).alias("rev_full"),
        F.sum(total * n_in / n_all).alias("rev_period"),
        F.min(F.trunc("start_date", "month")).alias("first_m"),
        F.max(F.trunc("end_date", "month")).alias("last_m"),
    )
    full = per_site.select("site_id", F.lit("FULL").alias("scope"), F.col("rev_full").cast("double").alias("revenue"),
                           F.col("first_m").alias("m_from"), F.col("last_m").alias("m_to"))
    period = per_site.select("site_id", F.lit("PERIODO").alias("scope"), F.col("rev_period").cast("double").alias("revenue"),
                             w0m.alias("m_from"), w1m.alias("m_to"))
    scoped = yearly_cost_over_months(full.unionByName(period), costs, ["site_id", "scope"], "m_from", "m_to")
    return scoped.select(
        "site_id", "scope", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"),
    ).withColumn("margin_pct", F.when(F.col("revenue") > 0, 100.0 * F.col("margin") / F.col("revenue")))


def allocate_cost(items: DataFrame, costs: DataFrame, window_start, window_end) -> DataFrame:
    """Splits each day's site cost among the items active that day, for items wholly inside the
    window.  An item with a positive total takes ``total / (sum of positive totals that day)``;
    an item with a non-positive or null total takes ``1 / n`` on top.

    Instead of expanding items into days, the per-day factors ``cost/positive_sum`` and
    ``cost/n`` are summed into per-site prefix sums over constant segments; an item's cost is the
    difference of the prefix at its last and first day, found with two equi-joins.
    """
    w0, w1 = lit_date(window_start), lit_date(window_end)
    it = items.where(
        _status_is("status", ("A",)) & valid_period(F.col("start_date"), F.col("end_date"))
        & (F.col("start_date") >= w0) & (F.col("end_date") <= w1)
    ).select("site_id", "item_id", "start_date", "end_date", "net_total")
    pts = change_points(
        it, ["site_id"], "start_date", "end_date",
        {"n": F.lit(1).cast("long"),
         "pos": F.when(F.col("net_total") > 0, F.col("net_total")).otherwise(0).cast("decimal(38,2)")},
    )
    pieces = split_by_month(segments(pts, ["site_id"], ["n", "pos"]))
    site_months = pieces.select("site_id", "month").distinct()
    daily = asof_monthly_cost(site_months, costs).select(
        "site_id", "month", (F.col("monthly_cost").cast("double") / F.dayofmonth(F.last_day("month"))).alias("dc")
    )
    valued = pieces.join(daily, ["site_id", "month"]).select(
        "site_id", "p_start", "p_end",
        F.when(F.col("pos") > 0, F.col("dc") * F.col("p_days") / F.col("pos").cast("double")).otherwise(0.0).alias("va"),
        F.when(F.col("n") > 0, F.col("dc") * F.col("p_days") / F.col("n")).otherwise(0.0).alias("vb"),
    )
    w = Window.partitionBy("site_id").orderBy("p_start")
    prefix = valued.select(
        "site_id", "p_start", "p_end",
        F.sum("va").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("a_incl"),
        F.sum("vb").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("b_incl"),
        "va", "vb",
    )
    first = prefix.select("site_id", F.col("p_start").alias("start_date"),
                          (F.col("a_incl") - F.col("va")).alias("a0"), (F.col("b_incl") - F.col("vb")).alias("b0"))
    last = prefix.select("site_id", F.col("p_end").alias("end_date"), F.col("a_incl").alias("a1"),
                         F.col("b_incl").alias("b1"))
    costed = it.join(first, ["site_id", "start_date"]).join(last, ["site_id", "end_date"])
    raw = F.when(F.col("net_total") > 0, F.col("net_total").cast("double") * (F.col("a1") - F.col("a0"))).otherwise(
        F.col("b1") - F.col("b0")
    )
    per_item = costed.select(
        "site_id", "item_id", F.col("net_total").cast("decimal(19,2)").alias("revenue"),
        F.round(raw.cast("decimal(38,10)"), 2).cast("decimal(19,2)").alias("cost"),
    ).withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(19,2)"))
    totals = per_item.groupBy("site_id").agg(
        F.sum("revenue").cast("decimal(19,2)").alias("revenue"),
        F.sum("cost").cast("decimal(19,2)").alias("cost"),
        F.sum("profit").cast("decimal(19,2)").alias("profit"),
    ).select("site_id", F.lit(None).cast("long").alias("item_id"), "revenue", "cost", "profit")
    both = per_item.unionByName(totals)
    return both.withColumn(
        "margin_pct",
        F.when(F.col("revenue") > 0, 100.0 * F.col("profit").cast("double") / F.col("revenue").cast("double")),
    )


def prorate_billing(items: DataFrame, window_start, window_end) -> DataFrame:
    """Rental billing per item and window month: ``net_monthly * days_used / days in month``,
    half-up to cents; every month from the first to the last is billed."""
    it = clip_period(
        items.where(_status_is("status", ("A",)) & F.col("net_monthly").isNotNull()),
        F.col("start_date"), F.col("end_date"), window_start, window_end,
    )
    pieces = split_by_month(it, "s", "e")
    return pieces.select(
        "item_id", "month", F.col("p_days").cast("int").alias("days_used"),
        F.round(F.col("net_monthly") * F.col("p_days") / F.dayofmonth(F.last_day("month")), 2)
        .cast("decimal(19,2)").alias("amount"),
    )


def site_month_scorecard(items: DataFrame, panels: DataFrame, costs: DataFrame, window_start, window_end) -> DataFrame:
    """Occupancy, revenue, cost, profit and margin per panel site and window month."""
    occ = monthly_occupancy(items, panels, window_start, window_end).select("site_id", "month", "occupancy_pct")
    prof = monthly_profitability(items, costs, window_start, window_end)
    out = occ.join(prof, ["site_id", "month"], "left")
    return out.select(
        "site_id", "month", "occupancy_pct",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("revenue", "cost", "profit", "margin_pct")],
    )
