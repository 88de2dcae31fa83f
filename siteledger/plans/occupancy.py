"""Occupancy, revenue, cost and margin jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import costs as cost_ops
from siteledger.operators import occupancy as occ
from siteledger.sources.tables import Tables

WINDOW_START = "2025-01-01"
WINDOW_END = "2025-12-31"


def monthly_occupancy(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.monthly_occupancy(t.contract_items, t.panels, window_start, window_end)


def face_occupancy(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.face_occupancy(t.contract_items, t.panels, window_start, window_end)


def period_grid(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.period_grid(t.contract_items, t.bookings, t.panels, window_start, window_end)


def period_margin(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END,
                  brand: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.period_margin(t.contract_items, t.bookings, t.panels, t.site_costs, window_start, window_end, brand)


def seller_margin(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.seller_margin(t.contract_items, t.bookings, t.panels, t.site_costs, window_start, window_end)


def monthly_revenue(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END,
                    clip: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.monthly_revenue(t.contract_items, window_start, window_end, clip)


def monthly_profitability(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.monthly_profitability(t.contract_items, t.site_costs, window_start, window_end)


def margin_matrix(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.margin_matrix(t.contract_items, t.site_costs, window_start, window_end)


def cost_composition(spark: SparkSession, tables_dir: str, as_of="2026-10-31") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_ops.cost_composition(t.site_costs, as_of)


def allocate_cost(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.allocate_cost(t.contract_items, t.site_costs, window_start, window_end)


def prorate_billing(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.prorate_billing(t.contract_items, window_start, window_end)


def site_month_scorecard(spark: SparkSession, tables_dir: str, window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occ.site_month_scorecard(t.contract_items, t.panels, t.site_costs, window_start, window_end)
