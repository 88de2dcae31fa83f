"""Macro series and market index jobs.  Loads merge their rows by key into a table under
``target_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import market, series
from siteledger.session import scratch_path
from siteledger.sources.merge import latest_version, stored, upsert_table
from siteledger.sources.tables import Tables

REFRESH_RUNS = ("2024-06-15", "2026-12-15")


def latest_series_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.latest_values(Tables(spark, tables_dir).econ_series)


def daily_rate_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    return stored(series.daily_rates(Tables(spark, tables_dir).econ_series), "daily_rates", ["day"], target_dir)


def inflation_features(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    features = series.inflation_features(Tables(spark, tables_dir).econ_series)
    return stored(features, "inflation_features", ["series_id", "month"], target_dir)


def activity_index_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.activity_index_features(Tables(spark, tables_dir).econ_series)


def default_rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.default_rate_features(Tables(spark, tables_dir).econ_series)


def series_refresh_bounds(spark: SparkSession, tables_dir: str, as_of="2026-12-15") -> DataFrame:
    return series.refresh_bounds(Tables(spark, tables_dir).econ_series, as_of)


def macro_series_refresh(spark: SparkSession, tables_dir: str, runs=REFRESH_RUNS, target_dir: str | None = None) -> DataFrame:
    """Refreshes the monthly series on each of ``runs`` and returns the table kept under
    ``target_dir``; its ``refreshes`` tell what each run read and wrote."""
    target_dir = target_dir or scratch_path(spark, "macro_series")
    base = os.path.join(target_dir, "monthly_series")
    for run in runs:
        rows, report = series.refresh_monthly(Tables(spark, tables_dir).econ_series, latest_version(spark, base), run)
        upsert_table(report, os.path.join(target_dir, "refreshes"), ["run", "series_id"], "always")
        upsert_table(rows, base, ["series_id", "month"], "always")
    return latest_version(spark, base).drop("_action")


def fx_quote_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    return stored(market.fx_quotes(Tables(spark, tables_dir).market_quotes), "fx_quotes", ["quoted_at"], target_dir)


def convert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.convert_prices(Tables(spark, tables_dir).market_quotes)


def weighted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.weighted_index(Tables(spark, tables_dir).market_quotes)


def ooh_index_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stored(market.composite_index(t.market_quotes, t.econ_series), "ooh_index", ["day"], target_dir)


def ooh_global_index_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    index = market.global_index(market.convert_prices(Tables(spark, tables_dir).market_quotes))
    return stored(index, "ooh_global_index", ["day"], target_dir)


def benchmark_returns(spark: SparkSession, tables_dir: str, window_start="2025-01-01", window_end="2025-12-31") -> DataFrame:
    return market.benchmark_returns(Tables(spark, tables_dir).market_quotes, window_start, window_end)


def period_return(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-12-31") -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.period_return(t.econ_series, t.market_quotes, start, end)
