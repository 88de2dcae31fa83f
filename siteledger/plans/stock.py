"""Equipment stock jobs over the movement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import catalogue, stock
from siteledger.sources.tables import Tables

AS_OF = "2026-12-15"
#: What the catalogue pages ask for: stock of a place, of a company, a family, and what goes with a product.
CATALOGUE_SEARCHES = (("location", "CD-SP"), ("tracking", "serial"), ("company", "2"), ("family", "EQ-00"), ("compatible", "1"))


def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).stock_moves


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_ledger(_moves(spark, tables_dir))


def stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_position(_moves(spark, tables_dir))


def moving_average_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.moving_average_cost(_moves(spark, tables_dir))


def trace_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.trace_serials(_moves(spark, tables_dir))


def stock_turnover(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return stock.stock_turnover(_moves(spark, tables_dir), as_of)


def stock_curve(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return stock.stock_curve(_moves(spark, tables_dir), as_of)


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.order_summary(_moves(spark, tables_dir))


def product_search(spark: SparkSession, tables_dir: str, term: str = "0001") -> DataFrame:
    return stock.product_search(_moves(spark, tables_dir), term)


def product_ranked_search(spark: SparkSession, tables_dir: str, term: str = "EQ-00-0001", k: int = 20) -> DataFrame:
    return stock.product_ranked_search(_moves(spark, tables_dir), term, k)


def purchase_stock(spark: SparkSession, tables_dir: str, as_of="2026-06-30 23:59:59") -> DataFrame:
    return stock.purchase_stock(_moves(spark, tables_dir), as_of)


def catalogue_search(spark: SparkSession, tables_dir: str, searches=CATALOGUE_SEARCHES) -> DataFrame:
    """Products found by each of ``searches``, (kind, value) pairs as in ``catalogue.search``."""
    wanted = spark.createDataFrame([(i, *s) for i, s in enumerate(searches, 1)], "search_id int, kind string, value string")
    moves = _moves(spark, tables_dir)
    return catalogue.search(catalogue.search_index(moves), wanted, catalogue.products(moves))
