"""Reading the input tables.

Each table is one Parquet dataset named after the table inside a folder.  Readers return lazy
DataFrames; Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "panels",
    "contract_rows",
    "contract_items",
    "bookings",
    "site_costs",
    "holidays",
    "econ_series",
    "market_quotes",
    "erp_movements",
    "sign_webhooks",
    "customer_months",
    "stock_moves",
    "contract_states",
    "sign_polls",
    "sent_messages",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).contract_items``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
