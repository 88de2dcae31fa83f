"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.session import scratch_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back: later steps, and
    tasks repeated after the loss of an executor, start from the written table."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_key(side: DataFrame) -> DataFrame:
    """A side of a join that grows with the data: both sides are shuffled and sorted by key, at any
    size, and nothing is gathered in Spark's driver for a broadcast."""
    return side.hint("merge")
