"""Staging CSV in the workbook exchange format: UTF-8 with a byte-order mark, ``;`` separated,
a header row, and quoting only where a value holds the separator, quotes or line breaks.

Spark's CSV writer emits no byte-order mark, so the mark is written as the first character of
the first header name; every part file then starts with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

BOM = "\ufeff"
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_staging_csv(df: DataFrame, path: str) -> str:
    first = df.columns[0]
    df.withColumnRenamed(first, BOM + first).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_staging_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads staging CSV with the given column types, matched by position; the reader drops the
    byte-order mark before the first header.  Empty text reads as null."""
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "true").schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as staging CSV at ``path`` and reads it back with the same column types."""
    write_staging_csv(df, path)
    return read_staging_csv(df.sparkSession, path, df.schema)
