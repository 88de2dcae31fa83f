"""Landed central-bank series responses: records of ``{data: dd/MM/yyyy, valor}`` with a
comma or a dot as decimal mark, one folder per series (``series_id=<code>``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.numbers import parse_decimal

RECORD_SCHEMA = "data string, valor string"


def read_series_json(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Dated decimal values of every landed response under ``path``.

    Files hold one record per line, or a JSON array of records when ``arrays`` is set.  A value
    is read as text so that both decimal marks parse; unparsable values and dates give null.
    """
    reader = spark.read.schema(RECORD_SCHEMA + ", series_id string")
    if arrays:
        reader = reader.option("multiLine", "true")
    raw = reader.json(path)
    return raw.select(
        "series_id",
        F.try_to_date(F.trim("data"), "dd/MM/yyyy").alias("day"),
        parse_decimal(F.col("valor"), scale=6, precision=18).alias("value"),
    )
