"""Spark session helpers.

Jobs take a ``SparkSession`` from the caller.  ``build_session`` exists for command-line use and
tests; on a cluster the platform's session is used as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, UTC session time (all timestamps in the data are
# naive local times, so nothing is shifted), and adaptive execution to coalesce small shuffle
# partitions, split skewed join partitions and turn joins against small runtime sides into
# broadcasts only after their size has been measured.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "siteledger", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster sets this to storage every executor can reach.  Jobs never invent a local folder:
    without the setting they fail, so that lineage is never cut onto a disk that a lost executor
    takes with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a run folder under the shared checkpoint folder
    and return a DataFrame reading it.

    Used where a result feeds several later steps or ends a long chain, so that a lost executor
    recomputes from the written table rather than from the first scan.  Writing the table
    computes the plan once (an RDD checkpoint would compute it a second time to save it) and
    keeps the data columnar.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A run-specific folder under the shared checkpoint folder for intermediate tables."""
    import uuid

    return os.path.join(checkpoint_dir(spark), "siteledger", f"{name}-{uuid.uuid4().hex}")
