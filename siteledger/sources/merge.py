"""Merge sinks: keep a target table in step with a source by key.

Parquet has no ``MERGE``.  Each merge computes the complete next snapshot of the target as a
DataFrame (a full outer join on the key), writes it to a new version folder and only then points
readers at it; a path being read is never overwritten.  The same source merged twice yields the
same snapshot.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.session import scratch_path

MODES = ("always", "changed", "patch", "update_only")


def _differs(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    return out


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fails the merge when a key occurs twice in the source (a merge would be ambiguous)."""
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return source.withColumn("_dup", F.when(n > 1, F.raise_error(F.lit("duplicate source key in merge")))).drop("_dup")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], mode: str = "changed",
                 on_missing: str | None = None, scope: Column | None = None) -> DataFrame:
    """Next snapshot of ``target`` with ``source`` merged by ``keys``, and an ``_action`` column.

    Modes: ``always`` updates every matched row; ``changed`` updates only rows whose values
    differ (null-safe); ``patch`` keeps the old value wherever the source value is null;
    ``update_only`` never inserts.  ``on_missing`` (``cancel``, ``deactivate`` or ``delete``)
    handles target rows in ``scope`` that left the source: ``cancel`` sets ``status`` to the
    cancelled value, ``deactivate`` sets ``active`` false, ``delete`` drops them.
    """
    if mode not in MODES:
        raise ValueError(f"unknown merge mode {mode}")
    source = reject_duplicate_keys(source, keys)
    values = [c for c in source.columns if c not in keys]
    for c in values:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    extra = [c for c in target.columns if c not in source.columns]
    # Keys may be null, so each side carries a mark of its presence.
    s, t = source.withColumn("_here", F.lit(True)).alias("s"), target.withColumn("_here", F.lit(True)).alias("t")
    joined = s.join(t, [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "full_outer")
    s_present, t_present = (F.coalesce(F.col(f"{side}._here"), F.lit(False)) for side in "st")
    changed = _differs(values)
    if mode == "patch":
        changed = F.lit(False)
        for c in values:
            changed = changed | (F.col(f"s.{c}").isNotNull() & ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")))
    action = (
        F.when(s_present & ~t_present, F.lit("insert" if mode != "update_only" else "skip"))
        .when(s_present & t_present & (F.lit(mode == "always") | changed), F.lit("update"))
        .when(s_present & t_present, F.lit("unchanged"))
        .otherwise(F.lit("keep"))
    )
    if on_missing is not None:
        in_scope = scope if scope is not None else F.lit(True)
        action = F.when(~s_present & t_present & in_scope, F.lit(on_missing)).otherwise(action)
    out_cols = []
    for k in keys:
        out_cols.append(F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k))
    for c in values:
        new = F.col(f"s.{c}") if mode != "patch" else F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}"))
        out_cols.append(F.when(s_present & (action != "skip"), new).otherwise(F.col(f"t.{c}")).alias(c))
    for c in extra:
        out_cols.append(F.col(f"t.{c}").alias(c))
    merged = joined.select(*out_cols, action.alias("_action")).where(F.col("_action") != "skip")
    if on_missing == "delete":
        merged = merged.where(F.col("_action") != "delete")
    elif on_missing == "cancel" and "status" in merged.columns:
        merged = merged.withColumn("status", F.when(F.col("_action") == "cancel", F.lit("CANCELADA")).otherwise(F.col("status")))
    elif on_missing == "deactivate" and "active" in merged.columns:
        merged = merged.withColumn("active", F.when(F.col("_action") == "deactivate", F.lit(False)).otherwise(F.col("active")))
    return merged


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not yet in ``target`` (an idempotent append); null keys equal each other."""
    held = target.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]
    return rows.dropDuplicates(list(keys)).join(held, same, "left_anti")


def write_version(df: DataFrame, base_path: str) -> str:
    """Writes ``df`` as the next version folder under ``base_path`` and returns its path.  Of two
    writers at the same time one fails, as both take the same number."""
    numbers = [number for number, _, _ in numbered_folders(df.sparkSession, base_path)]
    path = os.path.join(base_path, f"version={max(numbers, default=0) + 1:08d}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_versioned(df: DataFrame, base_path: str, run_id: str) -> dict[str, str]:
    """Writes a result both as ``latest`` (replaced) and under its run id (kept)."""
    by_run = os.path.join(base_path, "by_run", f"run_id={run_id}")
    latest = os.path.join(base_path, "latest")
    df.write.mode("overwrite").parquet(by_run)
    df.sparkSession.read.parquet(by_run).write.mode("overwrite").parquet(latest)
    return {"latest": latest, "by_run": by_run}


def numbered_folders(spark, base_path: str, prefix: str = "version=") -> list[tuple[int, bool, str]]:
    """(number, whether completely written, path) of the folders named ``prefix`` and a number under
    ``base_path``, listed through the Hadoop file system so that shared storage of any scheme works."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = fs_path(base_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [st.getPath() for st in fs.listStatus(path) if st.isDirectory() and st.getPath().getName().startswith(prefix)]
    return [(int(f.getName().split("=")[1]), fs.exists(fs_path(f, "_SUCCESS")), f.toString()) for f in folders]


def latest_version(spark, base_path: str):
    """The highest completely written version under ``base_path``, or None."""
    complete = [(number, path) for number, done, path in numbered_folders(spark, base_path) if done]
    return spark.read.parquet(max(complete)[1]) if complete else None


def upsert_table(source: DataFrame, base_path: str, keys: Sequence[str], mode: str = "changed",
                 on_missing: str | None = None) -> tuple[str, DataFrame]:
    """Merges ``source`` into the table kept under ``base_path`` and writes the result as its next
    version; returns the new version's path and the action counts.  The first load inserts every
    row; loading the same source again reports every row unchanged."""
    spark = source.sparkSession
    current = latest_version(spark, base_path)
    if current is None:
        current = source.limit(0)
    merged = merge_upsert(current.drop("_action") if "_action" in current.columns else current, source, keys, mode, on_missing)
    path = write_version(merged, base_path)
    counts = spark.read.parquet(path).groupBy("_action").count()
    return path, counts


def stored(rows: DataFrame, name: str, keys: Sequence[str], target_dir: str | None = None, on_missing: str | None = None) -> DataFrame:
    """Merges ``rows`` by key into the table ``name`` under ``target_dir`` (by default a run folder
    under the shared checkpoint folder) and returns them as they were written."""
    path, _ = upsert_table(rows, os.path.join(target_dir or scratch_path(rows.sparkSession, "tables"), name), keys, "changed", on_missing)
    return rows.sparkSession.read.parquet(path).where("_action != 'keep'").select(rows.columns)
