"""Analytics over pipeline run logs: run summaries, workflow health scores, model health,
error classes and lineage edges.  All are column expressions and aggregates over log tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.common import latest_per_key

# ---------------------------------------------------------------------------------------------
# Run summary
# ---------------------------------------------------------------------------------------------


def run_summary(task_events: DataFrame) -> DataFrame:
    """Latest state per (pipeline, run, task, try) with duration and row counts, and per run the
    tasks succeeded, failed and running (by each task's latest try) and the percent succeeded.

    ``task_events``: dag_id, run_id, task_id, try_number, state, updated_at, started_at, ended_at,
    rows_read, rows_inserted, rows_updated, rows_rejected.
    """
    tries = latest_per_key(task_events, ["dag_id", "run_id", "task_id", "try_number"], [F.col("updated_at")])
    tries = tries.withColumn(
        "duration_s", (F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1e6
    )
    w_task = Window.partitionBy("dag_id", "run_id", "task_id")
    last_try = F.col("try_number") == F.max("try_number").over(w_task)
    state = F.lower(F.trim("state"))
    flagged = tries.withColumn("_last", last_try)
    w_run = Window.partitionBy("dag_id", "run_id")
    ok = F.sum(F.when(F.col("_last") & (state == "success"), 1).otherwise(0)).over(w_run)
    failed = F.sum(F.when(F.col("_last") & state.isin("failed", "upstream_failed"), 1).otherwise(0)).over(w_run)
    running = F.sum(F.when(F.col("_last") & state.isin("running", "queued", "up_for_retry", "scheduled"), 1).otherwise(0)).over(w_run)
    n_tasks = F.sum(F.col("_last").cast("int")).over(w_run)
    return flagged.select(
        "dag_id", "run_id", "task_id", "try_number", "state", "started_at", "ended_at", "duration_s",
        "rows_read", "rows_inserted", "rows_updated", "rows_rejected", F.col("_last").alias("is_last_try"),
        n_tasks.alias("run_tasks"), ok.alias("run_succeeded"), failed.alias("run_failed"), running.alias("run_running"),
        (100.0 * ok / n_tasks).alias("run_pct_success"),
    )


# ---------------------------------------------------------------------------------------------
# Workflow health
# ---------------------------------------------------------------------------------------------


# What lowers each score, with the amount that alone halves it.  A score is 100 / (1 + the sum of
# amount / halving amount), so small troubles cost little and none makes the others irrelevant.
HALVING = {
    "schedule": {"delay_min": 60, "missed_runs": 3},
    "execution": {"failed_pct": 25, "recent_retries": 20},
    "performance": {"overrun": 1},
    "dependencies": {"deps_down": 1, "deps_unstable": 4, "deps_warning": 8},
    "data": {"reject_pct": 15, "flagged": 1, "empty": 0.5},
    "reliability": {"recent_failures": 8, "open_incidents": 4, "manual_interventions": 8},
}


def workflow_health(stats: DataFrame, halving: dict[str, dict[str, float]] = HALVING) -> DataFrame:
    """Six scores per workflow from 0 to 100, their rounded mean and a status: healthy from 90,
    degraded from 75, else critical; a paused workflow is reported as paused.

    ``stats``: workflow, delay_min, missed_runs, success_pct, recent_failures, recent_retries,
    current_min, mean_min, deps_down, deps_warning, deps_unstable, data_quality (``ok`` or what is
    wrong), reject_pct, zero_volume, open_incidents, manual_interventions, paused.  A missing figure
    counts as no trouble.
    """
    measured = stats.withColumns({
        "failed_pct": 100 - F.col("success_pct"),
        "overrun": F.when(F.col("mean_min") > 0, F.col("current_min") / F.col("mean_min") - 1),
        "flagged": (F.lower(F.trim("data_quality")) != "ok").cast("int"),
        "empty": F.col("zero_volume").cast("int"),
        "paused": F.coalesce("paused", F.lit(False)),
    })

    def score(causes: dict[str, float]) -> Column:
        trouble = sum((F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) / half for c, half in causes.items()), F.lit(0.0))
        return F.round(100 / (1 + trouble)).cast("int")

    scored = measured.select("workflow", "paused", *[score(causes).alias(name) for name, causes in halving.items()])
    scored = scored.withColumn("score", F.round(sum(map(F.col, halving), F.lit(0)) / len(halving)).cast("int"))
    status = F.when(F.col("paused"), "paused").when(F.col("score") >= 90, "healthy").when(F.col("score") >= 75, "degraded")
    return scored.withColumn("status", status.otherwise("critical"))


# ---------------------------------------------------------------------------------------------
# Model health
# ---------------------------------------------------------------------------------------------

LEVELS = ("unknown", "healthy", "warning", "critical")
# AUC from which a model is good or still acceptable, and the KS of two normal score
# distributions with that AUC.
AUC_LEVELS, KS_LEVELS = (0.70, 0.60), (0.29, 0.14)


def _rated(value: Column, levels: tuple[float, float]) -> Column:
    return F.when(value >= levels[0], 1).when(value >= levels[1], 2).when(value.isNotNull(), 3)


def model_health(task_metrics: DataFrame) -> DataFrame:
    """Per scoring run, the worst of task, validation and model status.

    ``task_metrics``: run_id, task_id, state, validation_status, auc, ks.  A state or validation
    that speaks of failure or error is critical, one that speaks of success is healthy, any other a
    warning; the model is rated on AUC, or on KS without it.
    """

    def outcome(column: str) -> Column:
        text = F.lower(column)
        return F.when(text.rlike("fail|err"), 3).when(text.rlike("succe|pass|ok"), 1).when(text.isNotNull(), 2)

    rated = F.coalesce(_rated(F.col("auc"), AUC_LEVELS), _rated(F.col("ks"), KS_LEVELS))
    levels = {"task_status": outcome("state"), "validation_status": outcome("validation_status"), "model_status": rated}
    runs = task_metrics.groupBy("run_id").agg(
        *[F.coalesce(F.max(level), F.lit(0)).alias(name) for name, level in levels.items()], F.max("auc").alias("auc"), F.max("ks").alias("ks")
    )
    names = F.array(*map(F.lit, LEVELS))
    return runs.select("run_id", *[names[F.col(c)].alias(c) for c in levels], "auc", "ks", names[F.greatest(*levels)].alias("status"))


# ---------------------------------------------------------------------------------------------
# Error classes and lineage
# ---------------------------------------------------------------------------------------------

# Error classes in the order they are tried, each with what messages of Spark, Python and database
# drivers have in common.
ERROR_PATTERNS = {
    "timeout": r"time(d )?-?out",
    "authentication": r"log-?in failed|authenticat|unauthori[sz]ed|credential|\b401\b",
    "missing_file": r"(file|path|directory)\b.*(not found|not exist|missing)|no such file|filenotfound|path_not_found",
    "permission": r"permission|access.* denied|forbidden|\b403\b",
    "column": r"(invalid|unknown|unresolved|missing)[ _]column|column\b.*(not found|not exist|resolve)",
    "json": r"json",
    "connection": r"connection|communication|unreachable|broken pipe|socket",
}


def error_class(message: Column) -> Column:
    """First matching class of an error message; ``other`` when none matches, null when blank."""
    text = F.lower(F.trim(message))
    matched = [F.when(text.rlike(pattern), name) for name, pattern in ERROR_PATTERNS.items()]
    return F.when(text != "", F.coalesce(*matched, F.lit("other")))


def classify_errors(logs: DataFrame, message_col: str = "error") -> DataFrame:
    """Each logged error with its class, and the count of its class (per class totals)."""
    classified = logs.where(F.col(message_col).isNotNull()).withColumn("error_class", error_class(F.col(message_col)))
    w = Window.partitionBy("error_class")
    return classified.withColumn("class_count", F.count(F.lit(1)).over(w))


def lineage_edges(task_objects: DataFrame, task_deps: DataFrame) -> DataFrame:
    """Distinct nodes and edges of the pipeline graph: task depends-on task, task consumes,
    produces or references a data object.

    ``task_objects``: dag_id, task_id, object_name, role (consumes, produces, references);
    ``task_deps``: dag_id, task_id, upstream_task_id.
    """
    task_node = F.concat_ws(".", "dag_id", "task_id")
    objs = task_objects.select(
        task_node.alias("source"), F.lit("task").alias("source_kind"), F.col("object_name").alias("target"),
        F.lit("object").alias("target_kind"), F.lower(F.trim("role")).alias("edge"),
    )
    deps = task_deps.select(
        task_node.alias("source"), F.lit("task").alias("source_kind"),
        F.concat_ws(".", "dag_id", "upstream_task_id").alias("target"), F.lit("task").alias("target_kind"),
        F.lit("depends_on").alias("edge"),
    )
    edges = objs.unionByName(deps).where(F.col("target").isNotNull()).distinct()
    nodes = edges.select(F.col("source").alias("node"), F.col("source_kind").alias("kind")).unionByName(
        edges.select(F.col("target").alias("node"), F.col("target_kind").alias("kind"))
    ).distinct()
    return edges.select(F.lit("edge").alias("element"), "source", "target", "edge", "source_kind", "target_kind").unionByName(
        nodes.select(F.lit("node").alias("element"), F.col("node").alias("source"), F.lit(None).cast("string").alias("target"),
                     F.lit(None).cast("string").alias("edge"), F.col("kind").alias("source_kind"),
                     F.lit(None).cast("string").alias("target_kind"))
    )
