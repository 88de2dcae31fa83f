"""E-signature jobs: callback parsing, status stream and history, signer state, reconciliation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import webhooks as wh
from siteledger.session import cut_lineage, scratch_path
from siteledger.sources.merge import write_version
from siteledger.sources.tables import Tables
from siteledger.streaming import signature_status
from siteledger.streaming.sources import table_stream


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return wh.parse_webhooks(t.sign_webhooks, t.contract_items)


def webhook_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(*wh.PARSE_COLUMNS)


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.status_history(_parsed(spark, tables_dir))


def signer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.signer_state(_parsed(spark, tables_dir))


def signature_status_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the status stream over the callbacks until it has consumed what is available, copies the
    current status per document to its contract items, written beside the stream's output, and
    returns it."""
    run = scratch_path(spark, "signature_status")
    events = table_stream(spark, tables_dir, "sign_webhooks", max_files_per_trigger)
    items = Tables(spark, tables_dir).contract_items
    q = signature_status.run_status_stream(events, items, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    statuses = cut_lineage(signature_status.current_status(spark, os.path.join(run, "out")).select(
        "doc", F.col("final_status").cast("int"), "n_events", "last_event_ts"
    ))
    write_version(item_statuses(items, statuses), os.path.join(run, "items"))
    return statuses


def item_statuses(items: DataFrame, statuses: DataFrame) -> DataFrame:
    """Copies each document's contract status to the contract items signed with it."""
    s = statuses.select(F.upper(F.trim("doc")).alias("_doc"), F.col("final_status").alias("sign_status"))
    return items.join(s, F.upper(F.trim("sign_document_id")) == F.col("_doc"), "left").drop("_doc")


def reconcile_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciles the status that each contract holds with the provider's newest answer about its
    signature document."""
    t = Tables(spark, tables_dir)
    local = t.contract_states.select("contract_id", F.coalesce("status_code", F.lit(1)).alias("status_code"))
    docs = t.contract_states.select("contract_id", F.upper(F.trim("sign_document_id")).alias("_doc")).where("_doc <> ''")
    answers = t.sign_polls.where(F.col("status_id").isNotNull()).groupBy(F.upper(F.trim("document_id")).alias("_doc"))
    latest = answers.agg(F.max_by("status_id", F.struct("polled_at", "poll_id")).alias("provider_code"))
    return wh.reconcile_status(local, docs.join(latest, "_doc").select("contract_id", "provider_code"))


def signature_webhook_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole callback run: parse, fold contract statuses, append status history, update signer
    state and copy statuses to contract items; outputs are written under a run folder and one
    row per output gives its row count and location."""
    t = Tables(spark, tables_dir)
    parsed = wh.parse_webhooks(t.sign_webhooks, t.contract_items)
    statuses = wh.contract_status_batch(parsed)
    outputs = {
        "events": parsed.select(*wh.PARSE_COLUMNS),
        "errors": parsed.where(F.col("state") == "ERROR").select(*wh.PARSE_COLUMNS),
        "statuses": statuses,
        "history": wh.status_history(parsed),
        "signers": wh.signer_state(parsed),
        "items": item_statuses(t.contract_items, statuses).select("item_id", "contract_id", "sign_document_id", "sign_status"),
    }
    run = scratch_path(spark, "signature_run")
    rows = []
    for name, df in outputs.items():
        path = os.path.join(run, name)
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "output string, n_rows long, path string")
