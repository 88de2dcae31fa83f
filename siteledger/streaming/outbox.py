"""Notification outbox as a stream over bookings.

Every micro-batch derives the alerts its booking rows raise and writes them under its batch id;
the outbox holds each idempotency key (alert type, booking, event time) once, whatever the
batching, restarts or repeated rows, and lists the queue oldest first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.ranking import global_rank
from siteledger.operators.reservations import all_hold_alerts

OUTBOX_KEY = ["alert_type", "booking_id", "event_time"]


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        all_hold_alerts(batch).dropDuplicates(OUTBOX_KEY).write.mode("overwrite").parquet(
            os.path.join(out_dir, "queued", f"batch_id={batch_id}")
        )

    return write


def run_outbox(bookings_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    writer = bookings_stream.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def queue(spark, out_dir: str) -> DataFrame:
    """Each key once (first queued), ranked by event time, type and booking."""
    log = spark.read.parquet(os.path.join(out_dir, "queued"))
    first = log.groupBy(*OUTBOX_KEY).agg(F.min_by("recipient", "batch_id").alias("recipient"))
    return global_rank(first, [F.col("event_time").asc(), F.col("alert_type").asc(), F.col("booking_id").asc()], "queue_rank")


def mark_sent(outbox: DataFrame, delivered: DataFrame) -> DataFrame:
    """Flags the queued rows whose key was delivered."""
    d = delivered.select(*[F.col(k).alias(f"_d_{k}") for k in OUTBOX_KEY]).distinct().withColumn("_sent", F.lit(True))
    cond = [outbox[k].eqNullSafe(d[f"_d_{k}"]) for k in OUTBOX_KEY]
    joined = outbox.join(d, cond, "left")
    return joined.withColumn("sent", F.coalesce("_sent", F.lit(False))).drop("_sent", *[f"_d_{k}" for k in OUTBOX_KEY])
