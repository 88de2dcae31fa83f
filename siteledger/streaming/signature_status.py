"""Contract status per signature document as a stream.

Parsed callbacks of known documents feed a streaming aggregation keyed by document with no
watermark, so no event is ever dropped as late and the state survives restarts through the
checkpoint.  Because cancelled (9) beats concluded (8) beats signed (6), the status fold is a
maximum and the aggregate is the same whatever order or batching the events arrive in.  Each
micro-batch writes the updated documents under its batch id; the current table is the newest row
per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.operators.common import latest_per_key
from siteledger.operators.webhooks import parse_events


def status_aggregate(events: DataFrame, items: DataFrame) -> DataFrame:
    parsed = parse_events(events, items).where(F.col("state") == "OK")
    return parsed.groupBy("doc").agg(
        F.max("status_code").alias("final_status"), F.count(F.lit(1)).alias("n_events"), F.max("event_ts").alias("last_event_ts")
    )


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, "updates", f"batch={batch_id}")
        )

    return write


def run_status_stream(events: DataFrame, items: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    agg = status_aggregate(events, items)
    writer = agg.writeStream.outputMode("update").foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_status(spark, out_dir: str) -> DataFrame:
    log = spark.read.parquet(os.path.join(out_dir, "updates"))
    return latest_per_key(log.drop("batch"), ["doc"], [F.col("batch_id")]).drop("batch_id")
