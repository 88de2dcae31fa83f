"""Merge sinks and keyed helpers on small made-up tables."""

from pyspark.sql import functions as F

from siteledger.operators.common import flag_latest, latest_per_key
from siteledger.sources.merge import insert_if_absent, merge_upsert
from siteledger.streaming.outbox import mark_sent

SCHEMA = "k long, a string, b long"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_modes(spark):
    target = _df(spark, [(1, "x", 10), (2, "y", 20), (3, "z", 30)])
    source = _df(spark, [(1, "x", 10), (2, None, 21), (4, "w", 40)])
    changed = {r.k: (r.a, r.b, r._action) for r in merge_upsert(target, source, ["k"]).collect()}
    assert changed == {1: ("x", 10, "unchanged"), 2: (None, 21, "update"), 3: ("z", 30, "keep"), 4: ("w", 40, "insert")}
    patch = {r.k: (r.a, r.b) for r in merge_upsert(target, source, ["k"], mode="patch").collect()}
    assert patch[2] == ("y", 21)
    update_only = {r.k for r in merge_upsert(target, source, ["k"], mode="update_only").collect()}
    assert update_only == {1, 2, 3}
    deleted = {r.k for r in merge_upsert(target, source, ["k"], on_missing="delete").collect()}
    assert deleted == {1, 2, 4}
    again = merge_upsert(merge_upsert(target, source, ["k"]).drop("_action"), source, ["k"])
    assert {r._action for r in again.where("k in (1, 2, 4)").collect()} == {"unchanged"}


def test_insert_if_absent_and_mark_sent(spark):
    queued = spark.createDataFrame([("WARNING", 1, None)], "alert_type string, booking_id long, event_time timestamp_ntz")
    rows = spark.createDataFrame([("WARNING", 1, None), ("WARNING", 2, None), ("WARNING", 2, None)],
                                 "alert_type string, booking_id long, event_time timestamp_ntz")
    new = insert_if_absent(queued.where(F.col("booking_id").isNotNull()), rows, ["alert_type", "booking_id"])
    assert [r.booking_id for r in new.collect()] == [2]
    outbox = rows.dropDuplicates(["alert_type", "booking_id"])
    sent = {r.booking_id: r.sent for r in mark_sent(outbox, rows.where("booking_id = 1")).collect()}
    assert sent == {1: True, 2: False}


def test_latest_and_flags(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 3, "c"), (2, None, "d")], "k long, t long, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t")]).collect()}
    assert latest == {1: "b", 2: "c"}
    flags = {r.v: r.is_latest for r in flag_latest(df, ["k"], [F.col("t")]).collect()}
    assert flags == {"a": False, "b": True, "c": True, "d": False}
