"""Runs that keep reservation tables: laws between their columns, and what a second run changes."""

import tempfile

from pyspark.sql import functions as F

from siteledger.plans import contracts, reservations, signatures
from siteledger.sources.merge import latest_version, write_version
from siteledger.sources.tables import Tables


def test_day_run_moves_holds_up_and_repeats_nothing(spark, sf001):
    target = tempfile.mkdtemp(prefix="hold-run-")
    rows = {r.booking_id: r for r in reservations.reservation_day_run(spark, sf001, target_dir=target).collect()}
    t = Tables(spark, sf001)
    expired = {i for i, r in rows.items() if r.expired}
    assert expired == {r.booking_id for r in reservations.reservation_expiry_run(spark, sf001).where("expired").collect()}
    holds = [b for b in t.bookings.where("origin = 'RESERVA' AND status = 'ATIVA' AND hold_type > 0").collect()]
    for r in rows.values():
        assert (r.priority_after is None) == r.expired
        if r.expired:
            assert r.alert == "CANCEL_AUTO" or r.recipient is None
            continue
        me = next(b for b in holds if b.booking_id == r.booking_id)
        ahead = [b for b in holds if b.booking_id in expired and b.site_id == me.site_id and b.face.strip().upper() == me.face.strip().upper()
                 and b.start_date <= me.end_date and b.end_date >= me.start_date and (b.created_at, b.booking_id) < (me.created_at, me.booking_id)]
        assert r.priority_before - r.priority_after == len(ahead)
    queued = latest_version(spark, f"{target}/outbox").count()
    again = reservations.reservation_day_run(spark, sf001, target_dir=target)
    assert again.where("expired").count() == 0 and again.count() == len(rows) - len(expired)
    assert latest_version(spark, f"{target}/outbox").count() == queued
    assert latest_version(spark, f"{target}/expired").count() == 0


def test_register_reports_each_run(spark, sf0001):
    target = tempfile.mkdtemp(prefix="register-")
    n = reservations.renewal_option_register(spark, sf0001, target_dir=target).count()
    runs = latest_version(spark, f"{target}/runs")
    assert runs.where("output = 'lines' AND action = 'insert'").agg(F.sum("n_rows")).first()[0] == n
    reservations.renewal_option_register(spark, sf0001, runs=["2026-10-01"], target_dir=target)
    last = latest_version(spark, f"{target}/runs").where("run = '2026-10-01'")
    assert latest_version(spark, f"{target}/lines").where("_action NOT IN ('unchanged', 'keep')").count() == 0 and last.count() > 0


def test_held_statuses_are_read(spark, sf001):
    # Codes 9 and 10 are final in every job that reads the held statuses.
    target = tempfile.mkdtemp(prefix="statuses-")
    contracts.contract_status_update(spark, sf001, target_dir=target)
    held = {r.contract_id: r.status_code for r in Tables(spark, sf001).contract_states.collect()}
    stored = {r.contract_id: r.status_code for r in latest_version(spark, f"{target}/statuses").collect()}
    final = {c for c, code in held.items() if code in (9, 10) and c in stored}
    assert final and all(stored[c] == held[c] for c in final)
    checked = {r.contract_id: r for r in signatures.reconcile_status(spark, sf001).collect()}
    assert all(checked[c].status_code == code for c, code in held.items() if code in (8, 9))


def test_merged_items_keep_the_columns_of_the_table(spark, sf0001):
    target = tempfile.mkdtemp(prefix="items-")
    contracts.contract_item_merge(spark, sf0001, target_dir=target)
    items, merged = Tables(spark, sf0001).contract_items, latest_version(spark, f"{target}/items")
    assert set(items.columns) <= set(merged.columns)
    kept = merged.where("action <> 'insert'").select("item_id", "contract_id", "seller_id", "sign_document_id", "updated_at")
    assert kept.count() > 0 and kept.exceptAll(items.select(kept.columns)).count() == 0


def test_bridges_drop_links_that_left_the_source(spark, sf0001):
    target = tempfile.mkdtemp(prefix="bridges-")
    links = contracts.booking_bridges(spark, sf0001, target_dir=target)
    gone = links.limit(1).withColumns({"booking_key": F.lit("left the source"), "_action": F.lit("insert")})
    write_version(links.withColumn("_action", F.lit("insert")).unionByName(gone), f"{target}/booking_bridges")
    assert contracts.booking_bridges(spark, sf0001, target_dir=target).count() == links.count()
    assert latest_version(spark, f"{target}/booking_bridges").where("booking_key = 'left the source'").count() == 0
