"""Reservation, renewal, campaign and browsing jobs over bookings and contract items."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import browse, calendar, renewals
from siteledger.operators import reservations as rv
from siteledger.session import cut_lineage, scratch_path
from siteledger.sources.merge import latest_version, write_version
from siteledger.sources.tables import Tables

AS_OF = "2026-10-01"
AS_OF_TS = "2026-12-01 10:00:00"
REGISTER_RUNS = ("2026-04-01", "2026-07-01", "2026-10-01")


def hold_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.hold_priority(Tables(spark, tables_dir).bookings)


def assign_slots(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stores the blocks on the bookings under ``target_dir``."""
    t = Tables(spark, tables_dir)
    slots = cut_lineage(rv.assign_slots(t.bookings, t.panels))
    write_version(rv.store_slots(t.bookings, slots), os.path.join(target_dir or scratch_path(spark, "tables"), "bookings"))
    return slots


def renewal_eligibility_sync(spark: SparkSession, tables_dir: str, as_of=AS_OF, target_dir: str | None = None) -> DataFrame:
    """Brings the renewal register under ``target_dir`` up to date."""
    t = Tables(spark, tables_dir)
    renewals.run_register(t.bookings, t.contract_items, as_of, target_dir or scratch_path(spark, "renewal_options"))
    return rv.renewal_eligibility(t.bookings, t.contract_items, as_of)


def renewal_diagnostics(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.renewal_diagnostics(t.bookings, t.contract_items, t.panels, as_of)


def reservation_expiry_run(spark: SparkSession, tables_dir: str, as_of=AS_OF_TS, target_dir: str | None = None) -> DataFrame:
    """Expires the overdue holds in the bookings under ``target_dir`` and counts them by reason."""
    t = Tables(spark, tables_dir)
    expiry = cut_lineage(rv.reservation_expiry(t.bookings, t.panels, t.holidays, as_of))
    renewals.expire_holds(t.bookings, expiry, as_of, target_dir or scratch_path(spark, "tables"))
    return expiry


def campaign_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return rv.campaign_status(Tables(spark, tables_dir).contract_items, as_of)


def campaign_messages(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.campaign_messages(t.contract_items, as_of, t.sent_messages)


def reservation_alerts(spark: SparkSession, tables_dir: str, as_of=AS_OF_TS, target_dir: str | None = None) -> DataFrame:
    """Queues the alerts that the outbox under ``target_dir`` doesn't hold yet."""
    alerts = cut_lineage(rv.reservation_alerts(Tables(spark, tables_dir).bookings, as_of))
    renewals.queue_alerts(alerts, target_dir or scratch_path(spark, "tables"))
    return alerts


def renewal_option_register(spark: SparkSession, tables_dir: str, runs=REGISTER_RUNS, target_dir: str | None = None) -> DataFrame:
    """Keeps the register of renewal options up to date on each of ``runs`` and returns it."""
    t = Tables(spark, tables_dir)
    target_dir = target_dir or scratch_path(spark, "renewal_options")
    for run in runs:
        renewals.run_register(t.bookings, t.contract_items, run, target_dir)
    return renewals.register(spark, target_dir)


def reservation_day_run(spark: SparkSession, tables_dir: str, as_of=AS_OF_TS, target_dir: str | None = None) -> DataFrame:
    """The whole daily run over the holds; the tables under ``target_dir`` hold what it changes."""
    t = Tables(spark, tables_dir)
    target_dir = target_dir or scratch_path(spark, "hold_run")
    bookings = latest_version(spark, os.path.join(target_dir, "bookings"))
    return renewals.day_run(t.bookings if bookings is None else bookings, t.panels, t.holidays, as_of, target_dir)


def calendar_days(spark: SparkSession, tables_dir: str, start="2020-01-01", end="2027-12-31") -> DataFrame:
    return calendar.calendar_days(Tables(spark, tables_dir).holidays, start, end)


def booking_page(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 50) -> DataFrame:
    return rv.booking_page(Tables(spark, tables_dir).bookings, page, size)


def item_filter(spark: SparkSession, tables_dir: str, text: str = "horizonte", statuses=("A",),
                start_from="2025-01-01", start_to="2025-12-31") -> DataFrame:
    items = Tables(spark, tables_dir).contract_items
    rows = browse.filter_table(items, text, {"status": statuses}, {"start_date": (start_from, start_to)})
    return rows.select("item_id", "contract_no", "brand", "status", "start_date")


def item_facets(spark: SparkSession, tables_dir: str, columns=("status", "quota", "seller_id", "brand")) -> DataFrame:
    return browse.facet_values(Tables(spark, tables_dir).contract_items, columns)


def renewal_holds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.renewal_holds(t.bookings, t.panels)


def renewal_priority_run(spark: SparkSession, tables_dir: str, as_of=AS_OF_TS) -> DataFrame:
    """Periodic renewal run: create and realign renewal holds, then recompute the priority and
    stored slot block of every open hold on the updated booking table."""
    t = Tables(spark, tables_dir)
    holds = cut_lineage(rv.renewal_holds(t.bookings, t.panels))
    updated = cut_lineage(rv.apply_renewal_holds(t.bookings, holds, as_of))
    priority = rv.hold_priority(updated)
    slots = rv.assign_slots(updated, t.panels).select("booking_id", "slot_start", "slot_end")
    open_ = rv.open_holds(updated).select("booking_id", "reference", "site_id", "face", "hold_type", "start_date", "end_date")
    return open_.join(priority, "booking_id", "left").join(slots, "booking_id", "left")


def notification_outbox(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the outbox stream over the bookings until it has consumed what is available, in a
    fresh run folder under the shared checkpoint folder, and returns the queue oldest first."""
    from siteledger.streaming import outbox
    from siteledger.streaming.sources import table_stream

    run = scratch_path(spark, "outbox")
    stream = table_stream(spark, tables_dir, "bookings", max_files_per_trigger)
    outbox.run_outbox(stream, os.path.join(run, "out"), os.path.join(run, "checkpoint")).awaitTermination()
    return outbox.queue(spark, os.path.join(run, "out")).select(
        "alert_type", "booking_id", "recipient", "event_time", "queue_rank"
    )
