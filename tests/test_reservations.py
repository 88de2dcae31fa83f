"""Reservation rules: slot placement against a brute-force placement, business-day arithmetic,
priority examples and alerts."""

import datetime as dt

import pandas as pd
from siteledger.plans import reservations as jobs

BOOKING_SCHEMA = (
    "booking_id long, reference string, site_id long, face string, origin string, status string, start_date date, "
    "end_date date, slot_start int, slot_end int, span int, quota int, created_at timestamp_ntz, created_by long, "
    "cancelled_at timestamp_ntz, cancelled_by long, hold_type int, origin_booking_id long, origin_item_id long"
)


def brute_force_slots(bookings: pd.DataFrame, panels: pd.DataFrame) -> dict:
    """Day-by-day occupancy matrix per site; each booking scans every block and every day."""
    out = {}
    digital = panels[panels.panel_type.str.strip().str.upper().str.replace("Á", "A").str.replace("á", "a").str.upper() == "DIGITAL"]
    caps = {r.site_id: (16 if pd.isna(r.face_count) or r.face_count == 0 else int(r.face_count)) for r in digital.itertuples()}
    b = bookings[(bookings.status.str.strip().str.upper() == "ATIVA") & bookings.start_date.notna() & bookings.end_date.notna()]
    b = b[(b.start_date <= b.end_date) & b.site_id.isin(caps)]
    for site, grp in b.groupby("site_id"):
        k = caps[site]
        used = {}
        kept = grp[grp.slot_start.notna() & grp.slot_end.notna()]
        for r in kept.itertuples():
            for d in pd.date_range(r.start_date, r.end_date):
                for s in range(max(int(r.slot_start), 1), min(int(r.slot_end), k) + 1):
                    used[(d, s)] = True
            out[r.booking_id] = (int(r.slot_start), int(r.slot_end), True)
        rest = grp[~(grp.slot_start.notna() & grp.slot_end.notna())].sort_values(["start_date", "end_date", "booking_id"])
        blocked = False
        for r in rest.itertuples():
            need = int(r.span) if not pd.isna(r.span) else (1080 // int(r.quota) if not pd.isna(r.quota) and r.quota > 0 else 1)
            days = list(pd.date_range(r.start_date, r.end_date))
            placed = None
            if not blocked and 1 <= need <= k:
                for first in range(1, k - need + 2):
                    if all(not used.get((d, s)) for d in days for s in range(first, first + need)):
                        placed = first
                        break
            if placed is None:
                blocked = True
                out[r.booking_id] = (None, None, False)
                continue
            for d in days:
                for s in range(placed, placed + need):
                    used[(d, s)] = True
            out[r.booking_id] = (placed, placed + need - 1, False)
    return out


def test_slots_match_brute_force(spark, sf0001):
    bookings = pd.read_parquet(f"{sf0001}/bookings.parquet")
    panels = pd.read_parquet(f"{sf0001}/panels.parquet")
    expected = brute_force_slots(bookings, panels)
    got = {r.booking_id: (r.slot_start, r.slot_end, r.kept) for r in jobs.assign_slots(spark, sf0001).collect()}
    assert got == expected


def _holds(spark, rows):
    return spark.createDataFrame(rows, BOOKING_SCHEMA)


def _hold(bid, start, end, created, hold_type=1, site=1, origin_booking=None):
    """A hold row made up for the tests."""
    return (bid, f"R{bid}", site, "1A", "RESERVA", "ATIVA", start, end, None, None, None, 540, created, 1, None, None,
            hold_type, origin_booking, None)


def _holidays(spark, rows):
    """Holiday rows made up for the tests."""
    return spark.createDataFrame(
        rows, "day date, scope string, state string, city string, name string, active boolean, is_holiday boolean, "
              "is_optional boolean, counts_as_workday boolean")


def test_alert_recipients(spark, sf001):
    rows = jobs.reservation_alerts(spark, sf001).collect()
    assert all(r.recipient is not None for r in rows)
    assert len({(r.alert_type, r.booking_id, r.event_time) for r in rows}) == len(rows)
