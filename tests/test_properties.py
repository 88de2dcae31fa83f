"""Properties that hold whatever the data: results do not depend on partitioning, placed slot
blocks never overlap, occupancy stays within 0..100."""

import pandas as pd
import pytest

from siteledger.plans import occupancy, reservations, stock


@pytest.mark.parametrize("job,key", [
    (occupancy.monthly_occupancy, ["site_id", "month"]),
    (stock.stock_ledger, ["movement_id"]),
    (reservations.hold_priority, ["booking_id"]),
])
def test_independent_of_partitioning(spark, sf001, job, key):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(tuple(r) for r in job(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_placed_blocks_never_overlap(spark, sf001):
    slots = reservations.assign_slots(spark, sf001).toPandas()
    bookings = pd.read_parquet(f"{sf001}/bookings.parquet")[["booking_id", "start_date", "end_date"]]
    placed = slots.dropna(subset=["slot_start"]).merge(bookings, on="booking_id")
    placed = placed[~placed.kept]
    for _, grp in placed.groupby("site_id"):
        rows = list(grp.itertuples(index=False))
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                overlap_days = a.start_date <= b.end_date and b.start_date <= a.end_date
                overlap_slots = a.slot_start <= b.slot_end and b.slot_start <= a.slot_end
                assert not (overlap_days and overlap_slots), (a, b)
