import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from siteledger.operators import occupancy as occ
from siteledger.plans import occupancy as jobs
from tests.helpers import assert_same, duck

SQL_DIR = Path(__file__).resolve().parents[1] / "siteledger" / "operators"


@pytest.mark.parametrize("name,key", [
    ("monthly_occupancy", ["site_id", "month"]),
    ("face_occupancy", ["site_id", "face"]),
    ("period_grid", ["site_id", "face", "month"]),
])
def test_sweep_matches_day_grid(spark, sf001, name, key):
    got = getattr(jobs, name)(spark, sf001).collect()
    expected = duck(sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert_same(got, expected, key)


def test_occupancy_bounds(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        rows = jobs.monthly_occupancy(spark, d).collect()
        assert rows and all(0 <= r.occupancy_pct <= 100 for r in rows)


def _items(spark, rows):
    schema = ("item_id long, contract_id long, site_id long, face string, quota int, start_date date, end_date date, "
              "cancel_date date, status string, net_total decimal(19,2), net_monthly decimal(19,2), brand string")
    return spark.createDataFrame(rows, schema)


def _panels(spark, rows):
    return spark.createDataFrame(rows, "site_id long, panel_type string, face_count int, faces array<string>")


def test_worked_example_sixteen_slots(spark):
    items = _items(spark, [(1, 1, 1, "1A", 540, dt.date(2025, 1, 1), dt.date(2025, 1, 31), None, "A",
                            Decimal("100"), Decimal("100"), "X")])
    panels = _panels(spark, [(1, " Digital ", None, ["1A"])])
    row = [r for r in occ.monthly_occupancy(items, panels, "2025-01-01", "2025-12-31").collect()
           if r.month == dt.date(2025, 1, 1)][0]
    assert row.occupancy_pct == pytest.approx(12.5)


def test_revenue_clip_example(spark):
    items = _items(spark, [(1, 1, 1, "1A", 540, dt.date(2025, 1, 1), dt.date(2025, 12, 31), None, "A",
                            Decimal("1200"), Decimal("100"), "X")])
    clipped = occ.monthly_revenue(items, "2025-01-01", "2025-03-31", clip=True).collect()
    unclipped = occ.monthly_revenue(items, "2025-01-01", "2025-03-31", clip=False).collect()
    assert {r.revenue for r in clipped} == {400.0}
    assert {r.revenue for r in unclipped} == {100.0}


def test_unclipped_revenue_sums_to_totals(spark, sf001):
    items = spark.read.parquet(f"{sf001}/contract_items.parquet").where("end_date <= date'2100-12-31'")
    shares = occ.revenue_shares(items, "2000-01-01", "2100-12-31", clip=False)
    total = shares.groupBy().sum("share").first()[0]
    counted = occ._counted_items(items).groupBy().sum("net_total").first()[0]
    assert float(total) == pytest.approx(float(counted), rel=1e-9)


def test_allocate_cost_conserves_positive_days(spark):
    # Two positive items share the same month; their costs add up to the month's cost.
    items = _items(spark, [
        (1, 1, 7, "7A", 540, dt.date(2025, 3, 1), dt.date(2025, 3, 31), None, "A", Decimal("300"), None, "X"),
        (2, 1, 7, "7A", 540, dt.date(2025, 3, 1), dt.date(2025, 3, 31), None, "A", Decimal("100"), None, "X"),
    ])
    costs = spark.createDataFrame(
        [(1, 7, 2025, 3, None, Decimal("310.00"), dt.datetime(2025, 1, 1))],
        "cost_id long, site_id long, year int, month int, category string, amount decimal(19,2), loaded_at timestamp_ntz",
    )
    rows = {r.item_id: r for r in occ.allocate_cost(items, costs, "2025-01-01", "2025-12-31").collect()}
    assert rows[1].cost == Decimal("232.50") and rows[2].cost == Decimal("77.50")
    assert rows[None].cost == Decimal("310.00")
