"""Stock replay checked against a plain-Python replay of the same movements, plus small cases."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from siteledger.operators import stock
from siteledger.plans import stock as jobs

INBOUND, OUTBOUND = {"ENTRADA", "DEVOLUCAO"}, {"SAIDA", "VENDA"}


def python_replay(moves: pd.DataFrame) -> dict:
    """Independent replay: one pass over all movements in time order with a dict of balances."""
    bal, out = {}, {}
    for r in moves.sort_values(["moved_at", "movement_id"]).itertuples(index=False):
        kind = (r.kind or "").strip().upper()
        q = r.quantity
        lot = r.lot if isinstance(r.lot, str) else None
        frm = r.from_location if isinstance(r.from_location, str) else None
        to = r.to_location if isinstance(r.to_location, str) else None
        src = dst = None
        valid = not pd.isna(q)
        if valid:
            q = int(q)
            if kind in INBOUND:
                dst = to
                valid = q > 0 and to is not None
            elif kind in OUTBOUND:
                src = frm
                valid = q > 0 and frm is not None
            elif kind == "TRANSFERENCIA":
                src, dst = frm, to
                valid = q > 0 and frm is not None and to is not None
            elif kind == "AJUSTE":
                if q > 0:
                    dst, valid = to, to is not None
                elif q < 0:
                    src, valid = frm, frm is not None
                else:
                    valid = False
            else:
                valid = False
        if not valid:
            out[r.movement_id] = ("INVALID", None, None)
            continue
        key = (r.company_id, r.product_id, lot)
        if src is not None and bal.get(key + (src,), 0) < abs(q):
            out[r.movement_id] = ("REJECTED", None, None)
            continue
        if src is not None:
            bal[key + (src,)] = bal.get(key + (src,), 0) - abs(q)
        if dst is not None:
            bal[key + (dst,)] = bal.get(key + (dst,), 0) + abs(q)
        out[r.movement_id] = ("ACCEPTED", bal[key + (src,)] if src else None, bal[key + (dst,)] if dst else None)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ledger_matches_python_replay(spark, request, which):
    tables = request.getfixturevalue(which)
    moves = pd.read_parquet(f"{tables}/stock_moves.parquet")
    expected = python_replay(moves)
    got = {r.movement_id: (r.status, r.from_after, r.to_after) for r in jobs.stock_ledger(spark, tables).collect()}
    assert got == expected


def test_average_cost_example(spark):
    # Two receipts made up for the test: 10 at 5, then 30 at 7.
    rows = [
        (1, dt.datetime(2025, 1, 1), 1, 7, "ENTRADA", 10, None, "CD", Decimal("5")),
        (2, dt.datetime(2025, 1, 2), 1, 7, "ENTRADA", 30, None, "CD", Decimal("7")),
    ]
    moves = spark.createDataFrame(
        [(m, t, t, c, p, "P7", k, q, f, to, None, None, uc, None, None) for m, t, c, p, k, q, f, to, uc in rows],
        "movement_id long, moved_at timestamp_ntz, created_at timestamp_ntz, company_id long, product_id long, "
        "product_code string, kind string, quantity int, from_location string, to_location string, lot string, "
        "serial string, unit_cost decimal(18,6), order_id long, lead_days int",
    )
    got = {r.movement_id: r.avg_cost for r in stock.moving_average_cost(moves).collect()}
    assert got == {1: Decimal("5.000000"), 2: Decimal("6.500000")}


def test_average_cost_matches_python(spark, sf001):
    moves = pd.read_parquet(f"{sf001}/stock_moves.parquet")
    status = python_replay(moves)
    six = Decimal("0.000001")
    expected, qty, avg = {}, {}, {}
    for r in moves.sort_values(["moved_at", "movement_id"]).itertuples(index=False):
        st = status[r.movement_id][0]
        key = (r.company_id, r.product_id)
        kind = r.kind.strip().upper()
        if st == "ACCEPTED" and kind == "ENTRADA" and r.unit_cost is not None and not pd.isna(r.unit_cost):
            q, c = Decimal(qty.get(key, 0)), avg.get(key)
            qn, cn = Decimal(int(r.quantity)), Decimal(str(r.unit_cost))
            if q <= 0 or c is None or c <= 0:
                avg[key] = cn.quantize(six, ROUND_HALF_UP)
            else:
                avg[key] = ((q * c + qn * cn) / (q + qn)).quantize(six, ROUND_HALF_UP)
            expected[r.movement_id] = avg[key]
        if st == "ACCEPTED":
            q = int(r.quantity)
            if kind in INBOUND:
                qty[key] = qty.get(key, 0) + q
            elif kind in OUTBOUND:
                qty[key] = qty.get(key, 0) - q
            elif kind == "AJUSTE":
                qty[key] = qty.get(key, 0) + q
    got = {r.movement_id: r.avg_cost for r in jobs.moving_average_cost(spark, sf001).collect()}
    assert got == expected


def test_position_is_sum_of_accepted_legs(spark, sf001):
    moves = pd.read_parquet(f"{sf001}/stock_moves.parquet")
    status = python_replay(moves)
    bal = {}
    for r in moves.itertuples(index=False):
        st, _, _ = status[r.movement_id]
        if st != "ACCEPTED":
            continue
        kind, q = r.kind.strip().upper(), int(r.quantity)
        if kind in OUTBOUND or kind == "TRANSFERENCIA" or (kind == "AJUSTE" and q < 0):
            k = (r.company_id, r.product_id, r.from_location)
            bal[k] = bal.get(k, 0) - abs(q)
        if kind in INBOUND or kind == "TRANSFERENCIA" or (kind == "AJUSTE" and q > 0):
            k = (r.company_id, r.product_id, r.to_location)
            bal[k] = bal.get(k, 0) + abs(q)
    expected = {k: v for k, v in bal.items() if v > 0}
    got = {(r.company_id, r.product_id, r.location): r.balance for r in jobs.stock_position(spark, sf001).collect()}
    assert got == expected


def test_curve_ends_at_current_stock(spark, sf001):
    curve = jobs.stock_curve(spark, sf001).toPandas()
    turnover = {r.product_id: r.stock for r in jobs.stock_turnover(spark, sf001).collect()}
    last = curve[curve.day == curve.day.max()]
    for r in last.itertuples(index=False):
        assert r.balance == turnover[r.product_id]
    assert (curve.groupby("product_id").size() == 90).all()


def test_turnover_and_serials_match_python(spark, sf001):
    moves = pd.read_parquet(f"{sf001}/stock_moves.parquet")
    status = python_replay(moves)
    cutoff = pd.Timestamp("2026-12-16")
    m0 = pd.Timestamp("2026-12-01")
    stock_by, sales_by, lead_by = {}, {}, {}
    for r in moves.itertuples(index=False):
        if r.moved_at >= cutoff:
            continue
        if not pd.isna(r.lead_days):
            lead_by[r.product_id] = max(lead_by.get(r.product_id, int(r.lead_days)), int(r.lead_days))
        lead_by.setdefault(r.product_id, None)
        st = status[r.movement_id][0]
        if st != "ACCEPTED":
            continue
        kind, q = r.kind.strip().upper(), int(r.quantity)
        delta = {"ENTRADA": q, "DEVOLUCAO": q, "SAIDA": -q, "VENDA": -q, "TRANSFERENCIA": 0, "AJUSTE": q}[kind]
        stock_by[r.product_id] = stock_by.get(r.product_id, 0) + delta
        if kind == "VENDA" and r.moved_at >= m0:
            sales_by[r.product_id] = sales_by.get(r.product_id, 0) + q
    got = {r.product_id: (r.stock, r.sales, r.lead) for r in jobs.stock_turnover(spark, sf001).collect()}
    expected = {p: (stock_by.get(p, 0), sales_by.get(p, 0), lead_by[p]) for p in lead_by}
    assert got == expected

    serials = {}
    for r in moves.sort_values(["moved_at", "movement_id"]).itertuples(index=False):
        if status[r.movement_id][0] != "ACCEPTED" or r.serial is None or (isinstance(r.serial, float) and pd.isna(r.serial)):
            continue
        key = (r.product_id, r.serial.strip().upper())
        first, n, _ = serials.get(key, (r.moved_at, 0, None))
        to = r.to_location if isinstance(r.to_location, str) else None
        serials[key] = (first, n + 1, (r.movement_id, to))
    got_s = {(r.product_id, r.serial): (r.n_moves, r.last_movement_id, r.location) for r in jobs.trace_serials(spark, sf001).collect()}
    assert got_s == {k: (n, last[0], last[1]) for k, (first, n, last) in serials.items()}
