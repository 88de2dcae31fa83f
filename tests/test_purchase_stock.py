"""Purchase stock and catalogue search against plain Python over the tables' rows."""

import datetime as dt
from collections import defaultdict

import pytest

from siteledger.operators import catalogue
from siteledger.operators.stock import purchase_stock
from siteledger.plans import stock as jobs
from siteledger.sources.tables import Tables

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_purchase_stock_equals_adding_up_accepted_movements(spark, request, tables):
    folder = request.getfixturevalue(tables)
    accepted = {r.movement_id for r in jobs.stock_ledger(spark, folder).collect() if r.status == "ACCEPTED"}
    average = {r.movement_id: r.avg_cost for r in jobs.moving_average_cost(spark, folder).collect()}
    stock, cost = defaultdict(lambda: [0, 0, 0]), {}
    moves = [r for r in Tables(spark, folder).stock_moves.collect() if r.movement_id in accepted]
    for r in sorted(moves, key=lambda r: (r.moved_at, r.movement_id)):
        figures, kind, past = stock[r.company_id, r.product_id], r.kind.strip().upper(), r.moved_at <= AS_OF
        if past:
            figures[0] += {"ENTRADA": 1, "DEVOLUCAO": 1, "AJUSTE": 1, "SAIDA": -1, "VENDA": -1, "TRANSFERENCIA": 0}[kind] * r.quantity
            if r.movement_id in average:
                cost[r.company_id, r.product_id] = average[r.movement_id]
        elif kind == "ENTRADA" and r.moved_at - dt.timedelta(days=r.lead_days or 0) <= AS_OF:
            figures[1] += r.quantity
        elif kind == "VENDA" and r.moved_at - dt.timedelta(days=7) <= AS_OF:
            figures[2] += r.quantity
    expected = {key: (a, b, c, a - c, cost.get(key)) for key, (a, b, c) in stock.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.purchase_stock(spark, folder).collect()} == expected


def test_arrival_moves_stock_from_pending_to_physical(spark, sf0001):
    # Made up for the test: one receipt ordered ten days ahead and one sale.
    given = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 11), 1, 1, "P", "ENTRADA", 5, None, "A", 10), (2, dt.datetime(2026, 1, 20), 1, 1, "P", "VENDA", 2, "A", None, None)],
        "movement_id long, moved_at timestamp_ntz, company_id long, product_id long, product_code string, kind string, quantity int, from_location string, to_location string, lead_days int")
    moves = Tables(spark, sf0001).stock_moves.limit(0).unionByName(given, allowMissingColumns=True)
    seen = {day: tuple(purchase_stock(moves, f"2026-01-{day} 12:00:00").first())[2:6] for day in ("01", "11", "14", "20")}
    assert seen == {"01": (0, 5, 0, 0), "11": (5, 0, 0, 5), "14": (5, 0, 2, 3), "20": (3, 0, 0, 3)}


def test_catalogue_search_finds_by_every_kind(spark):
    # Made up for the test: three products, two of them supplied in one order.
    moves = spark.createDataFrame(
        [(1, "EQ-A-1", 1, "S1", None, None, "cd-sp", 7), (2, "EQ-A-2", 2, None, "L1", "CD-SP", None, 7), (2, "EQ-A-2", 2, "", "L1", "CD-SP", None, 7), (3, "EQ-B-1", 1, None, None, None, "LOJA", 8), (1, "EQ-A-1", 1, "S2", None, None, None, None)],
        "product_id long, product_code string, company_id long, serial string, lot string, from_location string, to_location string, order_id long")
    asked = [("location", "CD-SP "), ("company", "1"), ("family", "eq-a"), ("compatible", "1"), ("compatible", "3"), ("compatible", "x"), ("tracking", "lot"), ("location", None)]
    searches = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "search_id int, kind string, value string")
    found = defaultdict(list)
    for r in catalogue.search(catalogue.search_index(moves), searches, catalogue.products(moves)).orderBy("product_id").collect():
        found[r.search_id].append(r.product_id)
    assert found == {0: [1, 2], 1: [1, 3], 2: [1, 2], 3: [2], 6: [2]}
