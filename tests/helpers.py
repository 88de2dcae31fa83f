"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "panels", "contract_rows", "contract_items", "bookings", "site_costs", "holidays", "econ_series",
    "market_quotes", "erp_movements", "sign_webhooks", "customer_months", "stock_moves",
)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, expected_rows, key, columns=None, abs_tol=1e-6):
    """Compares Spark rows with expected dicts by key, column by column with float tolerance."""
    got = {tuple(_norm(r[k]) for k in key): r.asDict() for r in spark_rows}
    exp = {tuple(_norm(r[k]) for k in key): r for r in expected_rows}
    assert len(got) == len(spark_rows), "duplicate keys in result"
    missing = set(exp) - set(got)
    extra = set(got) - set(exp)
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
    cols = columns or [c for c in expected_rows[0].keys()] if expected_rows else []
    bad = []
    for k, e in exp.items():
        g = got[k]
        for c in cols:
            if not _close(g[c], e[c], abs_=abs_tol):
                bad.append((k, c, g[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def assert_same_rows(spark_rows, expected_rows, columns):
    """Compares two multisets of rows (repeats count) on ``columns``, floats rounded to 9 places."""

    def key(values):
        out = []
        for v in values:
            v = _norm(v)
            if isinstance(v, float):
                v = round(v, 9)
            out.append((v is None, str(type(v)), v if v is not None else 0))
        return tuple(out)

    got = sorted(key([r[c] for c in columns]) for r in spark_rows)
    exp = sorted(key([r[c] for c in columns]) for r in expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows against {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
