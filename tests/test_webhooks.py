"""Callback parsing checked against a depth-first walk of the parsed JSON in plain Python."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from siteledger.operators import webhooks as wh
from siteledger.plans import signatures as jobs


def _first(node, keys):
    """First non-empty scalar under a key in ``keys`` (any case), depth first in document order."""
    if isinstance(node, dict):
        for k, v in node.items():
            if isinstance(k, str) and k.lower() in keys and not isinstance(v, (dict, list)) and v is not None:
                text = str(v).strip()
                if text and not isinstance(v, bool):
                    return text
            found = _first(v, keys)
            if found is not None:
                return found
    elif isinstance(node, list):
        for v in node:
            found = _first(v, keys)
            if found is not None:
                return found
    return None


def _expected(events: pd.DataFrame, known: set) -> dict:
    out = {}
    for r in events.itertuples(index=False):
        try:
            payload = json.loads(r.payload) if isinstance(r.payload, str) else None
        except ValueError:
            payload = None
        doc = r.document_id.strip() if isinstance(r.document_id, str) and r.document_id.strip() else None
        if doc is None and payload is not None:
            doc = _first(payload, {"uuid"})
        code_text = _first(payload, {"type_post", "tipo"}) if payload is not None else None
        try:
            code = int(float(code_text)) if code_text is not None else None
        except ValueError:
            code = None
        status = {1: 8, 3: 9, 4: 6}.get(code)
        state = "OK" if doc is not None and doc.upper() in known else "ERROR"
        out[r.event_id] = (doc, code, status, state)
    return out


def test_parse_matches_depth_first_walk(spark, sf001):
    events = pd.read_parquet(f"{sf001}/sign_webhooks.parquet")
    items = pd.read_parquet(f"{sf001}/contract_items.parquet")
    known = {d.strip().upper() for d in items.sign_document_id.dropna()}
    expected = _expected(events, known)
    got = {r.event_id: (r.doc, r.code, r.status_code, r.state) for r in jobs.webhook_parse(spark, sf001).collect()}
    assert got == expected


def test_status_fold_example(spark):
    # Callbacks made up for the test: statuses 6, 8, 6, 9, 8 pass through 6, 8, 8, 9, 9.
    codes = [4, 1, 4, 3, 1]
    rows = [(i + 1, "doc-1", "evt", None, dt.datetime(2025, 1, 1, 10, i), json.dumps({"type_post": c}))
            for i, c in enumerate(codes)]
    events = spark.createDataFrame(rows, "event_id long, document_id string, event_type string, event_time string, "
                                         "received_at timestamp_ntz, payload string")
    items = spark.createDataFrame([(1, "DOC-1")], "item_id long, sign_document_id string")
    from siteledger.operators import webhooks as wh

    parsed = wh.parse_webhooks(events, items)
    running = [r.running_status for r in wh.running_status(parsed).orderBy("seq").collect()]
    assert running == [6, 8, 8, 9, 9]
    history = wh.status_history(parsed).orderBy("hist_seq").collect()
    assert [(h.status_code, h.running_status) for h in history] == [(6, 6), (8, 8), (6, 8), (9, 9), (8, 9)]


def _signers(node, out):
    if isinstance(node, dict):
        for k, v in node.items():
            if isinstance(k, str) and k.lower() in ("signers", "assinantes") and isinstance(v, list):
                out.extend(x for x in v if isinstance(x, dict))
            _signers(v, out)
    elif isinstance(node, list):
        for v in node:
            _signers(v, out)


def test_signer_state_matches_python(spark, sf001):
    events = pd.read_parquet(f"{sf001}/sign_webhooks.parquet")
    items = pd.read_parquet(f"{sf001}/contract_items.parquet")
    known = {d.strip().upper() for d in items.sign_document_id.dropna()}
    parsed = _expected(events, known)

    def ts(v):
        try:
            return dt.datetime.strptime(str(v).strip(), "%Y-%m-%d %H:%M:%S") if v is not None else None
        except ValueError:
            return None

    state = {}
    for r in events.itertuples(index=False):
        doc, code, _, _ = parsed[r.event_id]
        if doc is None:
            continue
        try:
            payload = json.loads(r.payload) if isinstance(r.payload, str) else None
        except ValueError:
            payload = None
        found = []
        _signers(payload, found)
        for s in found:
            email = {k.lower(): v for k, v in s.items()}.get("email")
            if email is None or not str(email).strip():
                continue
            key = (doc, str(email).strip().lower())
            low = {k.lower(): v for k, v in s.items()}
            cur = state.setdefault(key, {"sent": [], "viewed": [], "signed": [], "v": False, "s": False, "e": False})
            for name, field in (("sent", "enviado_em"), ("viewed", "visualizado_em"), ("signed", "assinado_em")):
                if low.get(field) is not None:
                    t = ts(low[field])
                    if t is not None:
                        cur[name].append(t)
            cur["v"] = cur["v"] or low.get("visualizado_em") is not None
            cur["s"] = cur["s"] or low.get("assinado_em") is not None
            cur["e"] = cur["e"] or code == 6
    expected = {}
    for key, c in state.items():
        status = "signed" if c["s"] else "viewed" if c["v"] else "error" if c["e"] else "pending"
        expected[key] = (min(c["sent"], default=None), min(c["viewed"], default=None), max(c["signed"], default=None),
                         c["v"], c["s"], c["e"], status)
    got = {(r.doc, r.email): (r.sent_at, r.viewed_at, r.signed_at, r.viewed, r.signed, r.error, r.status)
           for r in jobs.signer_state(spark, sf001).collect()}
    assert got == expected


def test_values_with_escapes_are_read(spark):
    # Made up for the test: an escaped value, a blank one before the right key, and an escaped quote.
    texts = ['{"uuid": "ab\\u0063-1", "x": {"uuid": "later"}}', '{"uuid": "  ", "b": {"UUID": "second"}}', '{"uuid": "a\\"b\\\\c", "uuid": "no"}', '{"a": 1}']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = frame.select("i", wh.first_key_value(F.col("t"), "uuid").alias("v")).orderBy("i").collect()
    assert [r.v for r in got] == ["abc-1", "second", 'a"b\\c', None]
