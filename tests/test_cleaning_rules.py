"""Workbook cleaning and keys checked against a plain-Python reading of the same rules."""

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

from siteledger.plans import contracts as jobs

EPOCH = dt.date(1899, 12, 30)


def clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    v = v.replace("\u00a0", " ")
    v = re.sub("[\u200b\u200c\u200d\ufeff]", "", v).strip(" \t\n\r\x0b\x0c")
    return v or None


def key_text(v):
    v = clean(v)
    return re.sub(r"\s+", " ", v).upper() if v is not None else None


def date_of(v):
    v = clean(v)
    if v is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{1,5}", v) and 1 <= int(v) <= 80000:
            return EPOCH + dt.timedelta(days=int(v))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
        if m:
            return dt.date(int(m[3]), int(m[2]), int(m[1]))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", v)
        if m:
            return dt.date(2000 + int(m[3]), int(m[2]), int(m[1]))
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?", v)
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None
    return None


def number_text(v):
    v = clean(v)
    if v is None:
        return None
    v = re.sub(r"\s", "", v.replace("R$", ""))
    if "," in v:
        v = v.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return None
    try:
        return Decimal(v)
    except InvalidOperation:
        return None


def money(v):
    d = number_text(v)
    return None if d is None else d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def quota(v):
    d = number_text(v)
    return None if d is None else int(d)


def tax(v):
    v = clean(v)
    if v is None:
        return None
    v = re.sub(r"\.0$", "", v)
    v = re.sub(r"[^0-9]", "", v)
    return v or None


def test_clean_rows_follow_the_rules(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/contract_rows.parquet")
    expected = []
    for r in raw.itertuples(index=False):
        expected.append((
            r.file_name, r.sheet_row, date_of(r.entry_date), quota(r.quota), key_text(r.site_code), key_text(r.face),
            clean(r.contract_no), clean(r.proposal_no), tax(r.tax_id), key_text(r.brand), date_of(r.signed_date),
            date_of(r.start_date), date_of(r.end_date), money(r.net_monthly), money(r.net_total), key_text(r.status),
            date_of(r.cancel_date), clean(r.notes) if clean(r.notes) is not None else clean(r.notes_2),
        ))
    got = [tuple(row) for row in jobs.clean_contract_rows(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _b36(n):
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = ""
    while n:
        n, r = divmod(n, 36)
        out = digits[r] + out
    return out or "0"


def test_keys_follow_the_rules(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/contract_rows.parquet")

    def norm(v):
        v = clean(v)
        return re.sub(r"\s+", " ", v).upper() if v is not None else ""

    def nd(d):
        return d.isoformat() if d else ""

    expected = []
    for r in raw.itertuples(index=False):
        t = tax(r.tax_id) or ""
        c_no, p_no = clean(r.contract_no), clean(r.proposal_no)
        ed, sd, end = date_of(r.entry_date), date_of(r.signed_date), date_of(r.end_date)
        if c_no is None:
            text = "|".join([nd(ed), norm(r.origin), t, norm(r.brand), nd(sd), nd(end)])
            c_no = "HASHC-" + _b36(int(hashlib.sha256(text.encode()).hexdigest(), 16))[:16]
        if p_no is None:
            text = "|".join([nd(ed), t, norm(r.brand), nd(sd), nd(end)])
            p_no = "HASHP-" + _b36(int(hashlib.sha256(text.encode()).hexdigest(), 16))[:16]
        ck = "|".join([norm(c_no), norm(p_no), t])
        ik = "|".join([ck, norm(r.site_code), norm(r.face), nd(date_of(r.start_date)), nd(end)])
        expected.append((r.file_name, r.sheet_row, c_no, p_no, hashlib.sha256(ck.encode()).hexdigest().upper(),
                         hashlib.sha256(ik.encode()).hexdigest().upper()))
    got = [tuple(row) for row in jobs.contract_keys(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
