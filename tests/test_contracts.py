"""Workbook cleaning, keys and booking groups: worked examples and round trips."""

import datetime as dt
import hashlib
import tempfile
from decimal import Decimal

import pytest

from siteledger.operators import contracts as ct
from siteledger.plans import contracts as jobs
from siteledger.sources.merge import latest_version
from siteledger.sources.staging_csv import csv_roundtrip

RAW = ", ".join(f"{c} {'int' if c == 'sheet_row' else 'string'}" for c in ct.RAW_COLUMNS)


def _raw(spark, rows):
    """Workbook rows made up for the test; unspecified cells are blank."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in ct.RAW_COLUMNS}
        base.update({"file_name": "book.xlsx", "sheet_row": i + 2, "origin": "VENDA", "document_type": "CONTRATO",
                     "company": "Empresa Teste", "tax_id": "12.345.678/0001-90", "brand": "marca", "status": "ATIVO",
                     "entry_date": "01/12/2024", "site_code": "1000", "face": "1000a", "quota": "540.0"})
        base.update(r)
        full.append(tuple(base[c] for c in ct.RAW_COLUMNS))
    return spark.createDataFrame(full, RAW)


def test_cell_parsing(spark):
    raw = _raw(spark, [
        {"net_total": "R$ 1.234,56", "quota": " 635.0 ", "start_date": "46141", "end_date": "01/04/24"},
        {"net_total": "1.234", "start_date": "2022-12-01 00:00:00", "end_date": "31/02/2024", "tax_id": "12345678000190.0"},
        {"net_total": "-", "start_date": "ontem", "status": "\u200b ativo\u00a0 "},
    ])
    rows = ct.clean_contract_rows(raw).orderBy("sheet_row").collect()
    assert rows[0].net_total == Decimal("1234.56") and rows[0].quota == 635
    assert rows[0].start_date == dt.date(2026, 4, 29) and rows[0].end_date == dt.date(2024, 4, 1)
    assert rows[1].net_total == Decimal("1.23") and rows[1].start_date == dt.date(2022, 12, 1)
    assert rows[1].end_date is None and rows[1].tax_id == "12345678000190"
    assert rows[2].net_total is None and rows[2].start_date is None and rows[2].status == "ATIVO"
    assert rows[0].face == "1000A" and rows[0].tax_id == "12345678000190"


def test_missing_required_column_fails(spark):
    raw = _raw(spark, [{}]).drop("net_total")
    with pytest.raises(ValueError):
        ct.clean_contract_rows(raw)


def _base36(n: int) -> str:
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = ""
    while n:
        n, r = divmod(n, 36)
        out = digits[r] + out
    return out or "0"


def test_hash_filled_numbers(spark):
    raw = _raw(spark, [{"contract_no": " ", "proposal_no": "77", "signed_date": "02/12/2024", "end_date": "31/12/2024"}])
    row = ct.contract_keys(raw).first()
    text = "2024-12-01|VENDA|12345678000190|MARCA|2024-12-02|2024-12-31"
    expected = "HASHC-" + _base36(int(hashlib.sha256(text.encode()).hexdigest(), 16))[:16]
    assert row.contract_no_filled == expected and row.proposal_no_filled == "77"
    again = ct.contract_keys(_raw(spark, [{"contract_no": "", "proposal_no": " 77 ", "signed_date": "02/12/2024",
                                            "end_date": "31/12/2024", "brand": " MARCA "}])).first()
    assert again.contract_key == row.contract_key and again.item_key == row.item_key


def test_shared_groups_example(spark):
    period = {"start_date": "01/01/2025", "end_date": "31/01/2025"}
    raw = _raw(spark, [
        {"contract_no": "1", **period}, {"contract_no": "2", **period}, {"contract_no": "1-2", **period},
        {"contract_no": "3", "face": "1000B", **period}, {"contract_no": "3", "face": "1000B", **period},
    ])
    keyed = ct.with_keys(ct.clean_rows(raw))
    rows = ct.shared_groups(keyed).collect()
    assert sorted(r.sheet_row for r in rows) == [2, 3, 4]
    assert len({r.group_key for r in rows}) == 1 and {r.group_size for r in rows} == {3}
    assert rows[0].group_key.startswith("OCUP-") and len(rows[0].group_key) == 45


def test_sliced_example(spark):
    raw = _raw(spark, [
        {"contract_no": "10", "start_date": "01/01/2025", "end_date": "31/01/2025"},
        {"contract_no": "11", "start_date": "01/02/2025", "end_date": "28/02/2025"},
        {"contract_no": "12", "start_date": "01/03/2025", "end_date": "10/03/2025"},
        {"contract_no": "13", "start_date": "20/03/2025", "end_date": "30/03/2025"},
    ])
    keyed = ct.with_keys(ct.clean_rows(raw))
    shared = ct.shared_groups(keyed)
    rows = ct.sliced_bookings(keyed, shared).orderBy("seq").collect()
    assert [r.slice_type for r in rows] == ["MENSAL", "MENSAL", "RESTANTE"]
    assert {r.n_periods for r in rows} == {3} and rows[0].total_end == dt.date(2025, 3, 10)


def test_row_slices_leave_out_shared_rows(spark):
    january = {"start_date": "01/01/2025", "end_date": "31/01/2025"}
    february = {"start_date": "01/02/2025", "end_date": "28/02/2025"}
    raw = _raw(spark, [
        {"contract_no": "1", **january}, {"contract_no": "1-2", **january}, {"contract_no": "3", **january},
        {"contract_no": "4", **february}, {"contract_no": "4", "sheet_row": 5, **february},
        {"contract_no": "5", "file_name": None, **february}, {"contract_no": "6", "start_date": "01/03/2025"},
    ])
    keyed = ct.with_keys(ct.clean_rows(raw))
    shared = ct.shared_groups(keyed)
    assert sorted(r.sheet_row for r in shared.collect()) == [2, 3]
    rows = ct.row_slices(keyed, shared, ct.slice_periods(keyed, shared)).collect()
    assert sorted((r.sheet_row, r.file_name or "", r.seq) for r in rows) == [
        (4, "book.xlsx", 1), (5, "book.xlsx", 2), (5, "book.xlsx", 2), (7, "", 2)]


def test_row_checks_compute_the_slices_once(spark, sf0001):
    checks = jobs.contract_row_checks(spark, sf0001)
    assert "Window" not in checks._jdf.queryExecution().executedPlan().toString()


def test_booking_group_keys(spark):
    january = {"start_date": "01/01/2025", "end_date": "31/01/2025"}
    february = {"start_date": "01/02/2025", "end_date": "28/02/2025"}
    raw = _raw(spark, [
        {"contract_no": "1", "quota": None, **january}, {"contract_no": "1-2", "quota": None, **january},
        {"contract_no": "7", "site_code": "A|B", "face": "C", **january}, {"contract_no": "7-8", "site_code": "A", "face": "B|C", **january},
        {"contract_no": "3", **january}, {"contract_no": "4", **february},
    ])
    keyed = ct.with_keys(ct.clean_rows(raw))
    shared = ct.shared_groups(keyed)
    text = "2024-12-01|1000|1000A||2025-01-01|2025-01-31|1"
    expected = "OCUP-" + hashlib.sha256(text.encode()).hexdigest().upper()[:40]
    assert sorted((r.sheet_row, r.group_key) for r in shared.collect()) == [(2, expected), (3, expected)]
    slices = ct.slice_periods(keyed, shared)
    identity = "\u0001".join(["2024-12-01", "540", "1000", "1000A", "CONTRATO", "", "Empresa Teste", "12345678000190", "MARCA"])
    sid = hashlib.sha256(identity.encode())
    expected = "FAT-" + hashlib.sha256(f"{sid.hexdigest()}|2025-01-01".encode()).hexdigest().upper()[:40]
    assert {(r.group_key, r.seq) for r in slices.collect()} == {(expected, 1), (expected, 2)}
    assert bytes(slices.first().sid) == sid.digest()


def test_staging_csv_round_trip(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/contract_rows.parquet")
    back = csv_roundtrip(rows, tempfile.mkdtemp(prefix="staging-") + "/csv")

    def norm(r):
        return tuple(None if v == "" else v for v in r)

    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, rows.collect()), key=str)


def test_item_merge_is_idempotent(spark, sf001):
    target = tempfile.mkdtemp(prefix="items-")
    merged = jobs.contract_item_merge(spark, sf001, target_dir=target)
    assert merged.groupBy("contract_no", "site_id", "face", "start_date", "end_date").count().where("count > 1").count() == 0
    assert set(r.action for r in merged.select("action").distinct().collect()) <= {"insert", "update", "unchanged", "keep"}
    again = jobs.contract_item_merge(spark, sf001, target_dir=target)
    assert {r.action for r in again.select("action").distinct().collect()} <= {"unchanged", "keep"}


def test_checks_report_rules(spark, sf001):
    rules = {r.rule for r in jobs.contract_row_checks(spark, sf001).collect()}
    assert rules <= {"BOTH_SHARED_SLICED", "SEQ_GAP", "BAD_MONEY", "BAD_DATE", "REVERSED"}


def test_control_load_rerun_changes_nothing(spark, sf0001):
    target = tempfile.mkdtemp(prefix="control-")
    first = {(r.output, r.action): r.n_rows for r in jobs.contract_control_load(spark, sf0001, target_dir=target).collect()}
    held = spark.read.parquet(f"{sf0001}/bookings.parquet")
    active = held.where("origin = 'CONTRATO' and status = 'ATIVA'").count()
    assert first["bookings", "cancel"] == active and first["bookings", "keep"] == held.count() - active
    now = latest_version(spark, f"{target}/bookings")
    assert now.count() == now.select("booking_id").distinct().count() == held.count() + first["bookings", "insert"]
    assert now.where("origin = 'RESERVA'").drop("_action").exceptAll(held.where("origin = 'RESERVA'").select(now.drop("_action").columns)).count() == 0
    second = {(r.output, r.action): r.n_rows for r in jobs.contract_control_load(spark, sf0001, target_dir=target).collect()}
    assert {a for (o, a) in second if o == "contracts"} == {"unchanged"}
    assert {a for (o, a) in second if o == "bookings"} == {"unchanged", "keep"}
    assert second["bookings", "unchanged"] == first["bookings", "insert"]
    assert {a for (o, a) in second if o == "items"} <= {"unchanged", "keep"}


def test_final_statuses_stay(spark):
    items = spark.sql("select 'A' status, date'2026-01-01' start_date, date'2026-12-31' end_date, cast(null as date) cancel_date, explode(array('7', '9', '10')) contract_no")
    prior = spark.sql("select c contract_no, cast(c as int) status_code from (select explode(array('9', '10')) c)")
    rows = ct.contract_status(items, "2026-10-01", prior, key="contract_no").collect()
    assert {r.contract_no: r.status_code for r in rows} == {"7": 7, "9": 9, "10": 10}


def test_upsert_table_versions(spark, sf0001):
    from siteledger.sources.merge import upsert_table

    headers = ct.contract_headers(ct.with_keys(ct.clean_rows(spark.read.parquet(f"{sf0001}/contract_rows.parquet"))))
    base = tempfile.mkdtemp(prefix="headers-") + "/contracts"
    _, first = upsert_table(headers, base, ["contract_key"])
    _, second = upsert_table(headers, base, ["contract_key"])
    assert {r._action for r in first.collect()} == {"insert"}
    assert {r._action for r in second.collect()} == {"unchanged"}
