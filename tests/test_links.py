"""References of workbook rows, against SQL that orders all candidates of each row."""

from pathlib import Path

import pytest

from siteledger.operators.links import link_contract_rows
from siteledger.plans import contracts as jobs
from siteledger.sources.tables import Tables
from tests.helpers import assert_same_rows, duck

SQL = Path(__file__).resolve().parents[1] / "siteledger" / "operators" / "link_contract_rows.sql"
COLUMNS = ["file_name", "sheet_row", "site_id", "face_known", "contract_id", "seller_id"]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_every_row_gets_its_best_candidate(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(jobs.link_contract_rows(spark, folder).collect(), duck(folder, SQL.read_text()), COLUMNS)


def test_choice_among_candidates(spark, sf0001):
    # Made up for the test: sites with equal numbers and items that compete for one contract number.
    t = Tables(spark, sf0001)
    cells = {"site_code": ["0012", " 12", "x12", "", "12"], "contract_no": [" c-1", "C-1", "C-1", "", "C-2"],
             "tax_id": ["1.1", "2", "9", "1", "1"], "face": ["a", "B", "a", "a", "z"]}
    rows = [("f", i, *values) for i, values in enumerate(zip(*cells.values(), strict=True))]
    given = spark.createDataFrame(rows, f"file_name string, sheet_row int, {', '.join(f'{c} string' for c in cells)}")
    raw = t.contract_rows.limit(0).unionByName(given, allowMissingColumns=True)
    panels = spark.createDataFrame([(1, "12", ["A"]), (2, "012", ["a ", "b"])], "site_id long, site_code string, faces array<string>")
    items = spark.createDataFrame(
        [(1, 10, "C-1", "11", 5, "2025-01-01"), (2, 20, "c-1 ", "2", None, "2024-01-01"), (3, 30, "C-1", "3", 7, "2026-01-01"), (4, 40, "C-1", "3", 8, "2026-01-01"), (5, 50, None, "1", 9, "2027-01-01")],
        "item_id long, contract_id long, contract_no string, company_tax_id string, seller_id long, updated_at string")
    got = {r.sheet_row: tuple(r)[2:] for r in link_contract_rows(raw, panels, items).collect()}
    assert got == {0: (2, True, 10, 5), 1: (2, True, 20, None), 2: (None, False, 40, 8), 3: (None, False, None, None), 4: (2, False, None, None)}
