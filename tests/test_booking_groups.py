"""Booking groups and headers checked against brute force over the same typed, keyed rows:
pairwise subset tests for shared groups, DuckDB gaps-and-islands for slices, DuckDB aggregates
for headers."""

import tempfile
from itertools import combinations

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from siteledger.operators import contracts as ct


def _keyed(spark, tables):
    keyed = ct.with_keys(ct.clean_rows(spark.read.parquet(f"{tables}/contract_rows.parquet")))
    path = tempfile.mkdtemp(prefix="keyed-") + "/rows"
    keyed.write.parquet(path)
    return spark.read.parquet(path), path


def _refs(c):
    if c.startswith("HASHC-"):
        return frozenset([c])
    import re

    return frozenset(x.strip() for x in re.split(r"[-;|\r\n]", c) if x.strip())


def test_shared_groups_brute_force(spark, sf001):
    keyed, path = _keyed(spark, sf001)
    pdf = pd.read_parquet(path)
    ident = ["entry_date", "site_code", "face", "quota", "start_date", "end_date"]
    expected = {}
    for _, grp in pdf.groupby(ident, dropna=False):
        rows = list(grp.itertuples(index=False))
        sets = [_refs(r.contract_no_filled) for r in rows]
        parent = list(range(len(rows)))

        def find(i):
            while parent[i] != i:
                i = parent[i]
            return i

        for i, j in combinations(range(len(rows)), 2):
            if sets[i] < sets[j] or sets[j] < sets[i]:
                parent[find(i)] = find(j)
        comps = {}
        for i in range(len(rows)):
            comps.setdefault(find(i), []).append(i)
        for members in comps.values():
            if len(members) >= 2:
                for i in members:
                    expected.setdefault((rows[i].file_name, rows[i].sheet_row), []).append(len(members))
    got = {}
    groups = {}
    for r in ct.shared_groups(keyed).collect():
        got.setdefault((r.file_name, r.sheet_row), []).append(r.group_size)
        groups.setdefault(r.group_key, set()).add((r.file_name, r.sheet_row))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


SLICES_SQL = """
WITH shared AS (SELECT DISTINCT file_name, sheet_row FROM shared_rows),
r AS (
  SELECT * FROM keyed k WHERE start_date IS NOT NULL AND end_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.file_name = k.file_name AND s.sheet_row = k.sheet_row)),
p AS (SELECT DISTINCT entry_date, quota, site_code, face, document_type, proposal_no, company, tax_id, brand, start_date, end_date FROM r),
g AS (SELECT *, sum(CASE WHEN start_date = prev_end + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY entry_date, quota, site_code, face,
             document_type, proposal_no, company, tax_id, brand ORDER BY start_date, end_date) AS isl
      FROM (SELECT *, lag(end_date) OVER (PARTITION BY entry_date, quota, site_code, face, document_type, proposal_no, company,
                                          tax_id, brand ORDER BY start_date, end_date) AS prev_end FROM p)),
c AS (SELECT *, count(*) OVER w AS n_periods, row_number() OVER (w ORDER BY start_date, end_date) AS seq,
             min(start_date) OVER w AS total_start, max(end_date) OVER w AS total_end
      FROM g WINDOW w AS (PARTITION BY entry_date, quota, site_code, face, document_type, proposal_no, company, tax_id, brand, isl))
SELECT site_code, face, start_date, end_date, seq, n_periods, total_start, total_end,
       CASE WHEN day(start_date) = 1 AND end_date = last_day(start_date) THEN 'MENSAL' ELSE 'RESTANTE' END AS slice_type
FROM c WHERE n_periods >= 2
"""


def test_slices_brute_force(spark, sf001):
    keyed, path = _keyed(spark, sf001)
    shared = ct.shared_groups(keyed)
    shared_path = tempfile.mkdtemp(prefix="shared-") + "/rows"
    shared.write.parquet(shared_path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW keyed AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW shared_rows AS SELECT * FROM read_parquet('{shared_path}/*.parquet')")
    expected = sorted(tuple(r) for r in con.execute(SLICES_SQL).fetchall())
    got = sorted(
        (r.site_code, r.face, r.start_date, r.end_date, r.seq, r.n_periods, r.total_start, r.total_end, r.slice_type)
        for r in ct.sliced_bookings(keyed, spark.read.parquet(shared_path)).collect()
    )
    assert got == expected


HEADERS_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (file_name, sheet_row) FROM keyed)
SELECT contract_key, max(contract_no_filled), max(proposal_no_filled), max(tax_id), max(brand), max(entry_date), max(signed_date),
       count(DISTINCT site_code), count(DISTINCT face), sum(coalesce(net_monthly, 0)), sum(coalesce(net_total, 0))
FROM d GROUP BY contract_key
"""


def test_headers_brute_force(spark, sf001):
    keyed, path = _keyed(spark, sf001)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW keyed AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = sorted(tuple(r) for r in con.execute(HEADERS_SQL).fetchall())
    got = sorted(tuple(r) for r in ct.contract_headers(keyed).collect())
    assert got == expected


def test_headers_count_blank_and_repeated_rows(spark, sf0001):
    keyed, _ = _keyed(spark, sf0001)
    row = keyed.limit(1).withColumns({"contract_key": F.lit("K"), "net_total": F.lit(5).cast("decimal(19,2)"), "net_monthly": F.lit(None).cast("decimal(19,2)")})
    blank = row.withColumns({c: F.lit(None).cast("string") for c in ("site_code", "face")})
    other = row.withColumn("face", F.lit("another face"))
    headers = ct.contract_headers(row.unionByName(row).unionByName(blank).unionByName(other))
    assert "Expand" not in headers._jdf.queryExecution().executedPlan().toString()
    (got,) = headers.collect()
    assert (got.n_sites, got.n_faces, got.net_total_sum, got.net_monthly_sum) == (1, 2, 15, 0)
    (empty,) = ct.contract_headers(blank).collect()
    assert (empty.n_sites, empty.n_faces) == (0, 0)


def test_shared_groups_compare_each_reference_set_once():
    counted = {("A",): 1000, ("A", "B"): 2, ("C",): 5}
    linked = ct._linked_sets("face and period", counted)
    assert sorted((refs, size) for refs, _, size in linked) == [(("A",), 1002), (("A", "B"), 1002)]
    assert len({key for _, key, _ in linked}) == 1
