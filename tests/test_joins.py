"""Generic joins and the calendar dimension on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from siteledger.operators.joins import asof_join, best_match_join, lookup, resolve_foreign_keys


def test_asof_join(spark):
    left = spark.createDataFrame([(1, 1, dt.date(2025, 1, 10)), (2, 1, dt.date(2025, 3, 1)), (3, 2, dt.date(2025, 1, 1))],
                                 "row_id long, site long, day date")
    right = spark.createDataFrame([(1, dt.date(2025, 1, 1), 5.0), (1, dt.date(2025, 2, 1), 7.0), (2, dt.date(2025, 2, 1), 9.0)],
                                  "site long, since date, rate double")
    got = {r.row_id: r.rate for r in asof_join(left, right, ["site"], "day", "since", ["rate"], ["row_id"]).collect()}
    assert got == {1: 5.0, 2: 7.0, 3: None}


def test_best_match_over_alternative_keys(spark):
    # Companies made up for the test: match by tax id first, else by name; prefer owner 1.
    left = spark.createDataFrame([(1, "111", "ACME"), (2, None, "BETA"), (3, "999", "NONE")], "rid long, tax string, name string")
    right = spark.createDataFrame([(10, "111", "ACME", 2), (11, "111", "ACME", 1), (12, "222", "BETA", 1)],
                                  "company_id long, tax_id string, cname string, owner long")
    got = best_match_join(left, right, "rid", [[("tax", "tax_id")], [("name", "cname")]], [F.col("owner")], ["company_id"])
    assert {r.rid: r.company_id for r in got.collect()} == {1: 11, 2: 12, 3: None}


def test_foreign_keys_keep_old_value(spark):
    facts = spark.createDataFrame([(1, "1000", 7), (2, "4242", 8)], "item long, code string, site_id long")
    dims = spark.createDataFrame([(100, "1000"), (101, "1000")], "site_id long, site_code string")
    got = {r.item: r.site_id for r in resolve_foreign_keys(facts, dims, [("code", "site_code")], "site_id").collect()}
    assert got[2] == 8 and got[1] in (100, 101)


def test_lookup_keeps_every_row_of_a_hot_key(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("code"))
    table = spark.createDataFrame([("hot", 1), ("6", 2), (None, 3)], "code string, found int")
    got = lookup(rows, table, ["code"], ["id"]).collect()
    assert len(got) == 1000 and all(r.found == {"hot": 1, "6": 2}.get(r.code) for r in got)
