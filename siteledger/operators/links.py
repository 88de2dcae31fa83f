"""References of workbook rows to sites, contracts and sellers.

Several items may answer to a row's contract number.  The best one is chosen once per contract number
and tax id, and once per contract number for rows with another tax id; rows then only look it up, so candidates
never multiply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.text import clean_text, digits_only, upper_trim
from siteledger.operators.common import latest_per_key
from siteledger.operators.contracts import clean_rows
from siteledger.operators.joins import lookup

ROW = ("file_name", "sheet_row")


def whole_number(c) -> Column:
    """The digits of a whole number without leading zeros; null for other text."""
    v = clean_text(c)
    return F.when(v.rlike("^[0-9]+$"), F.regexp_replace(v, "^0+(?=[0-9])", ""))


def link_contract_rows(raw: DataFrame, panels: DataFrame, items: DataFrame) -> DataFrame:
    """One row per workbook row, repeats kept: site_id, face_known, contract_id and seller_id.

    The site is the one whose code is the same number, the highest id of several; ``face_known``
    tells whether it has the row's face.  Contract and seller come from one item of the row's
    contract number: one with the row's tax id goes first, then the newest, then the highest id.
    Blank values match nothing."""
    rows = clean_rows(raw).select(*ROW, whole_number("site_code").alias("site_number"), "face", F.upper("contract_no").alias("contract"), "tax_id")
    sites = panels.select(whole_number("site_code").alias("site_number"), "site_id", F.transform("faces", upper_trim).alias("faces"))
    sites = latest_per_key(sites.where("site_number IS NOT NULL"), ["site_number"], [F.col("site_id")])

    candidates = items.select(
        F.upper(clean_text("contract_no")).alias("contract"), digits_only("company_tax_id").alias("tax_id"),
        F.struct("updated_at", "item_id", "contract_id", "seller_id").alias("item"),
    ).where("contract IS NOT NULL")
    same_company = candidates.groupBy("contract", "tax_id").agg(F.max("item").alias("own"))
    any_company = same_company.groupBy("contract").agg(F.max("own").alias("any"))

    rows = lookup(rows, sites, ["site_number"], ROW)
    rows = lookup(rows, same_company, ["contract", "tax_id"], ROW)
    rows = lookup(rows, any_company, ["contract"], ROW).withColumn("item", F.coalesce("own", "any"))
    return rows.select(*ROW, "site_id", F.coalesce(F.array_contains("faces", F.col("face")), F.lit(False)).alias("face_known"), "item.contract_id", "item.seller_id")
