"""Product catalogue search through an inverted index.

The index has one row per product and property: the places, companies and way of tracking that its
movements show, the family in its code, and the orders that it was supplied in.  A search is an
equality lookup in the index, so any number of searches are answered in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.text import upper_trim

#: Products supplied in one order are used together and count as compatible.
GROUP = "order"
COMPATIBLE = "compatible"


def products(moves: DataFrame) -> DataFrame:
    """One row per product, with the alphabetically first of its codes and the family: the code up to its
    last hyphen."""
    codes = moves.groupBy("product_id").agg(F.min(upper_trim("product_code")).alias("product_code"))
    return codes.withColumn("family", F.regexp_extract("product_code", r"^(.+)-[^-]*$", 1))


def search_index(moves: DataFrame) -> DataFrame:
    """``kind, value, product_id``: where each property of the catalogue occurs.

    Kinds are ``location``, ``tracking`` (serial, lot or none), ``company``, ``family`` and
    ``order``.  Blank values are left out."""
    tracking = F.when(F.trim("serial") != "", "SERIAL").when(F.trim("lot") != "", "LOT").otherwise("NONE")
    family = F.regexp_extract(upper_trim("product_code"), r"^(.+)-[^-]*$", 1)
    properties = {
        "location": (upper_trim("from_location"), upper_trim("to_location")), "tracking": (tracking,),
        "company": (F.col("company_id").cast("string"),), "family": (family,), GROUP: (F.col("order_id").cast("string"),),
    }
    listed = F.array(*[F.struct(F.lit(kind).alias("kind"), v.alias("value")) for kind, values in properties.items() for v in values])
    rows = moves.select("product_id", F.explode(listed).alias("p")).select("p.kind", "p.value", "product_id")
    return rows.where(F.col("value") != "").distinct()


def search(index: DataFrame, searches: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The products that each row of ``searches`` (search_id, kind, value) finds, with code and family.

    Values are compared trimmed and case-blind.  Kind ``compatible`` takes a product id and finds
    the products that share a group with it, except itself.  Each product is found once per search."""
    wanted = searches.select("search_id", F.lower(F.trim("kind")).alias("kind"), upper_trim("value").alias("value"))
    direct = wanted.join(index, ["kind", "value"]).select("search_id", "product_id")
    groups = index.where(F.col("kind") == GROUP).select("value", "product_id")
    asked = wanted.where(F.col("kind") == COMPATIBLE).select("search_id", F.col("value").try_cast("long").alias("asked"))
    joined = asked.join(groups.withColumnRenamed("product_id", "asked"), "asked").select("search_id", "asked", "value").distinct()
    others = joined.join(groups, "value").where(F.col("product_id") != F.col("asked")).select("search_id", "product_id")
    found = direct.unionByName(others).distinct()
    return found.join(searches, "search_id").join(catalogue, "product_id").select("search_id", "kind", "value", "product_id", "product_code", "family")
