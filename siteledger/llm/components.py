"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id reachable, for each end of a link (columns a, b).

    Alternates two steps until nothing changes: every node hands its greater neighbours, then its
    smaller ones, to the least of them.  Hubs aggregate before the shuffle, and each round starts
    from a written table.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = written(small.where("a != b").distinct(), "component-links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
