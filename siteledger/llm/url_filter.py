"""Judges page addresses by a list of canonical URLs, each standing for its host with all
subdomains and every path that starts like its own.

A blocked Bloom filter of the list, one 64-bit word per block, drops nearly every address that the
list doesn't touch; a hash join with the list itself removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The filter has a word for every four entries, and at most this many: 16 MB to broadcast.
MOST_BLOCKS = 1 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case) and path
    (from there up to ``?``, ``#`` or the end); both empty without ``://`` or url."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _bloom(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key and its bits there."""
    bits = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        bit = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), mask


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``listed`` has host, path (``/`` and what follows) and verdict (allow or block).  The longest
    fitting entry decides, at equal length that with the longer host; of two verdicts on one entry,
    block counts.  Without a fitting entry the rule is null and the verdict ``otherwise``.  Pages
    without url have empty parts and fit nothing; repeated rows stay; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = (
        listed.where("host is not null and path is not null and verdict is not null")
        .groupBy(F.concat("host", "path").alias("rule"), F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("chars"))
        .agg(F.max("verdict").alias("verdict"))
    )
    blocks = min(MOST_BLOCKS, listed.count() // 4 + 1)
    block, mask = _bloom(F.col("rule"), blocks)
    words = listed.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("word"))

    # A page is looked up once for each pair of label count and path length that the list has.
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.chars).alias("chars")) for r in listed.select("labels", "chars").distinct().collect()]
    none = F.array().cast("array<struct<labels:int,chars:int>>")
    urls = pages.select("host", "path").distinct().withColumn("shape", F.explode(F.array(*shapes) if shapes else none))
    urls = urls.where((F.size(F.split("host", "[.]")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.chars")))
    urls = urls.withColumn("rule", F.expr("concat(substring_index(host, '.', -shape.labels), substring(path, 1, shape.chars))"))
    block, mask = _bloom(F.col("rule"), blocks)
    possible = (
        urls.withColumns({"block": block, "mask": mask})
        .join(F.broadcast(words), "block")
        .where(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"))
        .select("host", "path", "rule")
    )
    best = F.struct(F.length("rule"), "labels")
    hits = possible.join(listed, "rule").groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), best).alias("hit"))
    return pages.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict")
    )
