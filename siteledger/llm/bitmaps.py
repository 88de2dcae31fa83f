"""Filters of 64-bit keys in a fixed number of bits, small enough to broadcast whatever the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^18 words of 64 bits: 2 MB.
WORDS = 1 << 18


def _place(key: Column) -> tuple[Column, Column]:
    bit = F.pmod(F.shiftright(key, 20), F.lit(64)).cast("int")
    return F.pmod(key, F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def bitmap(keys: DataFrame, column: str) -> DataFrame:
    """The words (word, bits) in which any key of ``column`` has its bit set."""
    word, bit = _place(F.col(column))
    return keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def mark(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``listed``, true for every row whose ``column`` occurs in ``keys`` and for few
    others.  Keys have to be well mixed, as hashes are."""
    word, bit = _place(F.col(column))
    marked = rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(bitmap(keys, column)), "word", "left")
    return marked.withColumn("listed", F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))).drop("word", "bit", "bits")


def to_array(words: DataFrame) -> np.ndarray:
    """A bitmap as an array, for tasks that work on arrays."""
    out = np.zeros(WORDS, np.int64)
    rows = words.collect()
    out[[r.word for r in rows]] = [r.bits for r in rows]
    return out


def listed(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Like ``mark`` for an array of signed 64-bit keys."""
    return (words[keys % WORDS] >> ((keys >> 20) % 64)) & 1 == 1
