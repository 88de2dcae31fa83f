"""Phrases whose words stand together more often than chance has it.

The corpus is read as a weighted graph.  Its edges are the longest runs of up to five words from each
place in a text; an edge leads from its first words to its last ones and weighs as much as it occurs.  A
shorter phrase occurs as often as edges leave it, those that a piece's end has shortened included.  A
phrase through which all occurrences of a shorter one pass is one path with it: only the longer stays.

Most edges can't belong to a frequent phrase.  So words are counted first, then neighbouring pairs of
frequent words; the texts are cut wherever a pair is rare, and edges are made of frequent pairs only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from siteledger.llm.bitmaps import bitmap, listed, to_array
from siteledger.llm.tables import by_key, written
from siteledger.llm.words import find_words, mix, text_chunks

#: Words end at spaces and tabs; pieces also at punctuation and line breaks.
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_END = PIECE_END | np.isin(np.arange(256), list(b" \t"))
LONGEST = 5
#: Occurrences of a phrase, at least.
LEAST = 100


class Words:
    """The words of some texts of one language: where they lie, their hashes, and whether each is
    followed by another word of its piece (``goes_on``), with a key for the two."""

    def __init__(self, texts: list[bytes], lang: str):
        self.text, self.start, self.end, self.hash, limits = find_words(texts, WORD_END)
        self.hash = mix(self.hash ^ np.uint64(xxh64_intdigest(lang)))
        ends = np.concatenate([[0], np.cumsum(PIECE_END[np.frombuffer(self.text, np.uint8)])])
        self.goes_on = np.zeros(len(self.hash), bool)
        self.goes_on[:-1] = ends[self.end[:-1]] == ends[self.start[1:]]
        self.goes_on[limits[1:][limits[1:] > 0] - 1] = False
        # 40 bits are enough to tell frequent pairs, and shorter to move.
        self.pair = (mix(self.hash * np.uint64(3) + np.roll(self.hash, -1)) >> np.uint64(24)).view(np.int64)

    def phrase(self, first: int, last: int) -> bytes:
        return b" ".join(self.text[self.start[first] : self.end[last]].split())


def _by_language(docs: DataFrame, read: Callable[[Words], list[tuple[str, np.ndarray | list]]], columns: str) -> DataFrame:
    """Applies ``read`` to the words of all texts; it gives the named columns besides lang."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"]
            for lang, rows in groupby(sorted(range(len(langs)), key=langs.__getitem__), key=langs.__getitem__):
                for _, some in text_chunks(texts[i].as_py() for i in rows):
                    for arrays in read(Words(some, lang)):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(arrays[0])), *arrays], ["lang", *(c.split()[0] for c in columns.split(", "))])

    return docs.mapInArrow(run, f"lang string, {columns}")


def _count_words(words: Words) -> Iterator[list[pa.Array]]:
    """Each word with its hash, and the number of all words under no word."""
    found, first, n = np.unique(words.hash, return_index=True, return_counts=True)
    yield [pa.array([words.phrase(i, i) for i in first.tolist()], pa.binary()).cast(pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())]
    yield [pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.array([len(words.hash)], pa.int64())]


def _count_pairs(frequent: np.ndarray) -> Callable[[Words], Iterator[list[pa.Array]]]:
    """Neighbouring pairs of frequent words."""

    def read(words: Words) -> Iterator[list[pa.Array]]:
        known = listed(words.hash.view(np.int64), frequent)
        pairs, n = np.unique(words.pair[words.goes_on & known & np.roll(known, -1)], return_counts=True)
        yield [pa.array(pairs), pa.array(n, pa.int64())]

    return read


def _edges(frequent: np.ndarray) -> Callable[[Words], Iterator[list[pa.Array]]]:
    """The runs of two to five words from each place, whose neighbouring pairs are all frequent."""

    def read(words: Words) -> Iterator[list[pa.Array]]:
        goes_on = words.goes_on & listed(words.pair, frequent)
        key, length, alive = words.hash.copy(), np.ones(len(goes_on), np.int64), np.arange(len(goes_on))
        for step in range(1, LONGEST):
            alive = alive[goes_on[alive + step - 1]]
            key[alive] = mix(key[alive] * np.uint64(3) + words.hash[alive + step])
            length[alive] += 1
        places = np.flatnonzero(length > 1)
        _, first, n = np.unique(key[places], return_index=True, return_counts=True)
        first = places[first]
        phrases = [words.phrase(a, b) for a, b in zip(first.tolist(), (first + length[first] - 1).tolist(), strict=True)]
        yield [pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())]

    return read


def _joined(words: str, start: str, length: str) -> str:
    return f"array_join(slice({words}, {start}, {length}), ' ')"


def mine_phrases(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text): lang, rank, phrase, a, its
    occurrences, l, r, those of its two parts, n, the words of the language, and score.

    The score is 1000 * a * n / (l * r), rounded down, for the cut into two parts that gives the least;
    of equal cuts the earliest counts.  Phrases have two to five words, occur ``LEAST`` times, and lie
    in no longer phrase that occurs as often.  A-Z are lower-cased; texts fall into pieces at ``PIECE_END``,
    and no phrase spans two.  Texts without language share the language ``und``; null and empty texts
    have no words.  Repeated rows each count; other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = _by_language(docs, _count_words, "word string, hash long, n long")
    counts = counts.groupBy("lang", "word").agg(F.max("hash").alias("hash"), F.sum("n").alias("n"))
    counts = written(counts.where((F.col("n") >= LEAST) | F.col("word").isNull()), "word-counts")
    # A pair's key holds its language already.
    pairs = _by_language(docs, _count_pairs(to_array(bitmap(counts.where("word IS NOT NULL"), "hash"))), "pair long, n long")
    pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    frequent = to_array(bitmap(pairs, "pair"))

    edges = _by_language(docs, _edges(frequent), "edge string, n long").groupBy("lang", "edge").agg(F.sum("n").alias("n"))
    edges = edges.withColumn("words", F.split("edge", " "))
    starts = F.expr(f"transform(sequence(2, size(words)), k -> {_joined('words', '1', 'k')})")
    phrases = edges.select("lang", F.explode(starts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    phrases = written(phrases.where(F.col("a") >= LEAST), "phrases").withColumn("words", F.split("phrase", " "))

    # What is as frequent as a phrase one word longer is part of a longer path.
    inner = phrases.where("size(words) > 2").select("lang", F.explode(F.array(
        F.expr(_joined("words", "1", "size(words) - 1")), F.expr(_joined("words", "2", "size(words) - 1")))).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    ends = phrases.join(by_key(inner), ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    parts = phrases.select("lang", "phrase", "a").unionAll(counts.where("word IS NOT NULL").select("lang", "word", "n"))
    cuts = ends.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.withColumns({"left": F.expr(_joined("words", "1", "k")), "right": F.expr(_joined("words", "k + 1", "size(words)"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(by_key(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count))), ["lang", side])
    total = counts.where("word IS NULL").select("lang", "n")
    exact = "CAST({} AS DECIMAL(19, 0))".format
    cuts = cuts.join(total, "lang").withColumn("score", F.expr(f"1000 * {exact('a')} * {exact('n')} div ({exact('l')} * {exact('r')})"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
