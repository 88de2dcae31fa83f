"""Removal of lines that many documents share.

An index holds every long line of the corpus with the number of documents that have it and the last of
them.  It grows by batches: each batch adds a run sorted by line hash, and as soon as a level has
``FANOUT`` runs they are merged into one run of the next level.  So few runs have to be read, and a row
is rewritten once per level only.  A document's lines are then anti-joined with the runs: those go
that are common and that a later document holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from siteledger.llm.tables import by_key, written

#: White space that doesn't count at a line's ends.
BLANK = b" \t\n\x0b\x0c\r"
#: Code points of a line that may be removed, and documents that hold it, at least.
LEAST_LENGTH, LEAST_DOCS = 40, 5
#: Runs of a level that are merged into one of the next, and batches that a whole table is added in.
FANOUT, BATCHES = 2, 4
#: A line with more than this share of all rows is hot; there are fewer hot lines than its inverse.
HOT_SHARE = 1e-4


def line_hash(line: bytes) -> bytes | None:
    """128 bits for a line without outer white space and with A-Z in lower case; null if it is short."""
    key = line.strip(BLANK).lower()
    if len(key) < LEAST_LENGTH or not key.isascii() and len(key.decode("utf-8", "replace")) < LEAST_LENGTH:
        return None
    return xxh3_128_digest(key)


def _lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


def long_lines(docs: DataFrame) -> DataFrame:
    """doc_id, row and line, the hash, for each different long line of a document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            held = [set(map(line_hash, _lines(t.as_py()))) - {None} for t in texts]
            places = pa.array([i for i, lines in enumerate(held) for _ in lines], pa.int64())
            lines = pa.array([line for lines in held for line in lines], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(places), batch["row"].take(places), lines], ["doc_id", "row", "line"])

    return docs.mapInArrow(cut, "doc_id long, row long, line binary")


class LineRuns:
    """Sorted runs of (line, docs, last): a line's hash, the documents with it and the greatest doc_id."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of documents, given by their ``long_lines``."""
        self._put(lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last")), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(written(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(runs) == FANOUT:
            self.levels[level] = []
            self._put(self._merged(runs), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def lines(self) -> DataFrame:
        """All lines of all batches."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else self._merged(runs)


def _without_common(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, stay in zip(batch["text"].cast(pa.binary()), batch["stay"].to_pylist(), strict=True):
                lines, stay = _lines(text.as_py()), {None, *(stay or ())}
                kept = [line for line in lines if line_hash(line) in stay]
                text = b"\n".join(kept)
                out.append((len(lines), len(lines) - len(kept), hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace")))
            columns = zip(*out, strict=True) if out else [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_lines", "n_dropped", "kept_sha256", "kept"])

    return docs.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept string")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_lines, n_dropped, kept, the lines that stay, and its
    kept_sha256.

    Lines end at a line break.  A line of at least ``LEAST_LENGTH`` code points, without outer white
    space, that at least ``LEAST_DOCS`` rows hold is removed, in any case of A-Z and each time it occurs,
    from all but the row with the greatest doc_id.  Rows without doc_id count as holders and come before
    all others; where they alone hold a line, it stays.  Rows that share the greatest doc_id all keep it.
    Null and empty texts are one empty line.  Other columns are ignored.
    """
    # Names a row without moving its text: equal rows have equal lines, so they may share a name.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = written(long_lines(docs), "long-lines")
    index = LineRuns()
    for i in range(BATCHES):
        index.add(lines.where(F.pmod("row", F.lit(BATCHES)) == i))
    common = written(index.lines().where(F.col("docs") >= LEAST_DOCS).select(F.col("line").alias("common"), "docs", "last"), "common-lines")

    elsewhere = (F.col("line") == F.col("common")) & ~F.col("doc_id").eqNullSafe(F.col("last"))
    hot = common.where(F.col("docs") > HOT_SHARE * lines.count())
    stay = lines.join(F.broadcast(hot), elsewhere, "left_anti").join(by_key(common), elsewhere, "left_anti")
    stay = stay.groupBy(F.col("doc_id").alias("id"), F.col("row").alias("same")).agg(F.collect_set("line").alias("stay"))
    same = (F.col("row") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return _without_common(docs.join(by_key(stay), same, "left").select("doc_id", "text", "stay"))
