"""Removes every byte that lies in a string of ``LENGTH`` bytes occurring more than once.

Suffix arrays find repeated strings, but one array can't hold a corpus, and separate arrays don't see
what their texts share.  So passages are routed by content: of all grams in a window of ``LENGTH``
bytes, the one with the least hash stands for the window, and equal windows have equal ones.  A run of
windows with one such gram, and the bytes they cover, is a context.

- A gram that occurs once has no repeated window.
- Contexts that occur twice are repeated whole.
- Other contexts that share a gram, as at the edges of copied passages, meet in a shard.  Its suffix
  array, made by induced sorting, puts equal windows side by side, and the permuted common prefixes
  tell which reach ``LENGTH`` bytes.
- Where too many contexts share a gram for one task, they are cut into pieces at fixed distances from the
  gram, so that equal texts have equal pieces.  Only windows of different pieces are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import bitmaps
from siteledger.llm.suffix_array import suffix_array
from siteledger.llm.tables import written
from siteledger.llm.words import CHUNK, _tables, mix

LENGTH, GRAM = 200, 64
#: Bytes in a suffix array, and rows from which on a gram's windows are compared by hash instead:
#: no one task could hold the contexts of a passage that a third of all documents share.
SHARD, WIDE = 1 << 20, 4000
#: Windows in a piece of a context.
PIECE = 16


class Contexts:
    """Runs of windows in some texts, joined to one buffer: for each run its text, first window start
    in the text, number of windows, gram and context hash."""

    def __init__(self, texts: list[bytes]):
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        size = len(self.buffer)
        self.power, self.inverse = _tables(size + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.buffer + np.uint64(1)) * self.power[:size])])
        limits = np.cumsum([0, *map(len, texts)])
        empty = np.zeros(0, np.int64)
        self.text = self.start = self.windows = self.gram = self.context = self.begin = self.anchor = empty
        if size < LENGTH:
            return
        # The least hash of a window with its place; places break ties to the left.
        bits = np.uint64(int(size).bit_length())
        places = np.arange(size - GRAM + 1)
        least = self._hash(places, GRAM) >> bits << bits | places.astype(np.uint64)
        width, wanted = 1, LENGTH - GRAM + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: size - LENGTH + 1], least[wanted - width :][: size - LENGTH + 1])
        anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(limits))
        inside = owner[: len(anchor)] == owner[LENGTH - 1 :]
        change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (owner[1 : len(anchor)] != owner[: len(anchor) - 1]) | (inside[1:] != inside[:-1])) + 1
        begin = np.concatenate([[0], change])
        windows = np.diff(np.append(begin, len(anchor)))
        begin, windows = begin[inside[begin]], windows[inside[begin]]
        self.begin, self.windows, self.text = begin, windows, owner[begin]
        self.start = begin - limits[self.text]
        self.anchor = anchor[begin]
        self.gram = mix(self._hash(anchor[begin], GRAM)).view(np.int64)
        self.context = self._hash(begin, windows + LENGTH - 1).view(np.int64)

    def _hash(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[at + length] - self.sums[at]) * self.inverse[at] + np.asarray(length, np.uint64))

    def data(self, i: int) -> bytes:
        return self.buffer[self.begin[i] : self.begin[i] + self.windows[i] + LENGTH - 1].tobytes()

    def pieces(self, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, hash and number of windows of each piece of a context."""
        at = self.begin[i] + np.arange(self.windows[i])
        first = np.flatnonzero(np.diff((self.anchor[i] - at) // PIECE, prepend=-1))
        windows = np.diff(first, append=len(at))
        return first, self._hash(at[first], windows + LENGTH - 1).view(np.int64), windows

    def window_hashes(self, i: int) -> np.ndarray:
        return self._hash(self.begin[i] + np.arange(self.windows[i]), LENGTH).view(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, Contexts]]:
    """Contexts of about a megabyte of texts at a time, with the number of the first text."""
    group, size, first = [], 0, 0
    for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
        if group and size + len(text) > CHUNK:
            yield first, Contexts(group)
            group, size, first = [], 0, i
        group.append(text)
        size += len(text)
    if group:
        yield first, Contexts(group)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["text_key"].to_numpy()
        for first, c in _chunks(batch):
            columns = [c.gram, c.context, keys[first + c.text], c.start, c.windows]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["gram", "context", "text_key", "start", "windows"])


EXTRACTED = "gram long, context long, data binary, place long, piece long, windows array<long>"


def _extract(shared: np.ndarray, wide: np.ndarray):
    """The contexts of ``shared`` grams as bytes, those of ``wide`` ones as pieces with a hash per window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for _, c in _chunks(batch):
                whole, pieces, hashes = ([], [], []), ([], [], [], [], []), []
                is_wide = bitmaps.listed(c.gram, wide)
                for i in np.flatnonzero(bitmaps.listed(c.gram, shared)).tolist():
                    key = (int(c.gram[i]), int(c.context[i]))
                    if key in seen:
                        continue
                    if len(seen) < 1_000_000:
                        seen.add(key)
                    if is_wide[i]:
                        first, piece, windows = c.pieces(i)
                        for column, value in zip(pieces, (np.full(len(first), key[0]), np.full(len(first), key[1]), first, piece, windows), strict=True):
                            column.append(value)
                        hashes.append(c.window_hashes(i))
                    else:
                        for column, value in zip(whole, (*key, c.data(i)), strict=True):
                            column.append(value)
                names = ["gram", "context", "data", "place", "piece", "windows"]
                if whole[0]:
                    columns = [pa.array(whole[0], pa.int64()), pa.array(whole[1], pa.int64()), pa.array(whole[2], pa.binary())]
                    missing = [pa.nulls(len(whole[0]), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays([*columns, *missing], names)
                if hashes:
                    gram, context, place, piece, windows = (np.concatenate(x) for x in pieces)
                    limits = pa.array(np.concatenate([[0], np.cumsum(windows)]), pa.int32())
                    lists = pa.ListArray.from_arrays(limits, pa.array(np.concatenate(hashes), pa.int64()))
                    gram, context, place, piece = (pa.array(x, pa.int64()) for x in (gram, context, place, piece))
                    yield pa.RecordBatch.from_arrays([gram, context, pa.nulls(len(gram), pa.binary()), place, piece, lists], names)

    return run


def _repeated_in_pieces(pieces: DataFrame) -> DataFrame:
    """gram, piece and ``found``, the windows of the piece that occur elsewhere in contexts of the gram."""
    each = pieces.groupBy("gram", "piece").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    windows = each.select("gram", "piece", "n", F.posexplode("windows").alias("at", "window"))
    twice = windows.groupBy("gram", "window").agg(F.count("*").alias("m")).where("m > 1").select("gram", "window")
    # A piece that occurs twice is repeated whole; of the others single windows may be.
    partly = windows.where("n = 1").join(twice, ["gram", "window"]).groupBy("gram", "piece").agg(F.collect_list("at").alias("found"))
    whole = each.where("n > 1").select("gram", "piece", F.sequence(F.lit(0), F.size("windows") - 1).alias("found"))
    return whole.unionAll(partly)


def repeated_windows(contexts: list[bytes]) -> list[np.ndarray]:
    """For each context the windows whose ``LENGTH`` bytes occur elsewhere in the contexts."""
    sizes = np.array([len(c) + 1 for c in contexts])
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join([*contexts, b""]), np.uint8)
    line = np.append(text.astype(np.uint16) + 2, 0).astype(np.uint16)
    line[begin + sizes - 1] = 1
    order = suffix_array(line, 258)
    is_window = np.zeros(len(line), bool)
    for at, size in zip(begin.tolist(), sizes.tolist(), strict=True):
        is_window[at : at + size - LENGTH] = True
    # Only windows are compared; others that sort between two equal windows would equal both.
    order = order[is_window[order]]
    eight = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,))
    left = np.arange(len(order) - 1)
    for step in range(0, LENGTH, 8):
        left = left[eight[order[left] + step] == eight[order[left + 1] + step]]
    repeated = np.zeros(len(line), bool)
    repeated[order[left]] = repeated[order[left + 1]] = True
    return [np.flatnonzero(repeated[at : at + size]) for at, size in zip(begin.tolist(), sizes.tolist(), strict=True)]


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes contexts ordered by gram and context, and ends shards between grams."""
    keys: list[tuple[int, int]] = []
    shard: list[bytes] = []
    size = 0

    def found() -> pa.RecordBatch:
        hits = repeated_windows(shard)
        rows = [(*key, place) for key, places in zip(keys, hits, strict=True) for place in places.tolist()]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["gram", "context", "place"])

    for batch in batches:
        for key in zip(batch["gram"].to_pylist(), batch["context"].to_pylist(), batch["data"].to_pylist(), strict=True):
            if keys and key[:2] == keys[-1]:
                continue
            if size > SHARD and key[0] != keys[-1][0]:
                yield found()
                keys, shard, size = [], [], 0
            keys.append(key[:2])
            shard.append(key[2])
            size += len(key[2])
    if keys:
        yield found()


def _cut(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs and what is left."""
    left, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            left.append(text[at:start])
            runs += 1
        at = max(at, end)
    rest = b"".join([*left, text[at:]])
    return len(text) - len(rest), runs, rest


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and spans (start, end): the bytes of the UTF-8 text covered by
    repeated strings, as unordered and partly overlapping spans.

    Strings never cross documents, and are judged on the texts as they come: all copies are removed,
    the first one too.  Rows repeated as a whole are copies of each other.  Columns besides doc_id and
    text are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    runs = written(texts.select("text", "text_key").mapInArrow(_runs, "gram long, context long, text_key long, start long, windows long"), "passage-runs")
    grams = runs.groupBy("gram").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed")).where("n > 1")
    grams = written(grams, "passage-grams")
    runs = written(bitmaps.mark(runs, grams, "gram").where("listed").drop("listed"), "passage-candidates")
    whole = runs.groupBy("gram", "context").agg(F.count("*").alias("n")).where("n > 1").select("gram", "context")

    shared, wide = (bitmaps.to_array(bitmaps.bitmap(grams.where(x), "gram")) for x in ("mixed", f"mixed and n > {WIDE}"))
    contexts = written(texts.select("text").mapInArrow(_extract(shared, wide), EXTRACTED), "passage-contexts")
    keys = ["gram", "context"]
    sharded = contexts.where("data is not null").select(*keys, "data").repartition("gram").sortWithinPartitions(*keys)
    by_array = sharded.mapInArrow(_sort_shards, "gram long, context long, place long")
    partly = by_array.join(whole, keys, "anti").groupBy(*keys).agg(F.collect_set("place").alias("places"))
    pieces = contexts.where("data is null").drop("data").dropDuplicates([*keys, "place"])
    # Contexts that are repeated whole need no places, but their windows count.
    found = pieces.select(*keys, "place", "piece").join(whole, keys, "anti").join(_repeated_in_pieces(pieces), ["gram", "piece"])
    found = found.select(*keys, F.transform("found", lambda at: F.col("place") + at).alias("places"))
    partly = partly.unionAll(found.groupBy(*keys).agg(F.flatten(F.collect_list("places")).alias("places")))

    decided = whole.withColumn("places", F.lit(None).cast("array<long>")).unionAll(partly)
    spans = F.when(F.col("places").isNull(), F.array(F.struct(F.col("start"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))))
    spans = spans.otherwise(F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), (F.col("start") + p + LENGTH).alias("end"))))
    marked = runs.join(decided, keys).select("text_key", "start", spans.alias("spans")).dropDuplicates(["text_key", "start"])
    marked = marked.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return texts.join(marked, "text_key", "left").select("doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"))


def cut_repeated(docs: DataFrame) -> DataFrame:
    """Per document doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 of the
    bytes left, and ``kept``, those bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            cuts = [_cut(*x) for x in zip(texts, batch["spans"].to_pylist(), strict=True)]
            removed, spans, kept = zip(*cuts, strict=True) if cuts else ((), (), ())
            columns = [
                batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                pa.array((hashlib.sha256(x).hexdigest() for x in kept), pa.string()), pa.array(kept, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return repeated_spans(docs).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
