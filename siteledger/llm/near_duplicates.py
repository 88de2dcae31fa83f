"""Exact Jaccard join of documents on word shingles, and the groups that its links form.

Sets that are equal become one class, whose representative stands for all copies.  Relations between
sets spare most comparisons of the others:

1. An inverted index lists the sets under pairs of shingles: each pair of neighbours among the rarest
   shingles of a set.  Similar sets differ in so few shingles that they must meet in one of these lists,
   while sets that share single shingles by chance do not.  Sets of one size that hold the pair at one
   position form a block, and blocks that can't reach the needed overlap with any other are skipped
   whole.  The sets left in a list share a family, and no pairs are formed.  Small indexes of a few
   pairs of each set come first and gather nearly all near copies in crowds.  In the index of all pairs that
   are needed, a list then only tells which crowds meet, and nothing if its sets are all of one crowd.
2. A family's sets meet in one task.  The overlaps of a leader with all others are counted once; those
   of each set similar to the leader follow from them by the few shingles in which the two differ.
   Only links that join two groups leave the task, and a family that is one group is done.
3. A family too large for a task is cut into blocks, which are joined as above.  What then still lies
   outside the family's largest group is compared with all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.bitmaps import mark
from siteledger.llm.components import components
from siteledger.llm.tables import by_key, written
from siteledger.llm.words import in_chunks, mix

SHINGLE = 5
#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles of all sets that meet in one block, about.
BLOCK = 1 << 17
#: Bytes of each hash that travel with a set: two sets of 10,000 shingles agree by chance once in 10,000 pairs.
KEPT = 5
#: Counters for the order of shingles by frequency: 4 MB, and as many parts to sum them in.
COUNTERS, PARTS = 1 << 20, 64
#: Pairs of each set in the small indexes.
FIRST = (4, 16)
#: Bytes of text hashed at once, and postings that a task gathers before it hands them on: arrays of a few
#: megabytes, so that a worker process that serves many tasks stays small.
TEXT, POSTINGS = 1 << 17, 1 << 18
#: Half a hash tells pairs of a bucket apart; the few that it doesn't only add comparisons.
POSTING = np.dtype([("crowd", "<i8"), ("size", "<u4"), ("place", "<u4"), ("pair", "<u4")])


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.  Fewer words than a shingle has make one of
    them all; no words make none."""
    for _, words, limits in in_chunks(texts, chunk=TEXT):
        if len(words) >= SHINGLE:
            runs = np.zeros(len(words) - SHINGLE + 1, np.uint64)
            for i in range(SHINGLE):
                runs = mix(runs + words[i : i + len(runs)])
        for start, end in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
            if end - start >= SHINGLE:
                yield np.unique(runs[start : end - SHINGLE + 1])
            else:
                whole = np.full(min(1, end - start), end - start, np.uint64)
                for word in words[start:end]:
                    whole = mix(whole * np.uint64(3) + word)
                yield whole


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def describe(docs: DataFrame) -> DataFrame:
    """Per document doc_id, size and id of its set (equal sets have equal ids) and text; and rows with
    ``part`` that hold a task's counts of shingles."""
    schema = "doc_id long, size long, id long, text string, part int, counts binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part["text"].to_pylist()))
                counts += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
                ids = _signed(np.array([mix(s).sum(dtype=np.uint64) for s in sets]))
                columns = [part["doc_id"], [len(s) for s in sets], ids, part["text"], None, None]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.nulls(len(sets), t) if c is None else pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        slices = [x.tobytes() for x in np.split(counts, PARTS)]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(PARTS, t) for t in types[:4]), pa.array(range(PARTS), types[4]), pa.array(slices, types[5])], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_ranks(described: DataFrame) -> np.ndarray:
    """For each counter the logarithm of its count over all documents: rare shingles rank low."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        ranks = [np.log2(1 + x).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(ranks, pa.binary())], ["part", "ranks"])

    parts = described.where("part is not null").select("part", "counts").repartition("part").mapInArrow(add, "part int, ranks binary")
    return np.frombuffer(b"".join(r.ranks for r in sorted(parts.collect())) or bytes(COUNTERS), np.uint8)


def listed_pairs(ordered: np.ndarray) -> np.ndarray:
    """Hashes of the neighbouring shingles under which a set is listed, given its shingles, rarest first.

    Take both sets of a similar pair in one order.  Until two shared shingles follow each other, every
    shared one is followed by one that a set lacks.  The smaller the partner, the later that can be: with
    PERCENT of this set's size, after twice the shingles that the partner lacks.
    """
    first = ordered[: 2 * (100 - PERCENT) * len(ordered) // 100 + 2]
    return mix(mix(first[:-1]) + first[1:])


def families(texts: DataFrame, ranks: np.ndarray, buckets: int) -> DataFrame:
    """family and id of the sets that may have a similar one; each similar pair shares a family."""
    placed, links = texts.select("*", F.col("id").alias("crowd")), None
    for most in FIRST:
        met = written(meetings(placed, ranks, buckets, most).toDF("a", "b"), "set-meetings")
        links = links.unionAll(met) if links else met
        crowds = written(components(links).withColumnRenamed("component", "crowd"), "set-crowds")
        marked = mark(texts, crowds, "id")
        placed = marked.where("listed").join(by_key(crowds), "id", "left").select("id", "text", F.coalesce("crowd", "id").alias("crowd"))
        placed = placed.unionAll(marked.where("not listed").select("id", "text", F.col("id").alias("crowd")))
    met = meetings(placed, ranks, buckets).distinct().join(by_key(crowds), "crowd", "left").select("family", F.coalesce("id", "crowd").alias("id"))
    return written(crowds.select(F.col("crowd").alias("family"), "id").unionAll(met).distinct(), "set-families")


def meetings(texts: DataFrame, ranks: np.ndarray, buckets: int, most: int | None = None) -> DataFrame:
    """family and crowd, for the crowds whose sets meet under one of their pairs, or only of ``most`` pairs,
    which similar sets mostly choose alike.  A family has the name of its smallest crowd."""

    def dealt(rows: list[np.ndarray], to: list[np.ndarray]) -> pa.RecordBatch:
        rows, to = np.concatenate(rows), np.concatenate(to)
        rows = rows[np.argsort(to, kind="stable")]
        ends = np.cumsum(np.bincount(to, minlength=buckets))
        data = [x.tobytes() for x in np.split(rows, ends[:-1])]
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(data, pa.binary())], ["bucket", "postings"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, to, held = [], [], 0
            for crowd, s in zip(batch["crowd"].to_pylist(), shingle_sets(x.as_py() for x in batch["text"]), strict=True):
                order = np.argsort(ranks[(s & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | s >> np.uint64(8))
                pairs = listed_pairs(s[order])
                places = np.argsort(mix(pairs))[:most]
                pairs = pairs[places]
                row = np.zeros(len(pairs), POSTING)
                row["crowd"], row["size"], row["place"], row["pair"] = crowd, len(s), places, pairs >> np.uint64(32)
                rows.append(row)
                to.append((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets)
                held += len(pairs)
                if held >= POSTINGS:
                    yield dealt(rows, to)
                    rows, to, held = [], [], 0
            if held:
                yield dealt(rows, to)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _by_key(batches, ["bucket"]):
            found = bucket_crowds([np.frombuffer(x, POSTING) for x in postings["postings"].to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["family", "crowd"])

    postings = texts.select("crowd", "text").mapInArrow(post, "bucket int, postings binary").where("length(postings) > 0")
    return postings.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(meet, "family long, crowd long")


def _by_key(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches, one table for each value of ``key``."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch[k].to_numpy() for k in key])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start < end:
                now = keys[:, start].tolist()
                if held and now != last:
                    yield pa.Table.from_batches(held)
                    held = []
                last = now
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def bucket_crowds(postings: list[np.ndarray]) -> np.ndarray:
    """``meeting_crowds`` of all postings of a bucket, whose lists are read a part at a time."""
    parts = sum(map(len, postings)) // POSTINGS + 1
    found = [meeting_crowds(np.concatenate([x[x["pair"] % parts == i] for x in postings])) for i in range(parts)]
    return np.unique(np.concatenate(found, axis=1), axis=1)


def meeting_crowds(x: np.ndarray) -> np.ndarray:
    """Families (rows family and crowd) of the crowds that meet in some index lists."""
    x = x[np.lexsort((x["place"], x["size"], x["pair"]))]
    pair, size, place = (x[c].astype(np.int64) for c in ("pair", "size", "place"))
    # A block holds the sets of one size with the pair at one position.
    start = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(size, prepend=-1) | np.diff(place, prepend=-1))
    many = np.diff(start, append=len(x)) > 1
    of_list, size, place = np.cumsum(np.diff(pair[start], prepend=-1) != 0) << 33, size[start], place[start]
    # The largest partner that may share no pair before this position.
    most = np.minimum(((200 - PERCENT) * size - (100 + PERCENT) * place) // (2 * PERCENT - 100), 100 * size // PERCENT)
    last = np.searchsorted(of_list + size, of_list + most, "right") - 1
    at = np.arange(len(start))
    before = np.minimum(last, at - 1)
    best = np.maximum.accumulate(of_list + np.maximum(most, 0))
    smaller = (before >= 0) & (best[before] >= of_list + size)
    useful = (last > at) | smaller | (many & (most >= size))
    x = x[np.repeat(useful, np.diff(start, append=len(x)))]
    if not len(x):
        return np.zeros((2, 0), np.int64)
    size = x["size"].astype(np.int64)
    cut = (x["pair"][1:] != x["pair"][:-1]) | (100 * size[:-1] < PERCENT * size[1:])
    start = np.concatenate([[0], np.flatnonzero(cut) + 1])
    least, greatest = np.minimum.reduceat(x["crowd"], start), np.maximum.reduceat(x["crowd"], start)
    n = np.diff(start, append=len(x))
    return np.unique(np.stack([np.repeat(least, n), x["crowd"]])[:, np.repeat(least < greatest, n)], axis=1)


def joining_links(sets: list[np.ndarray], group: np.ndarray, asks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between sets of different groups, each of which joins two groups, until no set that asks
    has a similar one in another group."""
    size = np.array([len(s) for s in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), size)[np.argsort(codes, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(names)))])
    codes = np.split(codes, np.cumsum(size)[:-1])
    group, waits = group.copy(), asks.copy()

    def count(shingles: np.ndarray) -> np.ndarray:
        """How many of the shingles each set holds."""
        n = lists[shingles + 1] - lists[shingles]
        ends = np.cumsum(n)
        places = np.repeat(lists[shingles] - ends + n, n) + np.arange(n.sum())
        return np.bincount(holders[places], minlength=len(sets))

    while waits.any() and (group != group[0]).any():
        leader = int(np.argmax(waits))
        held = np.zeros(len(names), bool)
        held[codes[leader]] = True
        answers = count(codes[leader])
        alike = waits & (100 * answers >= PERCENT * (size + size[leader] - answers))
        alike[leader] = False
        for own in [leader, *np.flatnonzero(alike).tolist()]:
            waits[own] = False
            common = answers
            if own != leader:
                mine = codes[own]
                more = mine[~held[mine]]
                held[mine] ^= True
                # Now the leader's shingles that this set lacks are marked, besides its own extra ones.
                less = codes[leader][held[codes[leader]]]
                held[mine] ^= True
                common = answers + count(more) - count(less)
            linked = (100 * common >= PERCENT * (size + size[own] - common)) & (group != group[own])
            for other in np.flatnonzero(linked).tolist():
                if group[other] != group[own]:
                    yield own, other
                    group[group == group[other]] = group[own]
            if (group == group[0]).all():
                return


def join_families(texts: DataFrame, members: DataFrame, key: list[str]) -> DataFrame:
    """Links (a, b) between the sets that meet under ``key``.  Columns of ``members``: the key, id, the
    group that is known so far, and asks, whether links of this set are wanted."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [s.view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes() for s in shingle_sets(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["id"], part["places"], pa.array(sets, pa.binary())], ["id", "places", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in _by_key(batches, key):
            ids, group, asks = (family[c].to_numpy() for c in ("id", "group", "asks"))
            if (ids != ids[0]).any():
                sets = [_unpacked(x) for x in family["shingles"].to_pylist()]
                links = np.array(list(joining_links(sets, group, asks.astype(bool))), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])

    place = F.struct(*key, "group", "asks")
    places = members.groupBy("id").agg(F.collect_list(place).alias("places"))
    wanted = mark(texts, members, "id").where("listed").select("id", "text").join(by_key(places), "id").select("id", "places", "text")
    sets = wanted.mapInArrow(hashed, f"id long, places {places.schema['places'].dataType.simpleString()}, shingles binary")
    rows = sets.select("id", "shingles", F.inline("places"))
    return written(rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long"), "set-links")


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // KEPT, 8), np.uint8)
    out[:, :KEPT] = np.frombuffer(data, np.uint8).reshape(-1, KEPT)
    return out.view(np.uint64).ravel()


def _blocks(volume: Column) -> Column:
    return F.ceil(volume / BLOCK).cast("int")


def _block_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")


def links_across(texts: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """The links that blocks of one family still lack: sets outside its largest group are compared
    with all of its sets."""
    groups = components(links).withColumnRenamed("component", "group")
    members = members.join(by_key(groups), "id", "left").withColumn("group", F.coalesce("group", "id"))
    volumes = members.groupBy("family", "group").agg(F.sum("size").alias("volume"))
    volumes = volumes.groupBy("family").agg(F.max_by("group", "volume").alias("largest"), _blocks(F.sum("volume") - F.max("volume")).alias("outer"))
    members = written(members.join(by_key(volumes.where("outer > 0")), "family"), "set-families")
    every = members.select("*", _block_of("blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("outer") - 1)).alias("other"), F.lit(False).alias("asks"))
    outside = members.where("group != largest")
    outside = outside.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), _block_of("outer").alias("other"), F.lit(True).alias("asks"))
    return join_families(texts, every.unionAll(outside), ["family", "block", "other"])


def grouped(docs: DataFrame) -> DataFrame:
    """Every document with text_key (a hash of its text), n_shingles, component_id, the smallest
    doc_id that links lead to, and group, which also tells groups apart that repeat a doc_id.

    Words are runs without ASCII white space, A-Z in lower case.  Null, empty and blank texts have no
    shingles and link with nothing.  Copies share a component.  Rows without doc_id get the component
    of their copies, or null, and don't link further.  Columns besides doc_id and text are ignored.
    """
    described = written(describe(docs), "shingle-sets")
    rows = described.where("part is null")
    sets, texts = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "size", "id"), rows.where("size > 0 and doc_id is not null").select("id", "doc_id", "text")
    classes = written(sets.where("size > 0").groupBy("id").agg(F.min("doc_id").alias("root"), F.count("*").alias("copies"), F.max("size").alias("size")), "set-classes")

    # One document stands for all copies.
    copied = classes.where("copies > 1").select("id", F.col("root").alias("doc_id"))
    marked = mark(texts, copied, "id")
    repeated = marked.where("listed").join(by_key(classes.select("id", F.col("root").alias("doc_id"))), ["id", "doc_id"], "semi")
    texts = marked.where("not listed").unionAll(repeated).select("id", "text")

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = families(texts, shingle_ranks(described), buckets).join(by_key(classes.select("id", "size")), "id")
    blocks = members.groupBy("family").agg(_blocks(F.sum("size")).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(members.join(by_key(blocks), "family"), "set-families")
    placed = members.select("family", _block_of("blocks").alias("block"), "id", F.col("id").alias("group"), F.lit(True).alias("asks"))
    links = join_families(texts, placed, ["family", "block"])
    links = links.unionAll(links_across(texts, members.where("blocks > 1"), links))

    final = components(links)
    least = classes.join(final, "id").groupBy("component").agg(F.min("root").alias("first"))
    roots = classes.join(final.join(least, "component"), "id", "left").select("id", F.coalesce("first", "root").alias("component_id"), F.coalesce("component", "id").alias("group"))
    out = sets.join(by_key(roots), "id", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "text_key", F.col("size").alias("n_shingles"), component.alias("component_id"), "group")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, as ``grouped`` defines them."""
    return grouped(docs).drop("text_key", "group")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without near duplicates: of each group the one with the
    smallest doc_id stays.  Texts without words are no duplicates, but of rows that repeat doc_id and
    text only one stays."""
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key"))
    kept = grouped(docs).groupBy("group", wordless.alias("wordless")).agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_key") == F.col("kept_key"))
    return keyed.join(by_key(kept), same, "semi").dropDuplicates(["own_id", "own_key"]).select("document.*")
