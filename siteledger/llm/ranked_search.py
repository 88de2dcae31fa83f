"""The best documents for each of many queries, by a term-weighted score.

Documents are indexed in shards.  A shard knows the greatest score that each term gives there, and for
pairs of terms the greatest that both give to one document, from the intersection of their lists.  A query
adds up its terms' lists from the greatest bound to the least.  As soon as the terms left can't
lift a new document into the best, only documents met so far are looked up in the lists that follow, and
those out of reach are let go.  Bounds of pairs are closer than sums of single bounds, because few documents hold two
terms at their best, so this happens earlier.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from siteledger.llm.bitmaps import bitmap, listed, to_array
from siteledger.llm.tables import written
from siteledger.llm.words import NO_WORD, in_chunks

#: Documents of a shard, and entries at which a shard of long documents ends earlier.
SHARD_DOCS, SHARD_ENTRIES = 32_768, 8_000_000
#: Queries that a scan of the index answers.
BLOCK = 5_000
#: Stands for a missing doc_id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def query_terms(text: str | None) -> dict[int, int]:
    """The hashes of a query's terms with the number of times it has them."""
    return Counter(h for _, words, _ in in_chunks([text], NO_WORD) for h in words.view(np.int64).tolist())


def _terms(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in in_chunks(batch["text"].to_pylist(), NO_WORD):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(words).view(np.int64))], ["term"])

    return items.select("text").mapInArrow(run, "term long")


def index_documents(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per document with terms: doc_id, n, its number of terms, and its different terms in the bitmap
    ``wanted`` with the times that they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, limits in in_chunks(batch["text"].to_pylist(), NO_WORD):
                words, n = words.view(np.int64), np.diff(limits)
                text = np.repeat(np.arange(len(n)), n)
                kept = listed(words, wanted)
                words, text = words[kept], text[kept]
                order = np.lexsort((words, text))
                words, text = words[order], text[order]
                new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))) if len(words) else np.zeros(0, np.int64)
                times = np.diff(np.append(new, len(words)))
                ends = pa.array(np.searchsorted(text[new], np.arange(len(n) + 1)), pa.int32())
                terms = pa.ListArray.from_arrays(ends, pa.array(words[new]))
                times = pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))
                out = pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(n)), pa.array(n, pa.int64()), terms, times], ["doc_id", "n", "terms", "times"])
                yield out.filter(pa.array(n > 0))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<long>, times array<int>")


class Shard:
    """Some documents' lists by term, with the score that each entry gives."""

    def __init__(self, batches: list[pa.RecordBatch], weights: dict[int, int], documents: int, all_terms: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        n = table["n"].to_numpy()
        m = 100 - 25 + 25 * n * documents // all_terms
        place = np.repeat(np.arange(len(n)), table["terms"].combine_chunks().value_lengths().to_numpy())
        term, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        order = np.argsort(term, kind="stable")
        term, times, place = term[order], times[order], place[order]
        names, first = np.unique(term, return_index=True)
        share = 1_000_000_000 * times // (1000 * times + 12 * m[place])
        self.lists = {
            name: (place[a:b], weights[name] * share[a:b])
            for name, a, b in zip(names.tolist(), first.tolist(), np.append(first, len(term))[1:].tolist(), strict=True)
            if weights.get(name)
        }
        self.most = {name: int(score.max()) for name, (_, score) in self.lists.items()}
        self.pairs: dict[tuple[int, int], int] = {}

    def pair_bound(self, a: int, b: int) -> int:
        """The greatest score that the two terms give to one document."""
        if (a, b) not in self.pairs:
            (left, left_score), (right, right_score) = sorted((self.lists[a], self.lists[b]), key=lambda x: len(x[0]))
            at = np.minimum(np.searchsorted(right, left), len(right) - 1)
            both = np.where(right[at] == left, left_score + right_score[at], 0)
            self.pairs[a, b] = max(int(both.max()), self.most[a], self.most[b])
        return self.pairs[a, b]

    def bounds(self, terms: list[tuple[int, int]]) -> list[int]:
        """For each place in a list of terms and their numbers, what the terms from there on can give a
        document at most."""
        out = [0] * (len(terms) + 1)
        for i in range(len(terms) - 1, -1, -1):
            term, n = terms[i]
            out[i] = out[i + 1] + n * self.most[term]
            if i + 1 < len(terms):
                other, k = terms[i + 1]
                both = min(n, k)
                pair = both * self.pair_bound(*sorted((term, other))) + (n - both) * self.most[term] + (k - both) * self.most[other]
                out[i] = min(out[i], out[i + 2] + pair)
        return out

    def best(self, query: dict[int, int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of the ``top`` documents with a score above 0, and the scores; ties go to smaller ids."""
        terms = sorted(((t, n) for t, n in query.items() if t in self.lists), key=lambda x: -x[1] * self.most[x[0]])
        left, score, found, least = self.bounds(terms), np.zeros(len(self.ids), np.int64), None, 1
        for i, (term, n) in enumerate(terms):
            places, given = self.lists[term]
            if found is None and left[i] < least:
                found = np.flatnonzero(score)
            if found is None:
                score[places] += n * given
                if len(score) > top and (i % 4 == 3 or left[i + 1] < 4 * least):
                    least = max(least, int(np.partition(score, -top)[-top]))
            else:
                found = found[score[found] + left[i] >= least]
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                score[found] += np.where(places[at] == found, n * given[at], 0)
                if len(found) > top:
                    least = max(least, int(np.partition(score[found], -top)[-top]))
        found = np.flatnonzero(score) if found is None else found
        found = found[score[found] >= least]
        found = found[np.lexsort((self.ids[found], -score[found]))][:top]
        return found, score[found]


def _search(items: list[Row], weights: dict[int, int], documents: int, all_terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(i, query_terms(item.text)) for i, item in enumerate(items)]
        held, docs, entries = [], 0, 0

        def answers() -> Iterator[pa.RecordBatch]:
            shard = Shard(held, weights, documents, all_terms)
            for i, query in queries:
                found, score = shard.best(query, top)
                ids = shard.ids[found]
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(i, pa.int32()), len(found)), pa.array(ids, mask=ids == NO_ID), pa.array(score)], ["item", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            docs, entries = docs + batch.num_rows, entries + len(batch["terms"].flatten())
            if docs >= SHARD_DOCS or entries >= SHARD_ENTRIES:
                yield from answers()
                held, docs, entries = [], 0, 0
        if docs:
            yield from answers()

    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """For each of ``items`` (item_id, text) the ``top`` documents of ``docs`` (doc_id, text) with a score
    above 0: item_id, rank from 1, doc_id and score.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII, A-Z in lower case.  A term weighs
    w = floor(1000 * ln((2N + 2) / (2df + 1))), where N documents have terms and df have this one.
    A document gets w * (10^9 * tf div (1000 * tf + 12 * m)) for each term of the item, repeats included, where
    tf counts the term in the document and m = 75 + 25 * n div the mean length, n being its terms.
    Equal scores are ordered by doc_id, missing ones last.  Items that are equal in both columns count
    once, as one query; repeated documents each count.  Null and empty texts have no terms and
    find nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    terms = _terms(items).distinct()
    index = written(index_documents(docs, to_array(bitmap(terms, "term"))), "term-index")
    size = index.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    found = spark.createDataFrame([], f"{items.schema['item_id'].simpleString().replace(':', ' ')}, rank int, doc_id long, score long")
    if not size.docs:
        return found
    held = written(index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")), "term-documents")
    shards = index.coalesce(size.docs // SHARD_DOCS + 1)
    blocks = items.count() // BLOCK + 1
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        counts = _terms(some).distinct().join(held, "term").collect()
        weights = {r.term: math.floor(1000 * math.log((2 * size.docs + 2) / (2 * r.df + 1))) for r in counts}
        some = some.collect()
        scored = shards.mapInArrow(_search(some, weights, size.docs, size.terms, top), "item int, doc_id long, score long")
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(some)], f"item int, {found.schema['item_id'].simpleString().replace(':', ' ')}")
        found = found.unionAll(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found
