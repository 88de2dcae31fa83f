"""Finds benchmark items that occur in documents, whole or with a few words changed.

The random walk of Chakraborty, Goldenberg and Koucky embeds a word sequence so that few edits turn
into few differing places.  Items are embedded from many of their words on, so that all of an item
takes part, and texts from every word on that could be part of an item.  Where both agree in a few
sampled places of one of several walks, they become candidates, and an exact edit distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.llm.words import NO_WORD, hash_words, in_chunks, mix

#: Words that may be changed, as a share of the item's.
EDITS = 0.2
#: Shorter items with a word changed can't be told from chance phrases, so only exact copies count.
LEAST_WORDS = 8
#: Characters of scripts without spaces between words, each of which counts as a word: Thai, Lao,
#: Myanmar, Khmer, kana and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Punctuation of these scripts, which separates words as ASCII's does.
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
#: Items from this length on are searched by parts of one size.
LONG_WORDS = 20
#: Candidates that begin within so many words of a text are verified at once.
PART = 16
#: Walks and sampled places: items with a tenth of their words changed are found in 99 of 100 cases,
#: with a fifth changed in 93 or more, wherever in the item the changes are.
WALKS, PLACES = 16, 3
#: Items held in memory at a time; more are searched in several passes.
BLOCK = 50_000
FOUND = "doc_id long, item_id long, item_words int, edits int, first_word int"


def spaced(text: str | None) -> str:
    """The text with spaces around each character that counts as a word."""
    if not text or text.isascii() or not UNSPACED.search(text):
        return text or ""
    return UNSPACED.sub(r" \1 ", WIDE_MARKS.sub(" ", text))


def edits_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least number of words to insert, delete or replace to turn the item into some part of the
    text, and where the first such part ends (Myers' bit-parallel recurrence over whole numbers as long
    as the item)."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best, end = now, 0
    for at, word in enumerate(text.tolist(), 1):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        now += bool(rise & last) - bool(fall & last)
        if now < best:
            best, end = now, at
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((same | down) | rise) & full, rise & (same | down)
    return best, end


class Items:
    """Embedded benchmark items, in groups of like length."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words, limits = hash_words([spaced(t).encode("utf-8", "replace") for t in texts], NO_WORD)
        self.ids = ids
        self.words = [words[a:b] for a, b in zip(limits[:-1], limits[1:], strict=True)]
        self.known = np.zeros(1 << 20, bool)
        self.groups = []
        sizes = np.array([len(w) for w in self.words])
        self.exact = []
        for size in range(1, LEAST_WORDS):
            members = np.flatnonzero(sizes == size)
            if len(members):
                keys = runs(np.concatenate([self.words[i] for i in members]), size)[::size]
                order = np.argsort(keys, kind="stable")
                self.exact.append((size, keys[order], members[order]))
        least = LEAST_WORDS
        while least <= sizes.max(initial=0):
            most = least * 1.25 if least < LONG_WORDS else np.inf
            members = np.flatnonzero((sizes >= least) & (sizes < most))
            if len(members):
                self.groups.append(self._group(members, sizes[members], least))
            least = int(np.ceil(most)) if most < np.inf else sizes.max() + 1

    def _group(self, members: np.ndarray, sizes: np.ndarray, least: int) -> tuple:
        limits = np.cumsum([0, *(sizes + 64)])
        line = np.zeros(limits[-1], np.uint64)  # zeros keep the walks of neighbours apart
        steps = int(1.4 * least)
        span = steps // 2 + 1  # words that a walk passes on average
        starts, owners, offsets = [], [], []
        for at, i in zip(limits, members, strict=False):
            size = len(self.words[i])
            line[at : at + size] = self.words[i]
            self.known[(self.words[i] & np.uint64(0xFFFFF)).astype(np.int64)] = True
            # Overlapping walks from the first word to the last: wherever the edits are, some walk meets few.
            own = sorted({*range(0, size - span, max(1, span // 3)), size - span})
            starts += [at + o for o in own]
            owners += [i] * len(own)
            offsets += own
        starts, owners, offsets = np.array(starts), np.array(owners), np.array(offsets)
        walks = []
        for seed in range(WALKS):
            places = np.random.default_rng((seed, steps)).choice(steps, PLACES, replace=False)
            met = {int(place): np.zeros(1 << 16, bool) for place in places}
            _, keys = embed(line, starts, seed, met, learn=True)
            order = np.argsort(keys, kind="stable")
            walks.append((seed, met, keys[order], owners[order], offsets[order]))
        return span, max(1, span - int(np.ceil(EDITS * span)) - 1), walks

    def search(self, words: np.ndarray, limits: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, item) to (edits, first word of the closest part) for every item found in the texts."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if not len(words):
            return found
        for size, keys, members in self.exact:
            mine = runs(words, size)
            low, high = np.searchsorted(keys, mine), np.searchsorted(keys, mine, "right")
            for at in np.flatnonzero(high > low).tolist():
                text = int(np.searchsorted(limits, at, "right")) - 1
                if at + size <= limits[text + 1]:
                    for i in members[low[at] : high[at]].tolist():
                        found.setdefault((text, i), (0, at - int(limits[text])))
        known = np.concatenate([[0], np.cumsum(self.known[(words & np.uint64(0xFFFFF)).astype(np.int64)])])
        padded = np.concatenate([words, np.zeros(64, np.uint64)])
        short = (words & np.uint64(0xFFFF)).astype(np.int64)
        parts = int(np.diff(limits).max()) // PART + 1
        for span, needed, walks in self.groups:
            # A window can't be part of an item when too few of its words occur in any item.
            end = np.minimum(np.arange(len(words)) + span, len(words))
            starts = np.flatnonzero(known[end] - known[:-1] >= needed)
            pairs = []
            for seed, met, keys, owners, offsets in walks:
                left, mine = embed(padded, starts, seed, met)
                low, high = np.searchsorted(keys, mine), np.searchsorted(keys, mine, "right")
                times = high - low
                same = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
                place = np.repeat(left, times)
                text = np.searchsorted(limits, place, "right") - 1
                part = np.maximum(place - offsets[same] - limits[text], 0) // PART
                pairs.append(np.unique((owners[same] * len(limits) + text) * parts + part))
            owner, rest = np.divmod(np.unique(np.concatenate(pairs)), len(limits) * parts)
            text, part = np.divmod(rest, parts)
            edge = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
            for a, b in zip(edge[:-1], edge[1:], strict=True):
                i = int(owner[a])
                for at in a + self._likely(short, limits, i, text[a:b], part[a:b] * PART):
                    self._verify(words, limits, i, int(text[at]), int(part[at]) * PART, found)
        return found

    def _window(self, limits: np.ndarray, i: int, text: np.ndarray | int, start: np.ndarray | int) -> tuple:
        """Where the item can lie in a text when it begins in the ``PART`` words from ``start`` on."""
        size, allowed = len(self.words[i]), int(EDITS * len(self.words[i]))
        first = limits[text]
        return np.maximum(first, first + start - allowed), np.minimum(limits[text + 1], first + start + PART + size + allowed)

    def _likely(self, short: np.ndarray, limits: np.ndarray, i: int, text: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The candidates with as many of the item's words as every match has."""
        item = self.words[i]
        held = np.zeros(1 << 16, bool)
        held[(item & np.uint64(0xFFFF)).astype(np.int64)] = True
        begin, end = self._window(limits, i, text, start)
        width = int((end - begin).max())
        if len(text) * width < len(short):
            at = begin[:, None] + np.arange(width)
            count = (held[short[np.minimum(at, len(short) - 1)]] & (at < end[:, None])).sum(axis=1)
        else:
            sums = np.concatenate([[0], np.cumsum(held[short])])
            count = sums[end] - sums[begin]
        return np.flatnonzero(count >= len(item) - int(EDITS * len(item)))

    def _verify(self, words: np.ndarray, limits: np.ndarray, i: int, text: int, start: int, found: dict) -> None:
        """Looks for the item where it begins in the ``PART`` words from ``start`` on."""
        if found.get((text, i), (1,))[0] == 0:
            return
        item, allowed = self.words[i], int(EDITS * len(self.words[i]))
        first = int(limits[text])
        begin, end = map(int, self._window(limits, i, text, start))
        window = words[begin:end]
        held = set(window.tolist())
        if sum(word in held for word in item.tolist()) < len(item) - allowed:
            return
        edits, end = edits_within(item, window)
        if edits <= allowed:
            # Read backwards from its end, the closest part ends where it begins.
            new = edits, begin - first + end - edits_within(item[::-1], window[:end][::-1])[1]
            found[text, i] = min(found.get((text, i), new), new)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A key for every run of so many words."""
    count = max(0, len(words) - size + 1)
    key = np.zeros(count, np.uint64)
    for i in range(size):
        key = mix(key + words[i : i + count])
    return key


def embed(words: np.ndarray, starts: np.ndarray, seed: int, met: dict[int, np.ndarray], learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts with their keys, made from the words that a walk meets at the sampled places.  At each
    step a random bit, drawn for the step and the word, tells whether the walk moves on.

    ``met`` holds the places with a map of the words that items have there, which ``learn`` fills;
    a start that meets another word can't agree with any item and is left out.
    """
    turn = np.uint64(pow(0x5851F42D4C957F2D, 2 * seed + 1, 1 << 64))  # odd, so a product's upper bits are as good as new
    at, key = starts, np.zeros(len(starts), np.uint64)
    for step in range(max(met) + 1):
        if step in met:
            word = words[at]
            short = (word & np.uint64(0xFFFF)).astype(np.int64)
            if learn:
                met[step][short] = True
            kept = np.flatnonzero(met[step][short])
            starts, at, key = starts[kept], at[kept], mix(key[kept] + word[kept])
        at = at + ((words[at] * turn >> np.uint64(63 - step)) & np.uint64(1)).astype(np.int64)
    return starts, key


def item_blocks(benchmark: DataFrame) -> list[tuple[list, list]]:
    """The items as (ids, texts), at most about ``BLOCK`` at a time."""
    benchmark = benchmark.select("item_id", "text")
    blocks = benchmark.count() // BLOCK + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [benchmark.where(number == i).collect() for i in range(blocks)]
    return [([r.item_id for r in rows], [r.text for r in rows]) for rows in parts if rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, item_words, edits and
    first_word, the number of the word where the closest part of the document begins.

    Words are runs of letters and digits, A-Z in lower case, and single characters in scripts without
    spaces; up to a fifth of an item's words may be changed.  Items of fewer than eight words match
    exact copies only, null and empty texts nothing.  Repeated rows each count; other columns are
    ignored.
    """

    def search(block: tuple[list, list]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*block)
            names = [c.split()[0] for c in FOUND.split(", ")]
            for batch in batches:
                ids, rows = batch["doc_id"].to_pylist(), []
                for first, words, limits in in_chunks(map(spaced, batch["text"].to_pylist()), NO_WORD):
                    for (text, i), (edits, at) in items.search(words, limits).items():
                        rows.append((ids[first + text], items.ids[i], len(items.words[i]), edits, at))
                columns = zip(*rows, strict=True) if rows else [()] * 5
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        return run

    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in item_blocks(benchmark):
        found = found.unionAll(docs.mapInArrow(search(block), FOUND))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""

    def keep(block: tuple[list, list]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*block)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, words, limits in in_chunks(map(spaced, batch["text"].to_pylist()), NO_WORD):
                    clean[[first + text for text, _ in items.search(words, limits)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for block in item_blocks(benchmark):
        docs = docs.mapInArrow(keep(block), StructType(docs.schema.fields))
    return docs
