"""64-bit hashes of all words of many texts at once.

A word's hash is a polynomial over its bytes, read off running sums over the whole buffer, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes between words: white space alone, or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NO_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < size:
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


def find_words(texts: list[bytes], between: np.ndarray = SPACES) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts joined by spaces, A-Z in lower case; where each word starts and ends there; the words'
    hashes; and the limits of the texts in those arrays."""
    joined = b" ".join([*texts, b""]).lower()
    buffer = np.frombuffer(joined, np.uint8)
    if not len(buffer):
        none = np.zeros(0, np.int64)
        return joined, none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64)
    gap = between[buffer]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    power, inverse = _tables(len(buffer))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((buffer + np.uint64(1)) * power[: len(buffer)])])
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return joined, start, end, hashes, np.searchsorted(start, limits)


def hash_words(texts: list[bytes], between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, A-Z in lower case, and the text limits in that array."""
    return find_words(texts, between)[3:]


def text_chunks(texts: Iterable[str | None], chunk: int = CHUNK) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in UTF-8, about ``chunk`` bytes at a time, each time with the number of the first one; a
    longer text makes a chunk of its own.  Null counts as empty."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > chunk:
            yield first, group
            group, size, first = [], 0, i
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def in_chunks(texts: Iterable[str | None], between: np.ndarray = SPACES, chunk: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes the texts chunk by chunk: the number of the first text, the hashes and the limits."""
    for first, group in text_chunks(texts, chunk):
        yield first, *hash_words(group, between)
