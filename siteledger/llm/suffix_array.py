"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _rises(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last, the end mark, counts as smaller."""
    step = np.sign(s[1:].astype(np.int32) - s[:-1])
    # Equal neighbours are decided by the next unequal pair.
    at = np.where(step != 0, np.arange(len(step)), len(step))
    after = np.minimum.accumulate(at[::-1])[::-1]
    return np.concatenate([np.append(step, 1)[after] > 0, [True]])


def _deal(rows: np.ndarray, keys: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Appends rows to the bucket of their key, in order."""
    if len(rows):
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for key, part in zip(keys[np.concatenate([[0], cuts])].tolist(), np.split(rows, cuts), strict=True):
            into[key].append(part)


def _bucket(first: list[np.ndarray], s: np.ndarray, wanted: np.ndarray, c: int) -> np.ndarray:
    """A bucket's suffixes of one type: those dealt to it and, after them, those that they induce
    within the bucket."""
    parts = [np.concatenate(first) if first else np.zeros(0, np.int64)]
    while len(parts[-1]):
        before = parts[-1][parts[-1] > 0] - 1
        parts.append(before[wanted[before] & (s[before] == c)])
    return np.concatenate(parts)


def _induce(s: np.ndarray, rises: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """Sorts all suffixes from the leftmost smaller ones, given in order within each bucket.  Ascending
    buckets induce the suffixes that fall, descending ones those that rise."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    _deal(leftmost, s[leftmost], seeds)
    dealt: list[list[np.ndarray]] = [[] for _ in range(size)]
    falling, falls = [], ~rises
    for c in range(size):
        own = _bucket(dealt[c], s, falls, c)
        falling.append(own)
        before = np.concatenate([own, *seeds[c]])
        before = before[before > 0] - 1
        before = before[falls[before] & (s[before] > c)]
        _deal(before, s[before], dealt)
    dealt, out = [[] for _ in range(size)], []
    dealt[int(s[-1])].append(np.array([len(s) - 1]))
    for c in range(size - 1, -1, -1):
        own = _bucket(dealt[c], s, rises, c)
        out += [own, falling[c][::-1]]
        before = np.concatenate([own, falling[c][::-1]])
        before = before[before > 0] - 1
        before = before[rises[before] & (s[before] < c)]
        _deal(before, s[before], dealt)
    return np.concatenate(out)[::-1]


def _sort_named(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a sequence of names: names of pairs are sorted recursively until
    all differ."""
    span = 1
    while len(names) and names.max() + 1 < len(names):
        after = np.concatenate([names[span:] + 1, np.zeros(min(span, len(names)), np.int64)])
        pairs = names * (len(names) + 1) + after
        order = np.argsort(pairs, kind="stable")
        names = np.empty_like(names)
        names[order] = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
        span *= 2
    return np.argsort(names)


def suffix_array(s: np.ndarray, size: int) -> np.ndarray:
    """Starts of the suffixes of ``s`` in order.  Values lie below ``size``, and the last one, 0,
    occurs nowhere else."""
    rises = _rises(s)
    leftmost = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if not len(leftmost):
        return _induce(s, rises, np.array([len(s) - 1]), size)
    # One induction sorts the substrings between leftmost smaller suffixes; equal ones share a name.
    order = _induce(s, rises, leftmost, size)
    is_leftmost = np.zeros(len(s), bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    length = np.zeros(len(s), np.int64)
    length[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    same = length[order[1:]] == length[order[:-1]]
    left = np.flatnonzero(same)
    step = 0
    while len(left):
        a, b = order[left], order[left + 1]
        equal = s[a + step] == s[b + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal & (length[a] > step)]
    names = np.zeros(len(s), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(s, rises, leftmost[_sort_named(names[leftmost])], size)
