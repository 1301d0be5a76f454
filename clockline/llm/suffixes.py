"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes, with array operations."""

from __future__ import annotations

import numpy as np

from clockline.llm.arrays import ranges


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order; a suffix comes before every longer one that it begins.

    Suffixes are classed as smaller or larger than their right neighbour. The
    leftmost-smaller ones are put in order first, by sorting the substrings
    between them and solving the same problem for their names; all others
    follow from them in two linear passes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = text.astype(np.int64)
    smaller = _smaller(text)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1  # leftmost-smaller positions
    sizes = np.bincount(text)
    if len(left) > 1:
        order = _induce(text, smaller, sizes, left)
        order = order[np.isin(order, left, assume_unique=True)]
        names = _names(text, left, order)
        if names.max() + 1 < len(left):
            order = left[suffix_array(names)]
        left = order
    return _induce(text, smaller, sizes, left)


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts after it (the last one is not)."""
    step = np.r_[np.sign(text[1:] - text[:-1]), -1]
    # Within a run of equal values the first different value decides.
    decides = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


def _names(text: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each leftmost-smaller substring in text order: equal substrings share it, larger ones have a larger one."""
    ends = np.r_[left[1:], len(text) - 1]
    length = np.zeros(len(text), np.int64)
    length[left] = ends - left + 1
    a, b = order[:-1], order[1:]
    # The last substring runs into the end of the text and equals no other.
    same = (length[a] == length[b]) & (a != left[-1]) & (b != left[-1])
    rows, at = np.flatnonzero(same), 0
    while len(rows):
        equal = text[a[rows] + at] == text[b[rows] + at]
        same[rows[~equal]] = False
        at += 1
        rows = rows[equal]
        rows = rows[length[a[rows]] > at]
    name = np.zeros(len(text), np.int64)
    name[order] = np.r_[0, np.cumsum(~same)]
    return name[left]


def _induce(text: np.ndarray, smaller: np.ndarray, sizes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order all suffixes from leftmost-smaller ones given in order."""
    n, tails = len(text), np.cumsum(sizes)
    heads = tails - sizes
    found = np.full(n, -1)
    ends = text[left]
    # Leftmost-smaller suffixes fill the ends of their first value's bucket.
    by_value = np.argsort(ends, kind="stable")
    counts = np.bincount(ends, minlength=len(sizes))
    found[ranges(tails - counts, counts)] = left[by_value]
    _pass(text, ~smaller, found, heads.copy(), np.array([n]))
    # Smaller suffixes are placed anew, from the largest down.
    turned = found[::-1].copy()
    turned[(turned >= 0) & smaller[turned]] = -1
    _pass(text, smaller, turned, n - tails, np.zeros(0, np.int64))
    return turned[::-1]


def _pass(text: np.ndarray, wanted: np.ndarray, found: np.ndarray, heads: np.ndarray, first: np.ndarray) -> None:
    """Scan `found` once; each suffix puts the one before it, if wanted, at the head of its bucket.

    Entries are handled in runs as long as no entry of a run is placed by the
    run itself, which gives the same result as one at a time.
    """
    at, run, n = 0, 64, len(found)

    def place(entries: np.ndarray, limit: int) -> int:
        """Place what `entries` induce, but stop before the first entry that has to wait; returns how many were used."""
        at_entry = (entries > 0).nonzero()[0]
        before = entries[at_entry] - 1
        keep = wanted[before]
        before, at_entry = before[keep], at_entry[keep]
        value = text[before]
        order = np.argsort(value, kind="stable")
        ranked = value[order]
        rank = np.arange(len(ranked))
        repeat = np.zeros(len(ranked), bool)
        np.equal(ranked[1:], ranked[:-1], out=repeat[1:])
        slots = np.empty(len(value), np.int64)
        slots[order] = heads[ranked] + rank - np.maximum.accumulate(np.where(repeat, 0, rank))
        used = len(entries)
        if len(slots) and (soonest := int(slots.min())) < limit:
            used = soonest - (limit - len(entries))
            some = at_entry < used
            before, value, slots = before[some], value[some], slots[some]
        found[slots] = before
        np.add.at(heads, value, 1)
        return used

    if len(first):
        place(first, 0)
    while at < n:
        end = min(at + run, n)
        used = place(found[at:end], end)
        run = min(run * 2, 1 << 20) if used == end - at else max(16, used)
        at += used


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in `order` (0 for the first).

    Computed in text order, where the length drops by at most one from one
    start to the next; only starts whose preceding values differ are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    start = np.arange(n)
    fresh = (before <= 0) | (start == 0) | (text[start - 1] != text[np.maximum(before - 1, 0)])
    rows = np.flatnonzero(fresh & (before >= 0))
    length, at = np.zeros(n, np.int64), 0
    while len(rows):
        rows = rows[np.maximum(rows, before[rows]) + at < n]
        rows = rows[text[rows + at] == text[before[rows] + at]]
        at += 1
        length[rows] = at
    source = np.maximum.accumulate(np.where(fresh, start, 0))
    return np.maximum(length[source] - (start - source), 0)[order]
