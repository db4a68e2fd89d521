"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Both work on bytes from 1 up that end in a single 0. Whole buckets are induced at a
time, so the number of steps depends on the alphabet and on the longest run of one
byte, not on the length of the text.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of `text` (uint8) in sorted order."""
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:  # sort the substrings between them, then the suffixes they begin
        rank_of = np.zeros(len(text), bool)
        rank_of[leftmost] = True
        order = _induce(text, smaller, leftmost)
        order = order[rank_of[order]]
        names = np.empty(len(text), np.int64)
        names[order] = np.cumsum(np.r_[False, _differ(text, leftmost, order)])
        leftmost = leftmost[_sort_named(names[leftmost])]
    return _induce(text, smaller, leftmost)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; true for the last."""
    n = len(text)
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], True)
    return np.repeat(rises, np.diff(change, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the order of the leftmost smaller ones."""
    symbols = np.flatnonzero(np.bincount(text, minlength=256)).tolist()
    larger_in: list[list] = [[] for _ in range(256)]
    smaller_in: list[list] = [[] for _ in range(256)]
    seeds: list[list] = [[] for _ in range(256)]
    _deal(text, leftmost, seeds)

    def push(found: np.ndarray, kind: bool, into: list[list]) -> None:
        before = found[found > 0] - 1
        _deal(text, before[smaller[before] == kind], into)

    def push_all(c: int, kind: bool, into: list[list]) -> None:
        done = 0
        while done < len(into[c]):  # what this adds to the bucket itself comes next
            found, done = np.concatenate(into[c][done:]), len(into[c])
            push(found, kind, into)

    for c in symbols:
        push_all(c, False, larger_in)
        for found in seeds[c]:
            push(found, False, larger_in)
    smaller_in[0].append(np.array([len(text) - 1]))
    for c in reversed(symbols):
        push_all(c, True, smaller_in)
        if larger_in[c]:
            push(np.concatenate(larger_in[c])[::-1], True, smaller_in)
    return np.concatenate([part for c in symbols for part in (*larger_in[c], *(x[::-1] for x in reversed(smaller_in[c])))])


def _deal(text: np.ndarray, found: np.ndarray, into: list[list]) -> None:
    """Append positions to the bucket of their byte, in the order given."""
    if len(found) == 1:
        into[text[found[0]]].append(found)
    elif len(found):
        symbol = text[found]
        order = np.argsort(symbol, kind="stable")
        found, symbol = found[order], symbol[order]
        edges = [0, *(np.flatnonzero(symbol[1:] != symbol[:-1]) + 1).tolist(), len(found)]
        for a, b in zip(edges[:-1], edges[1:]):
            into[symbol[a]].append(found[a:b])


def _differ(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether neighbours in `order` begin different substrings (each ends where the next leftmost begins)."""
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(leftmost, append=len(text) - 1) + 1
    a, b = order[:-1], order[1:]
    differ = length[a] != length[b]
    open_ = np.flatnonzero(~differ)
    j = 0
    while len(open_):
        unequal = text[a[open_] + j] != text[b[open_] + j]
        differ[open_[unequal]] = True
        j += 1
        open_ = open_[~unequal & (length[a[open_]] > j)]
    return differ


def _sort_named(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by doubling: there are too many names for buckets."""
    order = np.argsort(names, kind="stable")
    ranked = names[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    rank = np.empty(len(names) + 1, np.int64)
    rank[order] = np.repeat(starts, np.diff(starts, append=len(names)))
    rank[-1] = -1
    tied = np.repeat(np.diff(starts, append=len(names)) > 1, np.diff(starts, append=len(names)))
    at, step = np.flatnonzero(tied), 1
    while len(at):
        suffix = order[at]
        first, then = rank[suffix], rank[np.minimum(suffix + step, len(names))]
        by = np.argsort(first * (len(names) + 1) + then, kind="stable")
        suffix, first, then = suffix[by], first[by], then[by]
        order[at] = suffix
        new = np.r_[True, (first[1:] != first[:-1]) | (then[1:] != then[:-1])]
        starts = np.flatnonzero(new)
        size = np.diff(starts, append=len(at))
        rank[suffix] = np.repeat(at[starts], size)
        at = at[np.repeat(size > 1, size)]
        step *= 2
    return order


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, the length that its suffix has in common with the one sorted before it.

    A suffix preceded by the same byte as its neighbour shares one byte less than the
    suffix before it in the text; only the others are compared.
    """
    n = len(text)
    neighbour = np.full(n, n - 1)
    neighbour[suffixes[1:]] = suffixes[:-1]
    compared = np.r_[True, text[:-1] != text[neighbour[1:] - 1]] | (neighbour == 0)
    at = np.flatnonzero(compared)
    padded = np.r_[text, np.zeros(8, np.uint8)]
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n + 1].copy().view(np.uint64).ravel()
    length = np.zeros(n, np.int64)
    open_, j = at[at != suffixes[0]], 0
    while len(open_):
        a, b = np.minimum(open_ + j, n), np.minimum(neighbour[open_] + j, n)
        unequal = eight[a] ^ eight[b]
        same = unequal == 0
        lowest = unequal[~same] & (~unequal[~same] + np.uint64(1))
        length[open_[~same]] = j + (np.log2(lowest.astype(np.float64)).astype(np.int64) >> 3)
        open_, j = open_[same], j + 8
    return np.maximum.accumulate(np.where(compared, length + np.arange(n), 0)) - np.arange(n)
