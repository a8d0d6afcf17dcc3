"""Maximal repeats in a buffer of text pieces, by the interval tree of its suffix array.

An enhanced suffix array lists suffixes so that those with a common prefix lie together, each
with the length of the prefix it shares with the one before. Suffixes that share a prefix of
some length form an interval, and the intervals nest as a tree. One scan with a stack visits
them all. An interval whose suffixes follow different bytes can't be extended to the left: its
prefix is a maximal repeat, and the interval holds all places where it occurs.

Only long repeats are asked for, so a suffix is listed only if one can begin there: its first
bytes occur elsewhere, and not always after the same byte. That leaves few of them to sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Bytes compared at a time when sorting. One number holds as many, each with one of 257
#: values, zero for the end of a piece.
WORD = 7
#: Pairs of prefixes compared at a time.
PAIRS = 10_000


class Hashes:
    """Hashes of all ``gram``-byte parts of a buffer."""

    def __init__(self, gram: int):
        self.gram = gram
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: np.ndarray) -> np.ndarray:
        if self.up.size < text.size:
            self.up, self.down = (_powers(b, text.size) for b in (BASE, pow(BASE, -1, 1 << 64)))
        sums = np.zeros(text.size + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * self.up[: text.size], out=sums[1:])
        n = max(0, text.size - self.gram + 1)
        value = (sums[self.gram : self.gram + n] - sums[:n]) * self.down[:n]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SuffixArray:
    """The suffixes of a buffer of pieces at which repeats of the hashes' size can begin.

    ``end`` has, for every byte, the index at which its piece ends, and with it the suffix.
    ``order`` lists the suffixes, and ``shared`` the bytes each has in common with the one before.
    """

    def __init__(self, text: np.ndarray, end: np.ndarray, hashes: Hashes):
        self.text, self.end, self.least = text, end, hashes.gram
        values = hashes(text)
        starts = np.flatnonzero(np.arange(values.size) + self.least <= end[: values.size])
        starts = starts[np.argsort(values[starts], kind="stable")]
        group = _places(np.diff(values[starts], prepend=values[starts[:1]]) != 0)
        varied = np.zeros(starts.size, np.int64)
        np.add.at(varied, group[1:], (group[1:] == group[:-1]) & self.differs(starts)[1:])
        self.order, self.shared = self._sorted(starts[varied[group] > 0], group[varied[group] > 0])

    def differs(self, order: np.ndarray) -> np.ndarray:
        """Whether each suffix follows another byte than the one before it in ``order``.

        What lies before a piece is unknown, and counts as different from everything.
        """
        edge = (order == 0) | (self.end[order - 1] != self.end[order])
        before = self.text[order - 1]
        out = edge.copy()
        out[1:] |= edge[:-1] | (before[1:] != before[:-1])
        return out

    def _words(self, at: np.ndarray) -> np.ndarray:
        """The next bytes of suffixes as numbers in the same order; ``at`` lies in their pieces."""
        key = np.zeros(at.size, np.int64)
        for i in range(WORD):
            place = np.minimum(at + i, self.text.size - 1)
            key = key * 257 + np.where(at + i < self.end[at], self.text[place].astype(np.int64) + 1, 0)
        return key

    def _sorted(self, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorts each group by what follows the common prefix, word by word while suffixes tie."""
        shared = np.zeros(starts.size, np.int64)
        rank = _places(np.diff(group, prepend=-1) != 0)
        tied, depth = np.flatnonzero(_tied(rank)), self.least
        order = np.arange(starts.size)
        while tied.size:
            # ``tied`` are slots of ``order``; suffixes of one group lie side by side.
            at = starts[order[tied]] + depth
            word = np.where(at < self.end[at - 1], self._words(np.minimum(at, self.text.size - 1)), 0)
            by = np.lexsort((word, rank[tied]))
            order[tied], word = order[tied[by]], word[by]
            new = (np.diff(rank[tied], prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0)
            rank[tied] = tied[_places(new)]
            depth += WORD
            tied = tied[_tied(rank[tied]) & (word % 257 > 0)]
        starts, group = starts[order], group[order]
        same = np.flatnonzero(group[1:] == group[:-1]) + 1
        shared[same] = self._common(starts[same - 1], starts[same])
        return starts, shared

    def _common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of the common prefix of pairs of suffixes, zero if shorter than asked for."""
        prefix = np.lib.stride_tricks.sliding_window_view(self.text, self.least) if one.size else None
        length = np.zeros(one.size, np.int64)
        for at in range(0, one.size, PAIRS):
            part = slice(at, at + PAIRS)
            length[part] = self.least * (prefix[one[part]] == prefix[two[part]]).all(axis=1)
        most = np.minimum(self.end[one] - one, self.end[two] - two)
        open_ = np.flatnonzero((length > 0) & (length < most))
        while open_.size:
            a, b = one[open_] + length[open_], two[open_] + length[open_]
            whole = (length[open_] + WORD <= most[open_]) & (self._words(a) == self._words(b))
            single = ~whole & (self.text[a] == self.text[b])
            length[open_] += np.where(whole, WORD, single)
            open_ = open_[(whole | single) & (length[open_] < most[open_])]
        return length


def _places(new: np.ndarray) -> np.ndarray:
    """For every entry, the index at which its group starts; ``new`` marks the starts."""
    return np.maximum.accumulate(np.where(new, np.arange(new.size), 0)) if new.size else np.zeros(0, np.int64)


def _tied(ordered: np.ndarray) -> np.ndarray:
    """Marks the entries of a grouped array that equal a neighbour."""
    same = ordered[1:] == ordered[:-1]
    return (np.append(same, False) | np.concatenate(([False], same)))[: ordered.size]


def intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every interval of suffixes that share ``least`` bytes or more."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*shared.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > length:
            size, first = stack.pop()
            yield size, first, i - 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(text: np.ndarray, end: np.ndarray, hashes: Hashes) -> Iterator[tuple[int, np.ndarray]]:
    """(length, places) of each maximal repeat of at least ``hashes.gram`` bytes, with all its places."""
    array = SuffixArray(text, end, hashes)
    differs = np.cumsum(array.differs(array.order))
    for length, first, last in intervals(array.shared, hashes.gram):
        if differs[last] > differs[first]:
            yield length, array.order[first : last + 1]
