"""A compressed full-text index over word sequences (FM-index with a wavelet matrix)."""

from __future__ import annotations

import numpy as np

WORD_BITS = np.uint64(63)


class RankBits:
    """A bit vector that counts its ones up to any position, 64 bits and one count a word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(ones) - ones).astype(np.int32)
        self.ones = int(ones.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        mask = (np.uint64(1) << (at.astype(np.uint64) & WORD_BITS)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & mask)


class FmIndex:
    """Index of a sequence of symbols. Patterns are searched backwards, many at once.

    ``span`` is the match length of interest: ``widen`` turns the interval of a match into
    that of its first ``span`` symbols. Suffixes are sorted by a few more symbols than that, and
    no further: the interval of a pattern does not depend on the order inside it."""

    def __init__(self, symbols: np.ndarray, span: int):
        n = len(symbols)
        self.names, text = np.unique(symbols, return_inverse=True)
        rank, length = text.astype(np.int64), 1
        parts = {1: rank}
        while True:  # prefix doubling
            ahead = np.zeros(n, np.int64)
            ahead[:n - length] = rank[length:] + 1
            key = rank * (n + 2) + ahead
            self.order = np.argsort(key)
            ordered = key[self.order]
            new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty(n, np.int64)
            rank[self.order] = new
            length *= 2
            parts[length] = rank
            if new[-1] == n - 1 or length > span:
                break
        # intervals of equal first `span` symbols: ranks of two overlapping halves agree
        half = max(p for p in parts if p <= span)
        tail = np.full(n, -1, np.int64)
        tail[:n - span + half] = parts[half][span - half:]
        a, b = parts[half][self.order], tail[self.order]
        first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        self.group = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
        self.group_start = np.append(first, n)
        # wavelet matrix over the symbols that precede the sorted suffixes
        column = text.astype(np.int32)[self.order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.names)))])
        self.levels: list[tuple[int, RankBits, int]] = []
        self.base = np.zeros(len(self.names), np.int64)
        symbol = np.arange(len(self.names))
        for bit in reversed(range(max(1, int(len(self.names) - 1).bit_length()))):
            bits = (column >> bit & 1).astype(bool)
            level = RankBits(bits)
            zeros = n - level.ones
            ones = level.rank(self.base)
            self.base = np.where(symbol >> bit & 1, zeros + ones, self.base - ones)
            self.levels.append((bit, level, zeros))
            column = np.concatenate([column[~bits], column[bits]])

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Moves an interval bound to that of the match extended by ``symbol`` on the left."""
        to = at
        for bit, level, zeros in self.levels:
            ones = level.rank(to)
            to = np.where(symbol >> bit & 1, zeros + ones, to - ones)
        return self.starts[symbol] + to - self.base[symbol]

    def widen(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of all suffixes that agree with the one at ``low`` in ``span`` symbols."""
        group = self.group[low]
        return self.group_start[group], self.group_start[group + 1]


def window_intervals(index: FmIndex, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Streams sequences through the index from right to left: for every position where a
    match of ``span`` symbols begins, the position and the start of its interval.

    The match statistics are cut at ``span``: once a match is that long, its interval is
    widened before the next symbol is added, so shorter neighbours are not lost. After a
    symbol that the index lacks, the match starts again."""
    names = np.minimum(np.searchsorted(index.names, symbols), len(index.names) - 1)
    known = index.names[names] == symbols
    n = len(index.order)
    live, at = np.arange(len(starts)), ends - 1
    low, high, length = np.zeros(len(starts), np.int64), np.full(len(starts), n), np.zeros(len(starts), np.int64)
    where, intervals = [], []
    while len(live := live[at[live] >= starts[live]]):
        here = at[live]
        a, b = index.step(names[here], low[live]), index.step(names[here], high[live])
        fine = known[here] & (b > a)
        low[live], high[live] = np.where(fine, a, 0), np.where(fine, b, n)
        length[live] = np.where(fine, length[live] + 1, 0)
        full = live[length[live] >= span]
        low[full], high[full] = index.widen(low[full])
        where.append(at[full])
        intervals.append(low[full])
        at[live] -= 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *where]), np.concatenate([none, *intervals])
