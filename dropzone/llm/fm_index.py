"""An FM-index over a sequence of numbers, with a wavelet matrix for its ranks.

All searches take arrays, so many phrases advance together.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    ranks = symbols.astype(np.int64)
    width = 0
    while True:
        if width:
            behind = np.zeros(n, np.int64)
            behind[: n - width] = ranks[width:] + 1
            ranks = ranks * (n + 1) + behind
        order = np.argsort(ranks, kind="stable")
        ranked = ranks[order]
        new = np.r_[0, ranked[1:] != ranked[:-1]]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(new)
        width = max(1, 2 * width)
        if new.sum() == n - 1 or width >= n:
            return order


class WaveletMatrix:
    """Counts of a symbol before a place, one bit level after the other."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones: list[np.ndarray] = []
        for level in range(self.bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        start = np.zeros_like(place)
        for level, ones in zip(range(self.bits - 1, -1, -1), self.ones, strict=True):
            one = (symbol >> level) & 1 == 1
            zeros = len(ones) - 1 - ones[-1]
            start = np.where(one, zeros + ones[start], start - ones[start])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - start

    def symbol_at(self, place: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbol = np.zeros_like(place)
        for ones in self.ones:
            one = ones[place + 1] > ones[place]
            place = np.where(one, len(ones) - 1 - ones[-1] + ones[place], place - ones[place])
            symbol = symbol * 2 + one
        return symbol


class FmIndex:
    """Finds every occurrence of phrases in ``symbols``, which are 1 or more; 0 may separate parts."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        closed = np.append(symbols.astype(np.int64) + 1, 0)  # 0 marks the end
        suffixes = suffix_array(closed)
        last = closed[suffixes - 1]
        self.wavelet = WaveletMatrix(last)
        self.size = len(closed)
        counts = np.bincount(closed, minlength=1 << self.wavelet.bits)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.sampled = suffixes % sample == 0
        self.samples = suffixes[self.sampled]
        self.sample_number = np.concatenate([[0], np.cumsum(self.sampled)])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The rows that begin with ``symbol`` followed by what rows before ``row`` begin with."""
        return self.before[symbol] + self.wavelet.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, one in each line: the first row of their occurrences and the row after the last."""
        low, high = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        left, first, end = np.arange(len(phrases)), low, np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:  # only phrases whose last words occur go on
            symbol = column[left].astype(np.int64) + 1
            known = symbol < len(self.before) - 1
            left, symbol = left[known], symbol[known]
            first, end = self.step(symbol, first[known]), self.step(symbol, end[known])
            there = first < end
            left, first, end = left[there], first[there], end[there]
        low[left], high[left] = first, end
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the sequence for each row, by walking back to a sampled place."""
        places, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        rows, left = rows.copy(), np.arange(len(rows))
        while len(left):
            there = self.sampled[rows[left]]
            done = left[there]
            places[done] = self.samples[self.sample_number[rows[done]]] + steps[done]
            left = left[~there]
            rows[left] = self.step(self.wavelet.symbol_at(rows[left]), rows[left])
            steps[left] += 1
        return places
