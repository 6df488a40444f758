"""A full-text index of a sequence of symbols: backward search over wavelet ranks.

All patterns are searched together, one vectorised step per symbol, and occurrences are located
by walking back to the nearest sampled suffix.
"""

from __future__ import annotations

import numpy as np

from sensorflow.llm.bytetext import gather_ranges

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; only suffixes that still tie are sorted again."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    changed = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank[order] = np.maximum.accumulate(np.where(changed, np.arange(n), 0))
    width = 1
    while True:
        ranks = rank[order]
        tied = np.zeros(n, bool)
        same = ranks[1:] == ranks[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        suffixes = order[places]
        ahead = suffixes + width
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        key = ranks[places]
        sorting = np.lexsort((following, key))
        suffixes, following, key = suffixes[sorting], following[sorting], key[sorting]
        order[places] = suffixes
        new = np.append(True, (key[1:] != key[:-1]) | (following[1:] != following[:-1]))
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        width *= 2


class FMIndex:
    """Index of ``symbols``, integers from 0 up; patterns may hold any symbol but 0."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64) + 1, 0)  # 0 ends the text and sorts first
        n = len(text)
        order = suffix_order(text)
        last = text[order - 1]
        counts = np.bincount(text)
        self._before = np.concatenate([[0], np.cumsum(counts)])
        self._top = len(counts)
        sampled = order % SAMPLE_EVERY == 0
        self._sampled = sampled
        self._sample_rank = np.cumsum(sampled) - 1
        self._samples = order[sampled]
        self._last = last
        self._levels = []
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = np.zeros(n + 1, np.int64)
            is_one = (last >> bit) & 1
            np.cumsum(is_one, out=ones[1:])
            self._levels.append((bit, ones, n - int(ones[-1])))
            last = last[np.argsort(is_one, kind="stable")]

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transformed text."""
        start = np.zeros_like(place)
        for bit, ones, zeros in self._levels:
            high = (symbol >> bit) & 1 == 1
            start = np.where(high, zeros + ones[start], start - ones[start])
            place = np.where(high, zeros + ones[place], place - ones[place])
        return place - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range ``[low, high)`` of every row of ``patterns``; short rows end in zeros."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self._last), np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            active = np.flatnonzero((patterns[:, column] > 0) & (low < high))
            if not len(active):
                continue
            symbol = patterns[active, column].astype(np.int64) + 1
            present = symbol < self._top
            symbol = np.where(present, symbol, 0)
            base = self._before[symbol]
            low[active] = np.where(present, base + self._rank(symbol, low[active]), 0)
            high[active] = np.where(present, base + self._rank(symbol, high[active]), 0)
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(pattern, position)`` of every occurrence in the given suffix ranges."""
        counts = np.maximum(high - low, 0)
        pattern = np.repeat(np.arange(len(low)), counts)
        place = gather_ranges(low, counts)
        steps = np.zeros(len(place), np.int64)
        walking = np.flatnonzero(~self._sampled[place])
        while len(walking):
            symbol = self._last[place[walking]]
            place[walking] = self._before[symbol] + self._rank(symbol, place[walking])
            steps[walking] += 1
            walking = walking[~self._sampled[place[walking]]]
        return pattern, self._samples[self._sample_rank[place]] + steps
