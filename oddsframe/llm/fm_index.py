"""A compressed full-text index over sequences of words, searched many patterns at a time."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels, order = [], symbols
        for bit in range(max(1, (size - 1).bit_length()) - 1, -1, -1):
            ones = (order >> bit & 1).astype(bool)
            padded = np.zeros(len(ones) // 64 * 64 + 64, bool)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            order = np.concatenate((order[~ones], order[ones]))
        everything = np.arange(size)
        self.first = self._follow(everything, np.zeros(size, np.int64))

    def _follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(
                words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each pair: how often the symbol stands before the place."""
        return self._follow(symbols, places) - self.first[symbols]


class FMIndex:
    """Index of the text ``symbols`` (numbers below ``size``; 0 ends a sequence).

    Suffixes are sorted by their first ``depth`` symbols at least, which is
    all that patterns up to that length can tell apart.
    """

    def __init__(self, symbols: np.ndarray, size: int, depth: int):
        ranks, length, reach = symbols.astype(np.int64), len(symbols), 1
        order = np.argsort(ranks, kind="stable")
        while reach < depth and length > 1:
            pairs = ranks * (length + size + 1)
            pairs[:-reach or None] += ranks[reach:] + 1 if reach < length else 0
            order = np.argsort(pairs, kind="stable")
            sorted_pairs = pairs[order]
            ranks = np.empty(length, np.int64)
            ranks[order] = np.concatenate(([0], np.cumsum(sorted_pairs[1:] != sorted_pairs[:-1])))
            reach *= 2
        self.length = length
        self.matrix = WaveletMatrix(symbols[order - 1], size)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))

    def repeated(self, text: np.ndarray, ends: np.ndarray, length: int, least: int) -> np.ndarray:
        """Which runs of ``length`` symbols of ``text``, given by their last positions, occur
        at least ``least`` times.

        Backward search: the matches of each run are narrowed symbol by symbol
        from its end, all runs at once, and a run is given up as soon as too
        few are left.
        """
        alive = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.length)
        for step in range(length):
            symbols = text[ends[alive] - step]
            low = self.starts[symbols] + self.matrix.rank(symbols, low)
            high = self.starts[symbols] + self.matrix.rank(symbols, high)
            going = high - low >= least
            alive, low, high = alive[going], low[going], high[going]
        found = np.zeros(len(ends), bool)
        found[alive] = True
        return found
