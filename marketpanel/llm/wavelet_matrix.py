"""A wavelet matrix: how often a symbol occurs before any place of a long sequence.

Symbols are small numbers. Each level holds one bit of every symbol, with the
symbols of the level above sorted by their bit, so a rank query reads one count
and one 64-bit word per level. All queries take arrays of places.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class _Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 8 + 8, dtype=np.uint8)
        packed = np.packbits(bits, bitorder="little")
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, ends: np.ndarray) -> np.ndarray:
        word = ends >> 6
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        """``symbols`` are below ``2 ** levels``."""
        self.length = len(symbols)
        self.levels: list[tuple[int, _Bits, int]] = []
        for level in reversed(range(levels)):
            one = (symbols >> level & 1).astype(bool)
            zeros = symbols[~one]
            self.levels.append((level, _Bits(one), len(zeros)))
            symbols = np.concatenate((zeros, symbols[one]))

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` symbols are ``symbol``."""
        begin = np.zeros(1, dtype=np.int64)
        for level, bits, zeros in self.levels:
            if symbol >> level & 1:
                begin, ends = zeros + bits.ones(begin), zeros + bits.ones(ends)
            else:
                begin, ends = begin - bits.ones(begin), ends - bits.ones(ends)
        return ends - begin

    def count(self, symbols: Sequence[int], ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` symbols are one of ``symbols``."""
        return sum((self.rank(s, ends) for s in symbols), np.zeros(len(ends), dtype=np.int64))

    def place(self, symbols: Sequence[int], counts: np.ndarray) -> np.ndarray:
        """The shortest beginnings that hold ``counts`` of ``symbols``, by bisection on ranks."""
        low, high = np.zeros(len(counts), dtype=np.int64), np.full(len(counts), self.length, dtype=np.int64)
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.count(symbols, middle) >= counts
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return high
