"""Vectorised 64-bit hashes of substrings, from one pass over the symbols."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random number for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


class Substrings:
    """Hashes of any substrings of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self.powers, self.inverses = _power_tables(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.powers[: len(symbols)], out=self.sums[1:])

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``symbols[start:end]`` for arrays of bounds; the length counts."""
        raw = (self.sums[end] - self.sums[start]) * self.inverses[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))

    def all(self, length: int) -> np.ndarray:
        """Hashes of every substring of one length, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        raw = (self.sums[length:] - self.sums[:n]) * self.inverses[:n]
        return mix(raw + np.uint64(length) * np.uint64(0xA0761D6478BD642F))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space, and the index of each text's first word.

    The last array has one entry more than there are texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not((data == 32) | ((data >= 9) & (data <= 13)), out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    starts = change & inside[1:]
    ends = change & inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]  # words of two texts that touch
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
