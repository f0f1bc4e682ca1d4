"""A compressed full-text index over a sequence of numbers, in NumPy.

The Burrows-Wheeler transform of the sequence is kept as a wavelet matrix:
one packed bit vector with block counts per bit of the symbols.  Backward
search extends all patterns at once by one symbol at a time.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with the number of ones before every 64-bit block."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self.blocks = packed.view("<u8")
        self.before = np.concatenate([[0], np.bitwise_count(self.blocks).cumsum()]).astype(np.int64)
        self.zeros = int(len(bits) - self.before[-1])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix start positions, ordered by at least the first ``depth`` symbols."""
    rank, known = text.astype(np.int64), 1
    while known < depth:
        following = np.append(rank[known:], np.full(min(known, len(rank)), -1)) + 1
        rank = np.unique(rank * (len(text) + int(text.max()) + 2) + following, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Index for patterns of up to ``depth`` symbols; ``text`` ends with 0, which no pattern holds."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = sorted_suffixes(text, depth + 1)
        symbols = text[self.suffixes - 1]
        self.first = np.concatenate([[0], np.bincount(text).cumsum()])[:-1]
        self.levels = []
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(len(self.first))
        self.base = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones_before(at)
            at = np.where(symbol >> shift & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns after putting ``symbol`` before each."""
        shift = self.first[symbol] - self.base[symbol]
        return self._descend(symbol, low) + shift, self._descend(symbol, high) + shift

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Which of the windows text[start:start + length] also begin at a smaller indexed position.

        ``text`` is the indexed text.  A window leaves the search once its matched
        part occurs nowhere else.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text), np.int64)
        alive = np.arange(len(starts))
        for step in range(length - 1, -1, -1):
            low, high = self.extend(text[starts[alive] + step], low, high)
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        found = np.zeros(len(starts), bool)
        if len(alive):
            # Equal windows share one range; its smallest suffix is the first occurrence.
            ranges, which = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), np.int64)
            ends[which] = high
            edges = np.stack([ranges, ends], 1).ravel()
            first = np.minimum.reduceat(np.append(self.suffixes, len(text)), edges)[::2]
            found[alive] = first[which] < starts[alive]
        return found
