"""Sort suffixes of a byte sequence by their first bytes, in NumPy.

Two suffixes are compared through their longest common extension: polynomial
hashes of all prefixes give the hash of any stretch at once, and binary search finds the
longest stretch with equal hashes, so a comparison takes logarithmic time.  A bottom-up mergesort
compares all pairs of a level together.  The sorted suffixes are then checked
byte by byte; if two stretches had met in one hash, the sort runs again with another base.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BASES = tuple(np.random.default_rng(11).integers(1, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1))
KNOWN = 16  # bytes that are sorted as plain numbers first


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


class PrefixHashes:
    """Equality of any two stretches of ``data`` by hash."""

    def __init__(self, data: np.ndarray, base: np.uint64):
        self.total = np.append(np.uint64(0), np.add.accumulate(data * powers(base, len(data))))
        self.inverse = powers(np.uint64(pow(int(base), -1, 1 << 64)), len(data) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.total[start + length] - self.total[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, depth: int, known: int) -> np.ndarray:
        """How many of the first ``depth`` bytes from places a and b agree; the first ``known`` do."""
        low, high = np.full(len(a), known), np.full(len(a), depth)
        before_a, before_b, from_a, from_b = self.total[a], self.total[b], self.inverse[a], self.inverse[b]
        for _ in range((depth - known).bit_length()):
            middle = low + high + 1 >> 1
            same = (self.total[a + middle] - before_a) * from_a == (self.total[b + middle] - before_b) * from_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _merge_sort(data: np.ndarray, order: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: PrefixHashes,
                depth: int, known: int) -> np.ndarray:
    """``order`` sorted within its buckets; place i belongs to the bucket [begin[i], end[i])."""
    width = 1
    while len(at := np.flatnonzero(end - begin > width)):
        run, within = np.divmod(at - begin[at], width)
        other = begin[at] + (run ^ 1) * width
        low, high = np.minimum(other, end[at]), np.minimum(other + width, end[at])
        first, right = low.copy(), run & 1 == 1
        for _ in range(width.bit_length()):
            open_ = np.flatnonzero(low < high)
            middle = low[open_] + high[open_] >> 1
            a, b = order[at[open_]], order[middle]
            common = hashes.common(a, b, depth, known)
            own, theirs = data[a + np.minimum(common, depth - 1)], data[b + np.minimum(common, depth - 1)]
            # Equal suffixes of the left run stay in front.
            after = np.where(common == depth, right[open_], theirs < own)
            low[open_], high[open_] = np.where(after, middle + 1, low[open_]), np.where(after, high[open_], middle)
        moved = order.copy()
        moved[begin[at] + (run & ~1) * width + within + low - first] = order[at]
        order, width = moved, 2 * width
    return order


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int,
                  bases: Iterable[np.uint64] = BASES) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of data[start:start + depth], and which of them equal the one before.

    ``depth`` is at least 8 and every start has ``depth`` bytes from there on.
    """
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, bool)
    heads = np.ndarray(len(data) - 7, ">u8", np.ascontiguousarray(data), strides=(1,))
    known = min(KNOWN, depth // 8 * 8)
    words = [heads[starts + offset].astype(np.uint64) for offset in range(0, known, 8)]
    place = np.lexsort(words[::-1])
    new = np.append(True, np.logical_or.reduce([word[place[1:]] != word[place[:-1]] for word in words]))
    first, bucket = np.flatnonzero(new), new.cumsum() - 1
    end = np.append(first[1:], len(place))
    for base in bases:
        hashes = PrefixHashes(data, base)
        whole = hashes.of(starts[place], depth)
        # A bucket of equal suffixes is in order already.
        mixed = np.maximum.reduceat(whole, first) != np.minimum.reduceat(whole, first)
        ordered = _merge_sort(data, starts[place], first[bucket], np.where(mixed, end, first)[bucket], hashes, depth, known)
        same, sorted_ = _compare_neighbours(heads, ordered, depth)
        if sorted_:
            return ordered, same
    raise RuntimeError("every hash base gave equal hashes to different texts")


def _compare_neighbours(heads: np.ndarray, ordered: np.ndarray, depth: int) -> tuple[np.ndarray, bool]:
    """Which suffixes equal the one before, by their bytes, and whether none comes before a smaller one."""
    same, below = np.ones(len(ordered) - 1, bool), np.zeros(len(ordered) - 1, bool)
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        word = heads[ordered + offset].astype(np.uint64)
        below |= same & (word[1:] < word[:-1])
        same &= word[1:] == word[:-1]
    return np.append(False, same), not below.any()
