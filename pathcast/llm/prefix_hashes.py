"""Prefix polynomial hashes of byte strings, and a suffix sort that compares by them."""

from __future__ import annotations

import numpy as np

# Longest byte string hashed in one piece.
LONGEST = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power(kind: str) -> np.ndarray:
    """Powers of the base, or of its inverse modulo 2**64."""
    if kind not in _powers:
        factor = _BASE if kind == "base" else np.uint64(pow(int(_BASE), -1, 1 << 64))
        steps = np.full(LONGEST + 1, factor)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


class PrefixHashes:
    """Hashes of all prefixes of a text, which give the hash of any substring in constant time."""

    def __init__(self, text: bytes):
        self.codes = np.frombuffer(text, np.uint8)
        size = len(self.codes)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[self.codes] * _power("base")[:size], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * _power("inverse")[start]

    def of_all(self, length: int) -> np.ndarray:
        """The hash at every position where ``length`` bytes follow."""
        count = len(self.sums) - length
        return (self.sums[length:] - self.sums[:count]) * _power("inverse")[:count]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` share, up to ``limit``, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
        while np.any(low < high):
            middle = (low + high + 1) >> 1
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """The order of the suffixes at ``starts``, by group and then by their first ``limit`` bytes.

    A bottom-up mergesort over all groups at once. Each suffix finds its place
    in the neighbouring run by binary search, and each comparison takes a
    logarithmic number of hash comparisons. Every suffix has ``limit`` bytes.
    """
    order = np.argsort(group, kind="stable")
    ranked = group[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    size_of = np.diff(np.r_[first, len(ranked)])
    begin, size = np.repeat(first, size_of), np.repeat(size_of, size_of)
    slot = np.arange(len(ranked)) - begin
    width = 1
    while width < size.max(initial=0):
        run = slot // width
        other = begin + (run ^ 1) * width
        low = np.minimum(other, begin + size)
        high = np.minimum(other + width, begin + size)
        base = low.copy()
        right = (run & 1).astype(bool)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            mine, theirs = starts[order[active]], starts[order[middle]]
            shared = hashes.common(mine, theirs, limit)
            at = np.minimum(shared, limit - 1)
            less = hashes.codes[theirs + at] < hashes.codes[mine + at]
            before = np.where(shared == limit, right[active], less)
            low[active] = np.where(before, middle + 1, low[active])
            high[active] = np.where(before, high[active], middle)
            active = active[low[active] < high[active]]
        place = begin + (run & ~1) * width + slot % width + (low - base)
        merged = np.empty_like(order)
        merged[place] = order
        order = merged
        width *= 2
    return order
