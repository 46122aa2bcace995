"""A cascade of Bloom filters that answers exactly for every key it was built with.

The first filter encodes the listed keys. Some other keys pass it by mistake; the second filter encodes those. The
listed keys that pass the second by mistake go into the third, and so on until no mistake is left. The number of
filters that a key passes in a row then tells whether it is listed.
"""

from __future__ import annotations

import math

import numpy as np

#: False positives that filters after the first allow.
LATER_RATE = 0.5
#: Each filter halves the mistakes, so more are needed only if a listed key and another one are the same.
MOST_FILTERS = 200


class Filter:
    """One Bloom filter over keys given as two independent 64-bit hashes."""

    def __init__(self, level: int, probes: int, size: int, bits: np.ndarray):
        self.level, self.probes, self.size, self.bits = level, probes, size, bits

    @classmethod
    def of(cls, level: int, keys: np.ndarray, rate: float) -> Filter:
        probes = max(1, round(-math.log2(rate)))
        size = max(64, math.ceil(len(keys) * probes / math.log(2)))
        empty = cls(level, probes, size, np.zeros(-(-size // 8), np.uint8))
        ones = np.zeros(size, bool)
        for place in empty._places(keys):
            ones[place] = True
        return cls(level, probes, size, np.packbits(ones, bitorder="little"))

    def _places(self, keys: np.ndarray) -> list[np.ndarray]:
        start = (keys[:, 0] ^ np.uint64(0x9E3779B97F4A7C15 * (self.level + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        start ^= start >> np.uint64(31)
        return [((start + np.uint64(k) * (keys[:, 1] | np.uint64(1))) % np.uint64(self.size)).astype(np.int64)
                for k in range(self.probes)]

    def passes(self, keys: np.ndarray) -> np.ndarray:
        passed = np.ones(len(keys), bool)
        for place in self._places(keys):
            passed &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return passed


class Cascade:
    """Exact membership for all keys of a universe; other keys may be taken for listed ones."""

    def __init__(self, filters: list[Filter]):
        self.filters = filters

    @classmethod
    def of(cls, listed: np.ndarray, others: np.ndarray) -> Cascade:
        """Build from the listed keys and all other keys of the universe, as rows of two hashes."""
        filters, inside, outside = [], listed, others
        rate = min(LATER_RATE, max(1e-6, len(listed) * math.sqrt(LATER_RATE) / max(1, len(others))))
        while len(inside):
            if len(filters) == MOST_FILTERS:
                raise ValueError("a key is both listed and not listed")
            filters.append(Filter.of(len(filters), inside, LATER_RATE if filters else rate))
            inside, outside = outside[filters[-1].passes(outside)], inside
        return cls(filters)

    def lists(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed."""
        found, rest = np.zeros(len(keys), bool), np.arange(len(keys))
        for k, level in enumerate(self.filters):
            passed = level.passes(keys[rest])
            found[rest[~passed]] = k % 2 == 1
            rest = rest[passed]
        found[rest] = len(self.filters) % 2 == 1
        return found

    def to_bytes(self) -> bytes:
        heads = np.array([[f.level, f.probes, f.size] for f in self.filters], "<u8").reshape(-1, 3)
        return np.array([len(heads)], "<u8").tobytes() + heads.tobytes() + b"".join(f.bits.tobytes() for f in self.filters)

    @classmethod
    def from_bytes(cls, data: bytes) -> Cascade:
        count = int(np.frombuffer(data, "<u8", 1)[0])
        at, filters = 8 + 24 * count, []
        for level, probes, size in np.frombuffer(data, "<u8", 3 * count, 8).reshape(-1, 3).tolist():
            filters.append(Filter(level, probes, size, np.frombuffer(data, np.uint8, -(-size // 8), at)))
            at += -(-size // 8)
        return cls(filters)
