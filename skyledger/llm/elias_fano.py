"""Ascending whole numbers in close to the fewest bits, with any of them readable on its own.

Each number is split: the low bits stand in a packed array, the high bits are written in unary into one bit string.
A small directory counts the ones before every 512 bits, from which the place of the n-th one is found.
"""

from __future__ import annotations

import numpy as np

_WORDS = 8


class EliasFano:
    """Numbers that never decrease, from 0 up."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(high).reshape(-1, _WORDS).sum(axis=1, dtype=np.uint32)
        self.before = np.concatenate((np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)[:-1]))

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = numbers.astype(np.uint64)
        count, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        bits = max(0, (top // max(1, count)).bit_length() - 1)
        lows = (numbers & np.uint64((1 << bits) - 1)).astype("<u8")
        packed = np.unpackbits(lows.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :bits]
        low = np.packbits(packed.ravel(), bitorder="little")
        places = (numbers >> np.uint64(bits)).astype(np.int64) + np.arange(count)
        ones = np.zeros(-(-(int(places[-1]) + 1 if count else 1) // (64 * _WORDS)) * 64 * _WORDS, np.uint8)
        ones[places] = 1
        return cls(count, bits, low, np.packbits(ones, bitorder="little").view("<u8"))

    def select(self, which: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        which = np.asarray(which, np.int64)
        block = np.searchsorted(self.before, which, side="right") - 1
        left = which - self.before[block]
        words = self.high.reshape(-1, _WORDS)[block]
        passed = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
        word = (passed <= left[:, None]).sum(axis=1)
        rows = np.arange(len(which))
        left = left - np.where(word > 0, passed[rows, np.maximum(word, 1) - 1], 0)
        bits = np.unpackbits(np.ascontiguousarray(words[rows, word]).view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        bit = (np.cumsum(bits, axis=1) == left[:, None] + 1).argmax(axis=1)
        high = block * (64 * _WORDS) + word * 64 + bit - which
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(which)

    def _low(self, which: np.ndarray) -> np.ndarray:
        bits = which[:, None] * self.low_bits + np.arange(self.low_bits)
        ones = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(np.uint64)
        return (ones << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<u8")
        return head.tobytes() + self.low.tobytes() + self.high.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The numbers written at a place in some bytes, and the place after them."""
        count, bits, low, high = np.frombuffer(data, "<u8", 4, at).tolist()
        at += 32
        packed, words = np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, 8 * high, at + low)
        return cls(count, bits, packed, words.copy().view("<u8")), at + low + 8 * high
