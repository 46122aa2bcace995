"""Multi-pattern search with Wu-Manber tables, stepped through many pieces of a text at once with numpy.

A table says for each block of bytes how far the search may move on before a pattern could end; only where the
step is zero are the patterns of that block's bucket compared with the text.
"""

from __future__ import annotations

import numpy as np

#: Texts are cut into pieces of this many bytes, which are searched side by side.
PIECE = 1024
#: Patterns are searched in groups of similar length, as the shortest of a group bounds every step.
LENGTHS = (0, 8, 16, 32)
FRONT = 8


class PatternGroup:
    """The shift and bucket tables of patterns that have at least `shortest` bytes."""

    def __init__(self, patterns: list[bytes], numbers: np.ndarray):
        self.patterns, self.numbers = patterns, numbers
        self.shortest = min(map(len, patterns))
        block = min(FRONT, self.shortest)
        self.drop = np.uint64(8 * (FRONT - block))
        self.bits = min(22, max(12, (len(patterns) * self.shortest).bit_length() + 1))
        heads = np.zeros((len(patterns), FRONT + self.shortest), np.uint8)
        heads[:, FRONT:] = np.frombuffer(b"".join(p[: self.shortest] for p in patterns), np.uint8).reshape(
            len(patterns), -1)
        self.shift = np.full(1 << self.bits, self.shortest - block + 1, np.int64)
        for end in range(block, self.shortest + 1):  # later blocks allow shorter steps and overwrite earlier ones
            last = np.ascontiguousarray(heads[:, end : end + FRONT]).view("<u8")[:, 0]
            self.shift[self._hash(last)] = self.shortest - end
        bucket = self._hash(last)
        self.order = np.argsort(bucket, kind="stable")
        self.count = np.bincount(bucket, minlength=1 << self.bits)
        self.first = np.cumsum(self.count) - self.count
        self.mask = np.uint64((1 << 8 * block) - 1)
        self.head = np.ascontiguousarray(
            np.pad(heads[:, FRONT:], ((0, 0), (0, FRONT)))[:, :FRONT]).view("<u8")[:, 0] & self.mask

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks >> self.drop) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, text: bytes, eight: np.ndarray) -> tuple[list[int], list[int]]:
        """Starts and pattern numbers of all occurrences; eight[i] holds the bytes i to i + 7 of the text."""
        starts, numbers = [], []
        ends = np.arange(FRONT + self.shortest - 1, len(eight), PIECE)
        limits = np.minimum(ends + PIECE, len(eight))
        while len(ends):
            block = self._hash(eight[ends - FRONT + 1])
            step = self.shift[block]
            if not step.all():
                zero = step == 0
                bucket, count = block[zero], self.count[block[zero]]
                at = np.repeat(ends[zero] - self.shortest + 1, count)
                place = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
                which = self.order[np.repeat(self.first[bucket], count) + place]
                alike = (eight[at] & self.mask) == self.head[which]
                for start, pattern in zip(at[alike].tolist(), which[alike].tolist(), strict=True):
                    if text.startswith(self.patterns[pattern], start):
                        starts.append(start)
                        numbers.append(int(self.numbers[pattern]))
            ends = ends + np.maximum(step, 1)
            live = ends < limits
            ends, limits = ends[live], limits[live]
        return starts, numbers


class Search:
    """All occurrences of many patterns in a text."""

    def __init__(self, patterns: list[bytes]):
        sizes = np.searchsorted(LENGTHS, np.fromiter(map(len, patterns), np.int64, len(patterns)), side="right")
        self.groups = [PatternGroup([patterns[i] for i in np.flatnonzero(sizes == k)], np.flatnonzero(sizes == k))
                       for k in np.unique(sizes)]

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts in the text and pattern numbers, in no particular order."""
        padded = bytes(FRONT) + text + bytes(FRONT)
        eight = np.ndarray(len(text) + FRONT, "<u8", padded, strides=(1,))
        found = [group.search(padded, eight) for group in self.groups]
        return (np.array([s for starts, _ in found for s in starts], np.int64) - FRONT,
                np.array([n for _, numbers in found for n in numbers], np.int64))
