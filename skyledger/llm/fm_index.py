"""A bidirectional FM-index over a list of words, searched for words that differ in one character.

The words stand in one text with a delimiter between them. A pattern is an interval of the text's sorted suffixes, and
one of the reversed text's; either can be extended by a character, to the left or to the right, and the other follows.
All searches run side by side in numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEFT, RIGHT = 0, 1


class Ranks:
    """Counts characters before a place of a text, as a wavelet matrix: one row of zero counts for each bit."""

    def __init__(self, text: np.ndarray, bits: int):
        self.bits, self.zeros = bits, []
        for bit in reversed(range(bits)):
            one = (text >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one, dtype=np.int32))))
            text = np.concatenate((text[~one], text[one]))
        self.first = np.zeros(1 << bits, np.int64)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        self.first[text[starts]] = starts

    def of(self, low: np.ndarray, high: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each character stands before `low` and before `high`, and how many smaller ones between them."""
        smaller = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            one, z_low, z_high = chars >> bit & 1 == 1, zeros[low], zeros[high]
            smaller += np.where(one, z_high - z_low, 0)
            low, high = (np.where(one, zeros[-1] + end - z, z) for end, z in ((low, z_low), (high, z_high)))
        return low - self.first[chars], high - self.first[chars], smaller

    def all_between(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every distinct character between `low` and `high`: whose it is, the character, and what `of` gives for it."""
        which, chars, smaller = np.arange(len(low)), np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            z_low, z_high = zeros[low].astype(np.int64), zeros[high].astype(np.int64)
            zero, one = z_high > z_low, high - low > z_high - z_low
            which = np.concatenate((which[zero], which[one]))
            chars = np.concatenate((2 * chars[zero], 2 * chars[one] + 1))
            smaller = np.concatenate((smaller[zero], (smaller + z_high - z_low)[one]))
            low = np.concatenate((z_low[zero], (zeros[-1] + low - z_low)[one]))
            high = np.concatenate((z_high[zero], (zeros[-1] + high - z_high)[one]))
        return which, chars, low - self.first[chars], high - self.first[chars], smaller


def sorted_rotations(text: np.ndarray, bits: int) -> np.ndarray:
    """The starts of all rotations of a text in their order; the text must not consist of repeats."""
    length = max(1, 62 // bits)
    keys = np.zeros(len(text), np.int64)
    for k in range(length):
        keys = keys << bits | np.roll(text, -k)
    while True:
        order = np.argsort(keys, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        keys = rank * len(text) + np.roll(rank, -length)
        length *= 2


class Searches(NamedTuple):
    """Patterns being matched: the query, the place of its next character, and the pattern's interval on both sides."""

    query: np.ndarray
    at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray

    def pick(self, which: np.ndarray) -> Searches:
        return Searches(*(column[which] for column in self))


def _joined(parts: list[Searches]) -> Searches:
    return Searches(*(np.concatenate(columns) for columns in zip(*parts, strict=True)))


class FMIndex:
    """An index of distinct words; `alphabet` holds the code points of all words and queries in order, after a 0."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        self.alphabet, self.bits = alphabet, max(1, int(len(alphabet) - 1).bit_length())
        text, self.starts = self._text(words)
        rows = sorted_rotations(text, self.bits)
        self.sides = (Ranks(text[rows - 1], self.bits),
                      Ranks(text[::-1][sorted_rotations(text[::-1].copy(), self.bits) - 1], self.bits))
        counts = np.bincount(text, minlength=1 << self.bits)
        self.smaller = np.cumsum(counts) - counts
        self.word_at = np.searchsorted(self.starts, rows[: len(words)] + 1)

    def _text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words with a delimiter before each, as places in the alphabet, and where each word starts."""
        points = np.frombuffer("".join(f"\0{word}" for word in words).encode("utf-32-le"), np.uint32)
        return np.searchsorted(self.alphabet, points), np.flatnonzero(points == 0) + 1

    def _moved(self, found: Searches, side: int, low: np.ndarray, high: np.ndarray, smaller: np.ndarray,
               chars: np.ndarray, at: np.ndarray) -> Searches:
        near, far = self.smaller[chars] + low, (found.right, found.left)[side] + smaller
        return Searches(found.query, at, *((near, far) if side == LEFT else (far, near)), high - low)

    def extended(self, found: Searches, side: int, chars: np.ndarray) -> Searches:
        """The searches whose pattern still occurs with one given character more, one place further."""
        near = found[2 + side]
        moved = self._moved(found, side, *self.sides[side].of(near, near + found.size, chars), chars,
                            found.at + (1 if side == RIGHT else -1))
        return moved.pick(moved.size > 0)

    def _one_error(self, text: np.ndarray, found: Searches, side: int) -> Searches:
        """Go on to the delimiter on one side with exactly one character inserted, deleted or replaced."""
        step, done, wrong = 1 if side == RIGHT else -1, [], found.pick(np.zeros(0, np.int64))
        while len(found.query) or len(wrong.query):
            near = found[2 + side]
            which, chars, *ranks = self.sides[side].all_between(near, near + found.size)
            longer = self._moved(found.pick(which), side, *ranks, chars, found.at[which])
            inside, same = chars > 0, chars == text[longer.at]
            passed = longer._replace(at=longer.at + step)
            open_ends = text[found.at] > 0
            more = [found._replace(at=found.at + step).pick(open_ends), longer.pick(inside),
                    passed.pick(inside & ~same & (text[longer.at] > 0))]
            found = passed.pick(inside & same)
            wrong = self.extended(wrong, side, text[wrong.at])
            ended = text[wrong.at - step] == 0
            done.append(wrong.pick(ended))
            wrong = _joined([wrong.pick(~ended), *more])
        return _joined(done) if done else found

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, word), by their numbers, that differ by one inserted, deleted or replaced character.

        Either half of the query must occur as it is: one search matches the first half and goes on to the right with
        one error, the other matches the second half and goes on to the left.
        """
        text, starts = self._text([*queries, ""])
        sizes = np.diff(starts) - 1
        starts, pairs = starts[:-1], []
        for side in (RIGHT, LEFT):
            back = 1 - side
            middle = starts + sizes // 2
            everything = np.zeros(len(queries), np.int64)
            found = Searches(np.arange(len(queries)), middle - 1 if back == LEFT else middle, everything, everything,
                             everything + self.sides[0].zeros[0].size - 1)
            matched = []
            while len(found.query):
                found = self.extended(found, back, text[found.at])
                ended = text[found.at + (1 if back == LEFT else -1)] == 0
                matched.append(found.pick(ended))
                found = found.pick(~ended)
            found = _joined(matched)
            onward = found._replace(at=(middle if side == RIGHT else middle - 1)[found.query])
            ended = self._one_error(text, onward, side)
            pairs.append(np.stack((ended.query, self.word_at[ended.left])))
        return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))
