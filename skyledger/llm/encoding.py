"""Token ids of many texts at once, with the ids of each word looked up or encoded a single time.

Both the split patterns and the merges of these tokenizers begin anew at a space between two other characters, so
the ids of a text are the ids of its words, each taken with the space before it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids are remembered by a Python worker before it starts afresh; about 70 MB.
REMEMBERED_WORDS = 1_500_000
#: Words encoded in one string, and new words encoded in one call.
JOINED_WORDS, LEARNED_WORDS = 500, 20_000
#: Words whose ids are put together at once.
PLACED_WORDS = 1 << 18

#: A space that does not stand alone between two other characters; such texts are split more carefully.
_UNEVEN = r"^ | $|[\s\x0b\x1c-\x1f\x{85}\pZ] | [\s\x0b\x1c-\x1f\x{85}\pZ]"
_BREAK = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts without special tokens around them, exactly as the tokenizer file does.

    Words are kept in Arrow arrays, which take a tenth of the memory of Python strings.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Encode new words, many joined in one string, cut the ids by the places they come from, and number them."""
        words = new.to_pylist()
        alone = [w[:1] != " " or len(w) < 2 or w[1].isspace() or w[-1].isspace() for w in words]
        joined = [k for k, a in enumerate(alone) if not a]
        groups = [joined[k : k + JOINED_WORDS] for k in range(0, len(joined), JOINED_WORDS)]
        groups += [[k] for k, a in enumerate(alone) if a]
        found = self.tokenizer.encode_batch(["".join([words[k] for k in group]) for group in groups],
                                            add_special_tokens=False)
        sizes, parts = np.zeros(len(words), np.int64), []
        for group, encoding in zip(groups, found, strict=True):
            parts.append(np.array(encoding.ids, np.uint32))
            if len(group) == 1:
                sizes[group] = len(parts[-1])
            else:
                last = np.fromiter((end for _, end in encoding.offsets), np.int64, len(parts[-1]))
                ends = np.cumsum([len(words[k]) for k in group])
                sizes[group] = np.bincount(np.searchsorted(ends, last), minlength=len(group))
        order = np.array([k for group in groups for k in group], np.int64)
        places = np.empty(len(words), np.int64)
        places[order] = len(self.words) + np.arange(len(words))
        self.words = pa.concat_arrays([self.words, new.take(pa.array(order))])
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes[order])))
        self.ids = np.concatenate((self.ids, *parts))
        return places

    def _codes(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among the known ones, after learning the new ones."""
        found = pc.index_in(words, value_set=self.words)
        new, places = pc.is_null(found), pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if found.null_count:
            words = words.filter(new)
            places[places < 0] = np.concatenate([self._learn(words.slice(k, LEARNED_WORDS))
                                                 for k in range(0, len(words), LEARNED_WORDS)])
        return places.astype(np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and the last ends. Null counts as empty."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        pieces = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        words, offsets = pieces.flatten(), pieces.offsets.to_numpy().astype(np.int64)
        first, offsets = words.take(pa.array(offsets[:-1] - offsets[0])), offsets - offsets[0]
        careful = [_BREAK.split(text) for text in texts.filter(uneven).to_pylist()]
        coded = words.dictionary_encode()
        first = pa.concat_arrays([first, pa.array([head for head, *_ in careful], pa.string())]).dictionary_encode()
        rest = pa.array([w for _, *more in careful for w in more], pa.string()).dictionary_encode()
        spaced = pc.binary_join_element_wise("", pa.concat_arrays([coded.dictionary, rest.dictionary]), " ")
        distinct = pa.concat_arrays([spaced, first.dictionary]).dictionary_encode()
        known = self._codes(distinct.dictionary)[distinct.indices.to_numpy()]
        codes = known[coded.indices.to_numpy()]
        heads = known[len(spaced) + first.indices.to_numpy()]
        codes[offsets[:-1]] = heads[: len(texts)]
        if careful:
            parts, later = np.split(codes, offsets[1:-1]), known[len(coded.dictionary) + rest.indices.to_numpy()]
            ends = np.cumsum([0, *(len(words) - 1 for words in careful)])
            for k, at in enumerate(np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist()):
                parts[at] = np.concatenate((heads[len(texts) + k :][:1], later[ends[k] : ends[k + 1]]))
            codes, offsets = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        sizes = np.diff(self.starts).astype(np.int32)[codes]
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        ids = np.empty(ends[-1], np.uint32)
        for k in range(0, len(codes), PLACED_WORDS):
            some, size, end = (x[k : k + PLACED_WORDS] for x in (codes, sizes, ends))
            places = np.repeat(self.starts[some] - end[: len(some)], size) + np.arange(end[0], end[0] + size.sum())
            ids[end[0] : end[0] + len(places)] = self.ids[places]
        pa.default_memory_pool().release_unused()
        return ids, ends[offsets]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return Encoder(tokenizer_file)
