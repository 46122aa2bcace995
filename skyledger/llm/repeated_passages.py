"""Remove passages that an earlier document, or an earlier place of the same one, already holds.

Texts are cut into units of some words. A word ends a unit because of its own letters, so a passage is cut alike wherever
it stands, also inside a line that differs elsewhere. Units are compared by a 64-bit hash of their words in lower case,
and of equal ones that in the document with the smallest doc_id stays. Only runs of repeated units go: a phrase
that many texts share is left alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a unit; one word in CUT ends a unit that is long enough.
LEAST_WORDS, MOST_WORDS, CUT = 4, 32, 4
#: Fewest words of a run of repeated units that is removed.
LEAST_RUN = 15
#: A unit with more than this share of all units is looked up where it is read, as its rows would crowd one task.
HOT_SHARE = 1e-3


class _Ends(dict[str, bool]):
    """Whether a word may end a unit."""

    def __missing__(self, word: str) -> bool:
        if len(self) > 500_000:
            self.clear()
        self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % CUT == 0
        return self[word]


_ends = _Ends()


def units(text: str) -> list[tuple[int, int]]:
    """(words before its end, hash) of every unit of a text."""
    words, found, start = text.lower().split(), [], 0
    ends = [k for k, word in enumerate(words, 1) if _ends[word]]
    for end in [*ends, len(words)]:
        while end - start > MOST_WORDS:
            found.append(start := start + MOST_WORDS)
        if end - start >= LEAST_WORDS or start < end == len(words):
            found.append(start := end)
    return [(end, xxhash.xxh3_64_intdigest(" ".join(words[a:end]).encode("utf-8", "surrogatepass")) - (1 << 63))
            for a, end in zip([0, *found], found, strict=False)]


def without_passages(text: str, repeated: set[int], least_run: int = LEAST_RUN) -> tuple[str, list[dict[str, int]]]:
    """The text without its longer runs of repeated units, given by number, and (start, length) of what went.

    Units that stand earlier in the same text count as repeated too. The white space after a passage goes with it.
    """
    seen, marked, before = set(), [], 0
    for number, (end, digest) in enumerate(units(text)):
        marked.append((before, end, number in repeated or digest in seen))
        seen.add(digest)
        before = end
    runs = [list(run) for again, run in groupby(marked, key=lambda unit: unit[2]) if again]
    runs = [(run[0][0], run[-1][1]) for run in runs if run[-1][1] - run[0][0] >= least_run]
    if not runs:
        return text, []
    starts = [*(word.start() for word in re.finditer(r"\S+", text)), len(text)]
    spans = [(starts[first], starts[end]) for first, end in runs]
    kept = [text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)], strict=True)]
    return "".join(kept), [{"start": start, "length": end - start} for start, end in spans]


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, units): the numbers of the units that a document with a smaller doc_id holds too."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [[digest for _, digest in units(text)] for text in batch.column(1).to_pylist()]
            sizes = np.array([len(some) for some in digests], np.int64)
            numbers = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.record_batch([pa.array(np.repeat(batch.column(0).to_numpy(), sizes)), pa.array(numbers, pa.int32()),
                                   pa.array(chain.from_iterable(digests), pa.int64())], ["doc_id", "unit", "digest"])

    found = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id bigint, unit int, digest bigint")
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    first = first.where("last > first").select("digest", "first", "n").checkpoint()
    # A share of the repeats, which are at most all units, so the number of hot ones is bounded.
    hot = first.where(F.col("n") > HOT_SHARE * (first.agg(F.sum("n")).first()[0] or 0)).select(
        F.col("digest").alias("hot_digest"), F.col("first").alias("hot_first"))
    known = found.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left")
    spread = F.when(F.col("hot_first").isNotNull(), F.xxhash64("doc_id", "unit")).otherwise(F.lit(0)).alias("spread")
    cold = first.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left_anti").select(
        "digest", F.lit(0).cast("bigint").alias("spread"), "first")
    later = known.select("doc_id", "unit", "digest", spread, "hot_first").join(cold, ["digest", "spread"], "left").where(
        F.col("doc_id") > F.coalesce("hot_first", "first"))
    return later.groupBy("doc_id").agg(F.collect_set("unit").alias("units"))


def without_repeated_passages(docs: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """One row (doc_id, text, removed) per document: what stays, and (start, length) of each passage that went.

    Places count characters of the original text. A null text stays null with nothing removed. Rows without doc_id are
    not compared with others, only cleared of their own repeats; rows that share a doc_id must be copies. Other columns
    are ignored.
    """
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            texts, gone = [], []
            for text, repeated in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                left, removed = (None, []) if text is None else without_passages(text, set(repeated or ()), least_run)
                texts.append(left)
                gone.append(removed)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(gone, spans)],
                                  ["doc_id", "text", "removed"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.join(repeated_units(docs), "doc_id", "left").select("doc_id", "text", "units").mapInArrow(
        edited, "doc_id bigint, text string, removed array<struct<start:bigint,length:bigint>>")
