"""Find and remove documents that repeat passages of benchmark items.

A passage is a window of consecutive words of an item. Texts and windows are folded to the same form, lower-case
words between single spaces, and the windows are searched as byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.wu_manber import Search

WINDOW_WORDS = 10
#: Most bytes of benchmark text that are searched for at once; a larger benchmark is searched in several passes.
PASS_BYTES = 4 << 20
#: Bytes of documents folded and searched together in a task; a longer document is handled alone, and whole.
CHUNK_BYTES = 4 << 20

#: Bytes of words, with A-Z in lower case; every other byte becomes a space. UTF-8 never holds 0xFF, which stands
#: between documents.
_SPACE, _BETWEEN = 0x20, 0xFF
_FOLD = np.array([b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
                  else _SPACE for b in range(256)], np.uint8)


def folded(texts: list[bytes]) -> np.ndarray:
    """The words of all texts between single spaces, with a word of the byte 0xFF around every text."""
    marks = _FOLD[np.frombuffer(b" \xff ".join([b"", *texts, b""]), np.uint8)]
    keep = np.ones(len(marks), bool)
    keep[1:] = (marks[1:] != _SPACE) | (marks[:-1] != _SPACE)
    return marks[keep]


class Windows:
    """The distinct windows of a set of items and which items hold each."""

    def __init__(self, items: list[tuple[int, str]], window_words: int):
        holders: dict[bytes, set[int]] = {}
        for item, text in items:
            words = folded([text.encode("utf-8", "surrogatepass")]).tobytes().split()[1:-1]
            for k in range(max(1, len(words) - window_words + 1) if words else 0):
                holders.setdefault(b" %b " % b" ".join(words[k : k + window_words]), set()).add(item)
        self.items = [sorted(ids) for ids in holders.values()]
        self.words = np.array([window.count(b" ") - 1 for window in holders], np.int64)
        self.search = Search(list(holders)) if holders else None

    def found(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], list[int]]]:
        """For each text: its number of words, the runs (first word, last word) inside windows, and the items."""
        stream = folded(texts)
        spaces = np.flatnonzero(stream == _SPACE)
        between = np.flatnonzero(stream[spaces[:-1] + 1] == _BETWEEN)
        starts, windows = self.search(stream.tobytes()) if self.search else (np.empty(0, np.int64),) * 2
        first = np.searchsorted(spaces, starts)
        edges = np.zeros(len(spaces) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + self.words[windows], -1)
        inside = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
        begins, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
        order = np.argsort(first, kind="stable")
        first, windows = first[order], windows[order]
        for a, b in pairwise(between.tolist()):
            runs = slice(*np.searchsorted(begins, (a, b)))
            hits = windows[slice(*np.searchsorted(first, (a, b)))]
            items = {item for window in np.unique(hits).tolist() for item in self.items[window]}
            yield b - a - 1, list(zip((begins[runs] - a - 1).tolist(), (ends[runs] - a - 2).tolist(), strict=True)), \
                sorted(items)


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        value = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(value) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(value)
        size += len(value)
    if chunk:
        yield chunk


def _passes(benchmark: DataFrame, window_words: int, pass_bytes: int) -> Iterator[Windows]:
    """The windows of the benchmark, a bounded part at a time."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = max(1, -(-total // pass_bytes))
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield Windows([tuple(row) for row in part.collect()], window_words)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row (doc_id, n_words, runs, items) per document.

    `runs` lists the word ranges (first, last) of the document that lie inside any window of `benchmark`, and
    `items` the item_ids whose windows occur. An item with fewer words than a window is one window. A null text has
    no words; items without an id or without words are never found. Other columns are ignored.
    """
    schema = "row bigint, doc_id bigint, n_words bigint, runs array<struct<first:bigint,last:bigint>>, items array<bigint>"
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                        F.col("text").cast("string"))
    arrow = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                       ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                       ("items", pa.list_(pa.int64()))])

    def scan(windows: Windows) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [row for chunk in _chunks(batch.column(2)) for row in shared.value.found(chunk)]
                counts, runs, items = zip(*found, strict=True) if found else ((), (), ())
                runs = [[{"first": a, "last": b} for a, b in run] for run in runs]
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                       pa.array(runs, arrow.field("runs").type),
                                       pa.array(items, arrow.field("items").type)], schema=arrow)

        return texts.mapInArrow(searched, schema)

    scans = [scan(windows) for windows in _passes(benchmark, window_words, pass_bytes)]
    found = reduce(DataFrame.union, scans)
    if len(scans) > 1:
        found = found.groupBy("row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("runs")).alias("runs"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return found.drop("row")


def words_hit(runs: str = "runs") -> Column:
    """The number of words inside any of the runs, which may overlap."""
    words = F.flatten(F.transform(runs, lambda run: F.sequence(run["first"], run["last"])))
    return F.size(F.array_distinct(words)).cast("bigint")


def without_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                          pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns, in one scan without a shuffle."""
    for windows in _passes(benchmark, window_words, pass_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                keep = [not items for chunk in _chunks(texts) for _, _, items in shared.value.found(chunk)]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
