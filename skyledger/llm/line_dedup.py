"""Remove lines that an earlier document, or an earlier place of the same one, already holds.

Lines are compared by a 128-bit hash of their words in lower case. Of equal lines the one in the document with the
smallest doc_id stays. What is removed is listed with its place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: By default, shorter lines (headings, single words, braces) are left alone wherever they repeat.
LEAST_WORDS = 10


def line_hashes(text: str, separator: str = "\n", least_words: int = LEAST_WORDS) -> dict[int, tuple[int, int]]:
    """For the first place of each long enough line in a text: its number and the two halves of its hash."""
    found: dict[bytes, int] = {}
    for number, line in enumerate(text.split(separator)):
        words = line.lower().split()
        if len(words) >= least_words:
            found.setdefault(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")), number)
    return {number: tuple(np.frombuffer(digest, "<i8").tolist()) for digest, number in found.items()}


def without_lines(text: str, remove: set[int], separator: str = "\n",
                  least_words: int = LEAST_WORDS) -> tuple[str, list[dict[str, int]]]:
    """The text without some lines and without the repeats inside it, and (start, length) of what went."""
    first = line_hashes(text, separator, least_words)
    kept, gone, at = [], [], 0
    for number, line in enumerate(text.split(separator)):
        if number in remove or (number not in first and len(line.split()) >= least_words):
            gone.append({"start": at, "length": len(line)})
        else:
            kept.append(line)
        at += len(line) + len(separator)
    return separator.join(kept), gone


def repeated_lines(docs: DataFrame, separator: str = "\n", least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, lines): the numbers of the lines that a document with a smaller doc_id holds too."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, number, *halves) for doc_id, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)
                    for number, halves in line_hashes(text, separator, least_words).items()]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([pa.array(column) for column in columns], ["doc_id", "line", "h1", "h2"])

    lines = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id bigint, line bigint, h1 bigint, h2 bigint")
    first = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = lines.join(first.where("last > first"), ["h1", "h2"]).where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, separator: str = "\n", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row (doc_id, text, removed) per document: what stays, and (start, length) of each line that went.

    Places count characters of the original text. With another `separator`, such as an empty line, whole paragraphs
    are compared. A null text stays null with nothing removed. Rows without doc_id are not compared with others, only
    cleared of their own repeats; rows that share a doc_id must be copies. Other columns are ignored.
    """
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            texts, gone = [], []
            for text, lines in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                left, removed = (None, []) if text is None else without_lines(text, set(lines or ()), separator, least_words)
                texts.append(left)
                gone.append(removed)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(gone, spans)],
                                  ["doc_id", "text", "removed"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.join(repeated_lines(docs, separator, least_words), "doc_id", "left").select(
        "doc_id", "text", "lines").mapInArrow(
        edited, "doc_id bigint, text string, removed array<struct<start:bigint,length:bigint>>")
