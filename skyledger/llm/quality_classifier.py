"""A quality classifier on document statistics: boosted trees learn how well-labelled texts look.

The trees see only numbers measured on the whole text (letter case, symbols, repeated words and lines, word
lengths), never its language, source or id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import boosted_trees
from skyledger.llm.boosted_trees import BoostedTrees

#: Most labelled documents that the trees are fitted on; every document is scored.
TRAINING_DOCUMENTS = 20_000
MIN_SCORE = 0.3

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",", b"!?", b"|",
          b"#*$%&<>", b"()[]{}/\\=+_@", b"\n", bytes(range(0x80, 0x100))]
_KIND_OF_BYTE = np.array([[b in kind for kind in _KINDS] for b in range(256)], float)


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text; all are 0 for a null or empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    count, size = max(1, len(words)), max(1, len(raw))
    often, pairs = Counter(words), set(zip(words, words[1:], strict=False))
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND_OF_BYTE / size
    return [
        *kinds.tolist(), len(words), sum(map(len, words)) / count, max(map(len, words), default=0),
        len(often) / count, max(often.values(), default=0) / count, len(pairs) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count, len(lines), len(set(lines)) / max(1, len(lines)),
        max(map(len, lines), default=0), sum(w[:1].isupper() for w in words) / count,
    ]


def _measured(texts: pa.Array) -> np.ndarray:
    width = len(statistics(None))
    return np.array([statistics(text.as_py()) for text in texts], float).reshape(-1, width)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Fit the trees on at most `documents` labelled rows that are not held out, picked by a hash of the id."""
    known = labels.where("doc_id is not null and quality is not null").where(~held_out())
    picked = known.select("doc_id", F.col("quality").cast("double").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pa.array(_measured(batch.column(1)).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), batch.column(2), numbers], ["doc_id", "label", "numbers"])

    rows = texts.select("doc_id", "text", "label").mapInArrow(
        measured, "doc_id bigint, label double, numbers array<double>").limit(documents).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    numbers = np.stack(rows["numbers"]) if len(rows) else np.empty((0, len(statistics(None))))
    return boosted_trees.fit(numbers, rows["label"].to_numpy())


def scores(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """One row (doc_id, score) per document: the probability that the document is a good one.

    Null and empty texts are scored like any other. Other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trees.predict(_measured(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id bigint, score double")


def good_documents(docs: DataFrame, trees: BoostedTrees, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents with at least the given score, with all their columns, in one scan without a shuffle."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trees.predict(_measured(batch.column(batch.schema.get_field_index("text"))))
            yield batch.filter(pa.array(found >= min_score))

    return docs.mapInArrow(good, docs.schema)
