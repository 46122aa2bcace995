"""Write the token ids of a corpus as binary files and read them back.

A file holds the ids of consecutive documents in a row, two bytes each where the vocabulary allows, and two
Elias-Fano lists: the documents' ids and the places where their tokens end. Files follow each other in ascending
order of doc_id.

Layout: 8 bytes `TOKIDS01`; five unsigned 64-bit numbers, little-endian (bytes of an id, tokens, documents without
doc_id, smallest doc_id as two's complement, bytes of the lists); the lists; the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import storage
from skyledger.llm.elias_fano import EliasFano
from skyledger.llm.encoding import encoder

MAGIC = b"TOKIDS01"
#: A file is closed once it holds this many tokens, which bounds what a task keeps in memory.
FILE_TOKENS = 32 << 20
#: Tokens handed over at once when files are read.
READ_TOKENS = 4 << 20


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts in a row with an end id after each text, and where each text then begins and the last ends."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def file_bytes(doc_ids: list[int | None], tokens: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The head of a file and its token ids in the narrowest type. Documents without a doc_id come first."""
    named = np.array([i for i in doc_ids if i is not None], np.int64)
    least = int(named[0]) if len(named) else 0
    lists = EliasFano.of((named - least).view(np.uint64)).to_bytes() + EliasFano.of(ends).to_bytes()
    wide = len(tokens) and int(tokens.max()) >= 1 << 16
    head = np.array([4 if wide else 2, len(tokens), len(doc_ids) - len(named), least & (1 << 64) - 1, len(lists)], "<u8")
    return MAGIC + head.tobytes() + lists, tokens.astype("<u4" if wide else "<u2")


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all documents, with `end_id` after each, into files in `folder`; returns one row for each file.

    The rows (file, part, number, tokens) are the files in order of part and number. A null text counts as empty.
    Documents without doc_id come first; documents that share one keep no particular order. Other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange(
        F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"), "text")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        names, parts, ends, total = [], [], [], 0

        def closed() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:04d}.bin"
            head, tokens = file_bytes(names, np.concatenate(parts), np.concatenate(ends))
            draft = storage.Draft(folder)
            draft.out.write(head)
            draft.out.write(tokens)
            draft.commit(name)
            return pa.record_batch([[name], [part], [number], [total]], ["file", "part", "number", "tokens"])

        for batch in batches:
            ids, bounds = with_end(*encoder(tokenizer_file)(batch.column(1)), end_id)
            names += batch.column(0).to_pylist()
            parts.append(ids)
            ends.append(bounds[1:] + total)
            total += len(ids)
            if total >= file_tokens:
                yield closed()
                number, names, parts, ends, total = number + 1, [], [], [], 0
        if names:
            yield closed()

    return ordered.mapInArrow(written, "file string, part bigint, number bigint, tokens bigint")


def read(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row (doc_id, start, ids) per document in the files.

    `start` counts the tokens of all documents before it in the corpus; `ids` are its token ids as little-endian
    unsigned 32-bit numbers. The driver handles one row for each file.
    """
    rows = sorted((r["part"], r["number"], r["file"], r["tokens"]) for r in files.collect())
    starts = np.cumsum([0, *(row[3] for row in rows)]).tolist()
    listed = spark.createDataFrame([(row[2], start) for row, start in zip(rows, starts, strict=False)],
                                   "file string, start bigint")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                files, path = storage.opened(f"{folder}/{name}")
                with files.open_input_file(path) as source:
                    yield from documents(source.read(), start)

    return listed.repartition(max(1, len(rows)), "file").mapInArrow(opened, "doc_id bigint, start bigint, ids binary")


def documents(data: bytes, start: int = 0) -> Iterator[pa.RecordBatch]:
    """The documents of one file, in order, some million tokens at a time."""
    if data[:8] != MAGIC:
        raise ValueError("not a file of token ids")
    width, tokens, unnamed, least, lists = np.frombuffer(data, "<u8", 5, 8).tolist()
    named, at = EliasFano.from_bytes(data, 48)
    ends, _ = EliasFano.from_bytes(data, at)
    ids = np.frombuffer(data, f"<u{width}", tokens, 48 + lists)
    first = 0
    while first < ends.count:
        begin = int(ends.select([first - 1])[0]) if first else 0
        some = np.arange(first, min(first + 10_000, ends.count))
        stops = ends.select(some).astype(np.int64)
        some = some[: max(1, int(np.searchsorted(stops, begin + READ_TOKENS, side="right")))]
        stops = stops[: len(some)]
        begins = np.concatenate(([begin], stops[:-1]))
        doc_ids = [None] * int((some < unnamed).sum())
        known = named.select(some[some >= unnamed] - unnamed) + np.uint64(least)
        raw = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
        yield pa.record_batch([pa.array(doc_ids + known.view(np.int64).tolist(), pa.int64()), pa.array(start + begins),
                               pa.array(raw, pa.binary())], ["doc_id", "start", "ids"])
        first += len(some)
