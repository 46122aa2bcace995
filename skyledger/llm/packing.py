"""Pack tokenised examples into sequences of a fixed length under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that bear loss. Each placement takes the
example whose needs have the largest dot product with the room that is left. What no whole example fits is filled
with the beginning of one; the rest of it is placed later.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.encoding import encoder
from skyledger.llm.token_files import with_end

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 256
#: Examples that wait in a task to be chosen from.
WAITING = 1024
#: Room for fewer tokens than this is left empty, so that no tiny pieces are cut.
LEAST_CUT = 16

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


class Limits(NamedTuple):
    """The most that one sequence holds; tokens that bear loss are not limited by default."""

    tokens: int = SEQUENCE_TOKENS
    segments: int = SEQUENCE_SEGMENTS
    loss_tokens: int = SEQUENCE_TOKENS


class Piece(NamedTuple):
    """Consecutive tokens of a document; `loss` counts the loss-bearing ones up to each place, or is None for all."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    loss: np.ndarray | None
    doc_tokens: int

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) if self.loss is None else int(self.loss[-1] - self.loss[0])

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece | None, Piece | None]:
        """The longest beginning within both limits, and the rest."""
        if self.loss is None:
            size = min(tokens, loss_tokens, len(self.ids))
        else:
            size = min(tokens, int(np.searchsorted(self.loss, self.loss[0] + loss_tokens, side="right")) - 1)
        size = min(size, len(self.ids))
        head = self._replace(ids=self.ids[:size], loss=None if self.loss is None else self.loss[: size + 1])
        rest = self._replace(start=self.start + size, ids=self.ids[size:],
                             loss=None if self.loss is None else self.loss[size:])
        return head if size else None, rest if len(rest.ids) else None


class Packer:
    """Packs a stream of pieces, with a bounded number of them waiting."""

    def __init__(self, limits: Limits = Limits(), waiting: int = WAITING):
        if min(limits) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits, self.most = limits, waiting
        self.needs, self.held = np.zeros((waiting + 1, 3)), []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document in; yields the sequences that are ready."""
        rest: Piece | None = piece
        while rest is not None and (rest.needs()[0] >= self.limits.tokens or rest.needs()[2] > self.limits.loss_tokens):
            head, rest = rest.cut(self.limits.tokens, self.limits.loss_tokens)
            if len(head.ids) == self.limits.tokens:
                yield [head]
            else:
                yield from self._wait(head)
        if rest is not None:
            yield from self._wait(rest)

    def end(self) -> Iterator[list[Piece]]:
        """The sequences of everything that still waits."""
        while self.held:
            yield self._sequence()

    def _wait(self, piece: Piece) -> Iterator[list[Piece]]:
        self._hold(piece)
        while len(self.held) >= self.most:
            yield self._sequence()

    def _hold(self, piece: Piece) -> None:
        self.needs[len(self.held)] = piece.needs()
        self.held.append(piece._replace(ids=piece.ids.copy()))  # a slice would keep the ids of its whole batch

    def _take(self, at: int) -> Piece:
        piece, last = self.held[at], self.held.pop()
        if at < len(self.held):
            self.held[at], self.needs[at] = last, self.needs[len(self.held)]
        return piece

    def _sequence(self) -> list[Piece]:
        room, chosen, scale = np.array(self.limits, float), [], 1 / np.array(self.limits, float) ** 2
        while self.held and room[0] and room[1]:
            needs = self.needs[: len(self.held)]
            fits = (needs <= room).all(axis=1)
            if fits.any():
                piece = self._take(int(np.where(fits, needs @ (room * scale), -1).argmax()))
            elif room[0] >= LEAST_CUT:
                whole = self._take(int(needs[:, 0].argmax()))
                piece, rest = whole.cut(int(room[0]), int(room[2]))
                if rest is not None:
                    self._hold(rest)
                if piece is None:
                    break
            else:
                break
            chosen.append(piece)
            room -= piece.needs()
        return chosen


def _rows(sequences: Iterator[list[Piece]], part: int) -> Iterator[pa.RecordBatch]:
    """One row for each piece; the number of the partition stands in the upper bits of the sequence ids."""
    rows: list[tuple] = []
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for number, pieces in enumerate(sequences):
        offset = 0
        for piece in pieces:
            rows.append((piece.doc_id, piece.start, len(piece.ids), piece.ids.astype("<u4").tobytes(),
                         piece.doc_tokens, part << 33 | number, offset))
            offset += len(piece.ids)
        if len(rows) >= 4096:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """One row for each piece of each document: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    Every text is encoded whole, with `end_id` after it, and each token lies in exactly one piece. `start` counts the
    document's tokens before the piece, `offset` those before it in its sequence; `ids` are little-endian unsigned
    32-bit numbers. Every token bears loss. A null text counts as empty. Texts are packed where they are read, so
    nothing is shuffled, and the sequences of a task depend only on the rows it reads. Other columns are ignored.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sequences() -> Iterator[list[Piece]]:
            packer = Packer(limits)
            for batch in batches:
                ids, bounds = with_end(*encoder(tokenizer_file)(batch.column(1)), end_id)
                for k, doc_id in enumerate(batch.column(0).to_pylist()):
                    own = ids[bounds[k] : bounds[k + 1]]
                    yield from packer.add(Piece(doc_id, 0, own, None, len(own)))
            yield from packer.end()

        yield from _rows(sequences(), TaskContext.get().partitionId())

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(packed, PIECES)


def pack_examples(examples: DataFrame, limits: Limits) -> DataFrame:
    """Pack tokenised instruction data; the result has the columns of `pack_documents`.

    `examples` has doc_id, ids (array<int>) and bears_loss (array<boolean>, as long as ids; null: every token does).
    An example without ids gives no piece.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sequences() -> Iterator[list[Piece]]:
            packer = Packer(limits)
            for batch in batches:
                for doc_id, ids, bears in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if ids:
                        loss = None if bears is None else np.cumsum([0, *map(bool, bears)])
                        yield from packer.add(Piece(doc_id, 0, np.array(ids, np.uint32), loss, len(ids)))
            yield from packer.end()

        yield from _rows(sequences(), TaskContext.get().partitionId())

    return examples.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<bigint>"),
                           F.col("bears_loss").cast("array<boolean>")).mapInArrow(packed, PIECES)
