"""Align the tokens of two tokenizers that cut the same texts differently.

Tokens that share bytes belong together. Every token points to the farthest-right token that it overlaps; doubling these
steps leads each one to the last token of its group. Both tokenizers begin anew at a space between two other characters,
so texts are cut there and each distinct piece is encoded and aligned once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

#: Bytes of text that are aligned together.
BATCH_BYTES = 4 << 20
#: Pieces of text that are encoded together, and characters above which a text is a long one.
JOINED, LONG = 200, 50_000
#: Most id pairs whose counts are sent to every executor, 17 bytes each; the counts of rarer pairs are joined.
SENT_PAIRS = 1 << 20

#: How the byte-level tokenizer splits texts.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BREAK = re.compile(r"(?<=\S) (?=\S)")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive stretches of `values` that stop at `ends`."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[np.concatenate(([0], ends))])


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)


class Groups(NamedTuple):
    """What the tokens of some pieces of text have in common; `right` tells which pieces both tokenizers spell out."""

    right: np.ndarray
    a: np.ndarray
    b: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    written: pa.Array
    pairs: np.ndarray


def group_ends(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the last token of B in its group. Both cover the same bytes without gaps."""
    a_to_b = np.searchsorted(start_b, end_a, "left") - 1
    b_to_a = np.searchsorted(start_a, end_b, "left") - 1
    tokens = np.arange(len(end_b))
    after = np.concatenate((np.where(end_a[b_to_a] > end_b, len(end_b) + b_to_a, tokens), a_to_b))
    while not np.array_equal(further := after[after], after):
        after = further
    return after[len(end_b) :], after[: len(end_b)]


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model (B), both without special tokens.

    The ids of A must follow the order of its merges and its texts be split by PATTERN. tiktoken then finds the same ids
    as the tokenizer's own library in a fifth of the time; it cannot read very long runs of spaces, so long texts take
    the slower way.
    """

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(byte): byte for byte in plain}
        letters |= {chr(256 + k): byte for k, byte in enumerate(sorted(set(range(256)) - set(plain)))}
        special = self.a.get_added_tokens_decoder()
        spelled = [b"" if k in special else bytes(letters[c] for c in self.a.id_to_token(k))
                   for k in range(self.a.get_vocab_size())]
        self.quick = Encoding("plain", pat_str=PATTERN, special_tokens={},
                              mergeable_ranks={token: k for k, token in enumerate(spelled) if token})
        self.a_bytes = pa.array(spelled, pa.binary())
        self.b_bytes = pa.array([
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))], pa.binary())
        self.a_names, self.b_names = (pa.array(map(str, range(len(spelled)))) for spelled in (self.a_bytes, self.b_bytes))

    def _encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids of both tokenizers for each text with a space before it, and whether both spell it."""
        a = [self.quick.encode_ordinary(f" {text}") if len(text) <= LONG else
             self.a.encode(f" {text}", add_special_tokens=False).ids for text in texts]
        b, right = self.b.encode(texts, num_threads=1), np.ones(len(texts), bool)
        plain = pa.array([f" {text}".encode() for text in texts], pa.binary())
        for found, spelled in ((a, self.a_bytes), (b, self.b_bytes)):
            ids = pa.array(np.fromiter(chain.from_iterable(found), np.int64))
            joined = pc.binary_join(_lists(spelled.take(ids), np.cumsum([len(some) for some in found], dtype=np.int64)), b"")
            right &= pc.equal(joined, plain).to_numpy(zero_copy_only=False)
        return a, b, right

    def __call__(self, pieces: list[str]) -> Groups:
        """Align pieces of text, each with a space before it. Many are joined, and those of a faulty text taken alone.

        So are pieces with white space at an end, which would run into the space between two pieces.
        """
        right = np.ones(len(pieces), bool)
        spaced = np.flatnonzero([piece[:1].isspace() or piece[-1:].isspace() for piece in pieces])
        cuts = np.unique(np.concatenate((np.arange(0, len(pieces), JOINED), spaced, spaced + 1, [len(pieces)]))).tolist()
        parts = [slice(*ends) for ends in pairwise(cuts)]
        a, b, fine = self._encoded([" ".join(pieces[part]) for part in parts])
        for k in np.flatnonzero(~fine).tolist():
            part = parts[k]
            alone = self._encoded(pieces[part])
            right[part] = alone[2]
            a[k], b[k] = (list(chain.from_iterable(compress(some, alone[2]))) for some in alone[:2])
        a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (a, b))
        sizes_a, sizes_b = (pc.binary_length(spelled).to_numpy().astype(np.int64)[ids]
                            for spelled, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        end_a, end_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        start_a, start_b = end_a - sizes_a, end_b - sizes_b
        last = np.cumsum((pc.binary_length(pa.array(pieces, pa.string())).to_numpy().astype(np.int64) + 1) * right)
        last_a, last_b = group_ends(start_a, end_a, start_b, end_b)
        ends = np.flatnonzero(last_b == np.arange(len(b)))
        until_a, until_b, until_group = (np.searchsorted(places, last, "right") for places in (end_a, end_b, end_b[ends]))
        sides = [pc.binary_join(_lists(names.take(pa.array(ids)), np.searchsorted(group, ends, "right")), ",")
                 for names, ids, group in ((self.a_names, a, last_a), (self.b_names, b, last_b))]
        written = pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), until_group), ";")
        first = np.searchsorted(end_b, start_a, "right")
        links = np.searchsorted(start_b, end_a, "left") - first
        linked = np.arange(links.sum()) + np.repeat(first - np.cumsum(links) + links, links)
        n_a, n_b, groups = (np.diff(until, prepend=0) for until in (until_a, until_b, until_group))
        return Groups(right, n_a, n_b, groups, _sums(links, until_a), written, np.repeat(a, links) << 32 | b[linked])


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """The aligner of this Python worker."""
    return Aligner(a_file, b_file)


class Batch(NamedTuple):
    """Some rows of documents, the distinct pieces of their texts aligned, and which pieces each row has."""

    rows: pa.RecordBatch
    found: Groups
    pieces: np.ndarray
    ends: np.ndarray
    right: np.ndarray


def _batches(batches: Iterator[pa.RecordBatch], align: Aligner) -> Iterator[Batch]:
    """Rows of at most BATCH_BYTES of text, or one longer text, at a time; `text` is the second column."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            rows = batch.slice(start, end - start)
            cut = [_BREAK.split(text) if text else [] for text in rows.column(1).to_pylist()]
            ends = np.cumsum([len(pieces) for pieces in cut])
            coded = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
            found, pieces = align(coded.dictionary.to_pylist()), coded.indices.to_numpy()
            right = (_sums(~found.right[pieces], ends) == 0) & (np.diff(ends, prepend=0) > 0)
            yield Batch(rows, found, pieces, ends, right)


def pair_counts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(pair, n, best): how often tokens of two ids overlap in the corpus, and whether the id of B overlaps none more.

    The id of A stands in the upper half of `pair`.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, aligner(a_file, b_file)):
            uses = np.bincount(batch.pieces[np.repeat(batch.right, np.diff(batch.ends, prepend=0))],
                               minlength=len(batch.found.right))
            pairs, places = np.unique(batch.found.pairs, return_inverse=True)
            n = np.bincount(places, np.repeat(uses, batch.found.links), len(pairs)).astype(np.int64)
            yield pa.record_batch([pairs[n > 0], n[n > 0]], ["pair", "n"])

    found = docs.select(F.lit(0), F.col("text").cast("string")).mapInArrow(counted, "pair bigint, n bigint")
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    return found.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("best", F.col("n") == most)


def _frequent(counts: DataFrame, most: int) -> tuple[int, bool]:
    """The least count of the pairs to send, at most `most` of them, and whether others remain."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    least, sent = 64, 0
    while least and sent + sizes.get(least - 1, 0) <= most:
        least -= 1
        sent += sizes.get(least, 0)
    return 1 << least, least > 0


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def alignment(docs: DataFrame, a_file: str, b_file: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """One row per document: tokens, groups, overlapping pairs, and how usual these pairs are in the corpus.

    n_a and n_b count tokens, n_links overlapping pairs of them. count_sum adds up how often the corpus has the two ids
    of each such pair; n_best counts the pairs whose id of B overlaps no other id more often. `groups` lists the ids of
    the groups in order, as in `a1,a2|b1;a3|b2,b3`. Both files are read without special tokens; a text is encoded with a space before it.

    Null and empty texts have no tokens, nor have texts that either tokenizer does not give back byte for byte. Rows may
    repeat; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("hash"))
    counts = pair_counts(texts, a_file, b_file).checkpoint()
    least, others = _frequent(counts, sent_pairs)
    known = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast([known.column(k).to_numpy() for k in range(3)])

    def looked_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of pairs and whether they are best, 0 for those not sent, and which were not."""
        listed, n, best = sent.value
        if not len(listed):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool), np.ones(len(pairs), bool)
        places = np.minimum(np.searchsorted(listed, pairs), len(listed) - 1)
        hit = listed[places] == pairs
        return n[places] * hit, best[places] & hit, ~hit

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, pieces, ends, right in _batches(batches, aligner(a_file, b_file)):
            n, best, _ = looked_up(found.pairs)
            last = np.cumsum(found.links)
            per_piece = (found.a, found.b, found.groups, found.links, _sums(best, last), _sums(n, last))
            written = pc.binary_join(_lists(found.written.take(pa.array(pieces)), ends), ";")
            yield pa.record_batch([rows.column(0), rows.column(2), *(_sums(each[pieces], ends) * right for each in per_piece),
                                   pc.if_else(pa.array(right), written, "")], ["doc_id", "hash", *COLUMNS, "groups"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, pieces, ends, right in _batches(batches, aligner(a_file, b_file)):
            absent = looked_up(found.pairs)[2]
            missing, last = found.pairs[absent], np.cumsum(_sums(absent, np.cumsum(found.links)))
            sizes = np.diff(last, prepend=0)[pieces] * np.repeat(right, np.diff(ends, prepend=0))
            places = np.arange(sizes.sum()) + np.repeat(last[pieces] - np.diff(last, prepend=0)[pieces] - np.cumsum(sizes) + sizes, sizes)
            row = pa.array(np.repeat(np.arange(rows.num_rows), _sums(sizes, ends)))
            yield pa.record_batch([rows.column(0).take(row), rows.column(2).take(row), missing[places]],
                                  ["doc_id", "hash", "pair"])

    schema = f"doc_id bigint, hash bigint, {', '.join(f'{name} bigint' for name in COLUMNS)}, groups string"
    result = texts.mapInArrow(aligned, schema)
    if others:
        single = texts.dropDuplicates(["doc_id", "hash"])
        more = single.mapInArrow(rare, "doc_id bigint, hash bigint, pair bigint").join(
            counts.where(F.col("n") < least), "pair").groupBy("doc_id", "hash").agg(
            F.sum("n").alias("more_n"), F.count_if("best").alias("more_best"))
        same = result["doc_id"].eqNullSafe(more["doc_id"]) & (result["hash"] == more["hash"])
        result = result.join(more, same, "left").select(
            result["doc_id"], *COLUMNS[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_n", F.lit(0))).alias("count_sum"), "groups")
    return result.select("doc_id", *COLUMNS, "groups")
