"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits are linked.

The search is exact. Distinct fingerprints are dealt into tiles by the population counts of their four 16-bit
parts. Two fingerprints within a radius of r bits have counts that differ by at most r in total, so a tile is
compared only with the tiles inside that distance and every other pair of tiles is skipped. Tiles are compared
with numpy: exclusive-or, then a bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Parts of a fingerprint whose population counts place it: 4 parts of 16 bits give at most 17 ** 4 classes.
PARTS, PART_BITS = 4, 16
#: Most fingerprints in a tile; larger classes are split into several tiles.
TILE_ROWS = 8192
#: Comparisons made at once in one numpy call, which bounds the memory of a comparison.
BLOCK = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if it is set in over half of the hashes of the word shingles.

    A text shorter than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), BLOCK // 16):
        bits = np.unpackbits(hashes[k : k + BLOCK // 16].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, fingerprint bigint, text_hash) per document; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(text.as_py(), shingle_words) for text in batch.column(1))
            values = np.fromiter(found, "<u8", batch.num_rows).view("<i8")
            yield pa.record_batch([batch.column(0), pa.array(values), batch.column(2)], ["doc_id", "fingerprint", "text_hash"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text")).mapInArrow(
        hashed, "doc_id bigint, fingerprint bigint, text_hash bigint")


def _classes(values: np.ndarray) -> np.ndarray:
    """The population counts of the parts of each fingerprint, as digits of one number."""
    mask, code = np.uint64((1 << PART_BITS) - 1), np.zeros(len(values), np.int64)
    for part in range(PARTS):
        code = code * (PART_BITS + 1) + np.bitwise_count((values >> np.uint64(part * PART_BITS)) & mask)
    return code


def _neighbours(tiles: dict[int, int], radius: int) -> dict[int, list[int]]:
    """For each class, the classes that its fingerprints visit: itself and one side of those within the radius."""
    base = PART_BITS + 1
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    out = {}
    for code in tiles:
        digits = [code // base**k % base for k in reversed(range(PARTS))]
        moved = ([d + s for d, s in zip(digits, step, strict=True)] for step in steps)
        codes = (sum(d * base**k for d, k in zip(m, reversed(range(PARTS)), strict=True))
                 for m in moved if all(0 <= d < base for d in m))
        out[code] = [c for c in codes if c in tiles]
    return out


def link_forest(own: np.ndarray, visitors: np.ndarray, radius: int) -> np.ndarray:
    """For own fingerprints followed by visitors, the first index that each is linked to through own ones.

    Own fingerprints are compared with each other and with every visitor; visitors not with each other. Linked
    groups come back as a forest, so a large group of near copies costs one link for each member, not each pair.
    """
    every, root = np.concatenate((own, visitors)), np.arange(len(own) + len(visitors))
    step = max(1, BLOCK // max(1, len(every)))
    for k in range(0, len(own), step):
        near = np.bitwise_count(own[k : k + step, None] ^ every[None, k:]) <= radius
        left, right = np.nonzero(near)
        root = _hooked(root, left + k, right + k)
    return root


def _hooked(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hang the higher root of each linked pair below the lower one until all pairs share a root."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(above := root[root], root):
            root = above


def links(distinct: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect the fingerprints within the radius of each other, directly or in a chain.

    `distinct` has one row (fingerprint, node) per fingerprint. The driver sees only the size of each class of
    population counts, at most 17 ** 4 numbers whatever the input.
    """
    schema = "cell bigint, own boolean, fingerprint bigint, node bigint"

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_classes(batch.column(0).to_numpy().view("<u8")))], ["class"])

    sizes = distinct.select("fingerprint").mapInArrow(classed, "class bigint").groupBy("class").count().collect()
    tiles = {row["class"]: -(-row["count"] // tile_rows) for row in sizes}
    visits = _neighbours(tiles, radius)
    # A cell is (class, own tile, visiting tile); own rows go wherever a visitor of some class can come.
    rounds = dict(tiles)
    for code, targets in visits.items():
        for target in targets:
            rounds[target] = max(rounds[target], tiles[code])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(cells: list[int], own: bool, at: np.ndarray) -> pa.RecordBatch:
            count = len(cells)
            return pa.record_batch([
                pa.array(np.tile(np.array(cells, np.int64), len(at))), pa.array(np.full(count * len(at), own)),
                pa.array(np.repeat(values[at], count)), pa.array(np.repeat(nodes[at], count)),
            ], ["cell", "own", "fingerprint", "node"])

        for batch in batches:
            values, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            codes = _classes(values.view("<u8"))
            spread = (values.view("<u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            tile = (spread % np.array([tiles[c] for c in codes.tolist()], np.uint64)).astype(np.int64)
            order = np.lexsort((tile, codes))
            cuts = np.flatnonzero(np.diff(codes[order]) | np.diff(tile[order])) + 1
            for at in np.split(order, cuts) if len(order) else []:
                code, mine = int(codes[at[0]]), int(tile[at[0]])
                yield rows([code << 40 | mine << 20 | j for j in range(rounds[code])], True, at)
                cells = [target << 40 | i << 20 | mine for target in visits[code] for i in range(tiles[target])
                         if target != code or i < mine]
                if cells:
                    yield rows(cells, False, at)

    def compared(table: pa.Table) -> pa.Table:
        own = table.column("own").to_numpy()
        order = np.argsort(~own, kind="stable")
        values = table.column("fingerprint").to_numpy()[order].view("<u8")
        nodes = table.column("node").to_numpy()[order]
        root = link_forest(values[: own.sum()], values[own.sum() :], radius)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[tied], "b": nodes[root[tied]]})

    return distinct.select("fingerprint", "node").mapInArrow(dealt, schema).groupBy("cell").applyInArrow(
        compared, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id, text_hash) per document; text_hash is the text's xxhash64.

    component_id is the smallest doc_id that links of at most `max_bits` differing bits reach, itself included.
    Null and empty texts have fingerprint 0 and are linked like any other. A row without doc_id keeps its
    fingerprint and joins the group of its fingerprint, but names no group. Repeated rows come back repeated.
    Other columns of `docs` are ignored.
    """
    hashed = fingerprints(docs, shingle_words).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected(links(distinct.where("node is not null"), max_bits))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")


def fingerprint_hex(column: str = "fingerprint") -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    All columns stay. Where rows with different texts share a doc_id, each text is judged by its own group. Repeated rows
    of the document that stays are kept, and so are rows without doc_id, which cannot be told apart.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id", "text_hash").distinct()
    return docs.join(extra, (docs["doc_id"] == extra["doc_id"]) & (F.xxhash64(docs["text"]) == extra["text_hash"]),
                     "left_anti")
