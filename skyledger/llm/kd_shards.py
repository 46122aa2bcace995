"""Deal documents into shards of equal bytes, each with documents of similar metadata.

A k-d tree splits the corpus again and again: every part is cut along the metadata column in which it is widest, where
the right share of its bytes lies on either side. The cuts are found from sums over ever finer ranges, so no part is
ever sorted or gathered. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.llm import weighted_splits

#: Metadata columns by which documents are split.
DIMENSIONS = ("lang", "source", "n_chars")
#: Bytes of documents that are numbered together within a shard.
BLOCK_BYTES = 4 << 20
#: Places along a metadata column.
_PLACES = 1 << 30


def size_of() -> Column:
    """The bytes of a document's text in UTF-8, and one more."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def _tie() -> Column:
    """A number below 2^32 that tells documents with the same metadata apart."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32))


def _points(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """Where a document lies along each dimension.

    Numbers keep their order, between the least and the greatest of the corpus. Other values are placed by a hash,
    which keeps equal ones together. Null and NaN come first.
    """
    numbers = [name for name in dimensions if isinstance(docs.schema[name].dataType, NumericType)]
    value = {name: F.nullif(F.col(name).cast("double"), F.lit(float("nan"))) for name in numbers}
    ends = docs.agg(F.lit(0), *(end(value[name]) for name in numbers for end in (F.min, F.max))).first()[1:]
    place = {name: F.pmod(F.xxhash64(name), F.lit(_PLACES)) for name in dimensions}
    for name, low, high in zip(numbers, ends[::2], ends[1::2], strict=True):
        share = (value[name] - (low or 0.0)) / (((high or 0.0) - (low or 0.0)) or 1.0)
        place[name] = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * (_PLACES - 1))
        place[name] = F.when(value[name].isNotNull(), place[name])
    return [F.shiftleft(F.when(F.col(name).isNotNull(), F.coalesce(place[name], F.lit(0))).otherwise(0).cast("bigint"), 32)
            + _tie() for name in dimensions]


def with_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with their `shard`, from 0, and their `slot` in it, gapless from 0.

    The bytes of two shards differ by a few documents at most, except that rows equal in doc_id and text stay together.
    Null texts count one byte. Columns of the documents named shard or slot are replaced; all others stay. No documents
    give no shards.
    """
    points = F.array(*_points(docs, dimensions))
    rows = docs.select(size_of().alias("size"), points.alias("points"), _tie().alias("tie")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    tree = weighted_splits.grown(rows, shards, len(dimensions))
    block = F.pmod("tie", F.lit(-(-total // (shards * block_bytes)) or 1)).alias("block")
    counts = tree.placed(rows, part="shard").groupBy("shard", block).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    found = tree.placed(docs.select(F.struct(*kept).alias("doc"), points.alias("points"), _tie().alias("tie")), part="shard")
    within = Window.partitionBy("shard", "block").orderBy("doc.doc_id", "doc.text")
    numbered = found.select("doc", "shard", block).withColumn("number", F.row_number().over(within))
    return numbered.join(firsts, ["shard", "block"]).select(
        "doc.*", "shard", (F.col("first") + F.col("number") - 1).cast("bigint").alias("slot"))
