"""Replace personal data in documents by surrogates that keep entities apart and recognisable.

First the distinct entities of the whole corpus are gathered and each draws a surrogate. Where two entities drew the
same one, or one that is itself an entity of the corpus, the loser draws again. Then every text is rewritten where it
is read; only the entities that drew again have to be looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import entities as e

#: Most bytes of entities that drew again, listed by text, for which the lookup table is sent to every executor.
BROADCAST_BYTES = 4 << 20


def _mentioned(docs: DataFrame) -> DataFrame:
    """(text_hash, kind, value): the distinct entities of every text, once however many documents hold that text.

    Given names need no check and are left out.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch.column(1), e.MAYBE))
            rows = [(text_hash, *entity) for text_hash, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)
                    for entity in sorted({(m.kind, m.value) for m in e.mentions(text) if m.kind != "given"})]
            hashes, kinds, values = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([pa.array(hashes, pa.int64()), pa.array(kinds, pa.string()),
                                   pa.array(values, pa.string())], ["text_hash", "kind", "value"])

    texts = docs.where("text is not null").select(F.xxhash64("text"), F.col("text").cast("string"))
    return texts.mapInArrow(found, "text_hash bigint, kind string, value string").distinct()


def _drawn(entities: DataFrame, key: str) -> DataFrame:
    """Entities (kind, value, attempt) with the surrogate of that attempt."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [e.surrogate(key, *row) for row in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "attempt", "surrogate"])

    return entities.select("kind", "value", "attempt").mapInArrow(
        draw, "kind string, value string, attempt int, surrogate string")


def drawn_again(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate was taken; every surrogate is then distinct."""
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    waiting, settled = entities.withColumn("attempt", F.lit(0)), None
    while settled is None or not waiting.isEmpty():
        drawn = _drawn(waiting, key).checkpoint()
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"), F.max("attempt").alias("attempt"))
        won = won.checkpoint()
        taken = taken.union(won.select("kind", "surrogate"))
        settled = won if settled is None else settled.union(won)
        waiting = drawn.join(won, ["kind", "value"], "left_anti").withColumn("attempt", F.col("attempt") + 1).checkpoint()
    return settled.where("attempt > 0").select("kind", "value", "attempt")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every entity in `text` replaced; other columns and rows stay as they are.

    Emails, phone, card, bank and social security numbers, IP addresses, access keys, passwords and full names are
    replaced by surrogates of the same form. One entity has one surrogate everywhere, and no two share one. Keep the
    key secret: it leads from a guess to its surrogate. Null and empty texts stay.
    """
    mentioned = _mentioned(docs).checkpoint()
    again = drawn_again(mentioned.select("kind", "value").distinct(), key)
    name, text_hash = "drawn_again", "text_hash"
    while {name, text_hash} & {column.lower() for column in docs.columns}:
        name, text_hash = f"{name}_", f"{text_hash}_"
    lookup = mentioned.join(again, ["kind", "value"]).groupBy(F.col("text_hash").alias(text_hash)).agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias(name),
        F.sum(F.octet_length("value") + 64).alias("bytes")).checkpoint()
    size, lookup = lookup.agg(F.sum("bytes")).first()[0] or 0, lookup.drop("bytes")
    if size <= BROADCAST_BYTES:
        lookup = F.broadcast(lookup)
    joined = docs.join(lookup, F.xxhash64(docs["text"]) == lookup[text_hash], "left").select(*docs.columns, name)

    def rewritten(text: str, attempts: dict[tuple[str, str], int]) -> str:
        parts, at = [], 0
        for m in e.mentions(text):
            made = e.surrogate(key, m.kind, m.value, attempts.get((m.kind, m.value), 0))
            parts += [text[at : m.start], e.written_like(text[m.start : m.end], m.kind, made)]
            at = m.end
        return "".join([*parts, text[at:]])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, lists = batch.column(at), batch.column(batch.num_columns - 1)
            maybe = pc.fill_null(pc.match_substring_regex(texts, e.MAYBE), False)
            changed = [rewritten(text, {(a["kind"], a["value"]): a["attempt"] for a in known or ()})
                       for text, known in zip(texts.filter(maybe).to_pylist(), lists.filter(maybe).to_pylist(), strict=True)]
            texts = pc.replace_with_mask(texts, maybe, pa.array(changed, texts.type))
            yield batch.set_column(at, batch.schema.field(at), texts).select(batch.schema.names[:-1])

    return joined.mapInArrow(replaced, docs.schema)
