"""Keyed upserts on plain DataFrames.

``INSERT OR REPLACE`` semantics: the latest update of a key replaces the whole
stored row (a NULL in the update overwrites a value), keys without an update
keep their row untouched, and new keys are inserted.

Many ordered batches collapse into one aggregate: the row that wins after
applying batches one by one is the row with the greatest (batch order,
in-batch order) per key, so ``max(struct(order..., values...))`` finds it in
one shuffle with map-side combining, instead of a loop over batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str]) -> DataFrame:
    """The update with the greatest ``order`` for each key: keys plus ``values``.

    Identical copies of a row tie and collapse into one.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    best = updates.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def merge_replace(current: DataFrame, latest: DataFrame, keys: Sequence[str],
                  columns: Sequence[str], stamp: Column | None = None,
                  stamp_col: str = "loaded_at") -> DataFrame:
    """Replace or insert whole rows of ``current`` by ``keys`` from ``latest``.

    ``latest`` must hold at most one row per key. Replaced and inserted rows get
    ``stamp`` in ``stamp_col``; untouched rows keep theirs. One full outer join
    on the keys does the merge.
    """
    marked = latest.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in columns if c not in keys],
                           F.lit(True).alias("_hit"))
    joined = current.join(marked, list(keys), "full_outer")
    hit = F.col("_hit").isNotNull()
    out = [F.col(k) for k in keys]
    for c in columns:
        if c in keys:
            continue
        out.append(F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    if stamp is not None:
        out.append(F.when(hit, stamp).otherwise(F.col(stamp_col)).alias(stamp_col))
    return joined.select(*out)


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str | Column], columns: Sequence[str], stamp: Column | None = None,
           stamp_col: str = "loaded_at") -> DataFrame:
    """Apply ordered updates to ``current``: the last update per key wins and
    replaces the whole row; ``columns`` lists the non-audit columns, keys first."""
    values = [c for c in columns if c not in keys]
    latest = latest_per_key(updates, keys, order, values)
    return merge_replace(current, latest, keys, columns, stamp, stamp_col)
