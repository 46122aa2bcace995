"""General cleaning operators: numeric coercion, batch union and constraint reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A decimal number with an optional exponent, or an infinity, between optional spaces.
_NUMBER = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|inf(inity)?)\s*$"


def clean_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce ``columns`` to double: missing, NaN and unparsable values become NULL.

    Text is parsed as a number (surrounding spaces, exponents and Infinity
    accepted); numbers are widened; booleans give 1.0 / 0.0.
    """
    out = {}
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.BooleanType):
            value = c.cast("double")
        elif isinstance(dtype, T.StringType):
            value = F.when(c.rlike(_NUMBER), c.try_cast("double"))
        else:
            value = c.cast("double")
        out[name] = F.nanvl(value, F.lit(None).cast("double"))
    return df.withColumns(out)


def union_weather_batches(batches: Sequence[DataFrame], seq_col: str = "batch_no") -> DataFrame:
    """Concatenate per-batch rows in order, keeping duplicates; ``seq_col`` numbers
    the batches so later ones can win in an upsert."""
    if not batches:
        raise ValueError("no batches to union")
    tagged = [b.withColumn(seq_col, F.lit(i)) for i, b in enumerate(batches)]
    out = tagged[0]
    for b in tagged[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def constraint_report(batch: DataFrame, not_null: Sequence[str], keys: Sequence[str],
                      parent: DataFrame | None = None, parent_key: str | None = None) -> DataFrame:
    """Count the rows of ``batch`` that break NOT NULL, the primary key or the
    reference to ``parent``: one row per rule (rule, violations).

    The key check counts keys held by more than one row; the reference check
    compares with the parent's distinct keys, which combine map-side.
    """
    nulls = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    parts = [nulls.select(F.inline(F.array(*[
        F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("violations"))
        for c in not_null])))] if not_null else []
    dupes = (batch.groupBy(*keys).count().filter(F.col("count") > 1)
             .agg(F.count("*").alias("violations"))
             .select(F.lit("primary_key").alias("rule"), "violations"))
    parts.append(dupes)
    if parent is not None and parent_key is not None:
        known = parent.select(parent_key).distinct()
        orphans = (batch.filter(F.col(parent_key).isNotNull())
                   .join(known, parent_key, "left_anti")
                   .agg(F.count("*").alias("violations"))
                   .select(F.lit("foreign_key").alias("rule"), "violations"))
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_constraints(batch: DataFrame, not_null: Sequence[str], keys: Sequence[str],
                        parent: DataFrame | None = None, parent_key: str | None = None) -> None:
    """Raise ``ValueError`` before a write when ``batch`` breaks any constraint,
    so none of it lands."""
    broken = [(r.rule, r.violations) for r in
              constraint_report(batch, not_null, keys, parent, parent_key).collect()
              if r.violations]
    if broken:
        raise ValueError(f"batch refused: {broken}")
