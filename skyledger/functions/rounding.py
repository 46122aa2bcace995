"""Exact rounding of statistics.

Stored measures are read as decimals with 12 places, summed and divided
exactly, then rounded half away from zero to two decimals. A group with a value
that such a decimal does not hold exactly (infinite, beyond 15 digits before
the point, or with more places) uses the double aggregate, so no value is ever
left out. Usual values, with two places at most, are summed as whole hundredths,
which takes a small part of the time that decimals need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(27,12)"
# A total with room for three more digits and a sign in the products below.
TOTAL = "decimal(33,12)"


def as_decimal(c: Column) -> Column:
    """A double as a decimal; NULL for NULL and for values out of its range."""
    return c.try_cast(DECIMAL)


def _hundredths(c: Column) -> Column:
    """A usual value, below ten million and with two places at most, as whole hundredths; NULL for others."""
    scaled = F.rint(c * F.lit(100.0))
    return F.when((F.abs(c) < F.lit(1e7)) & (scaled / F.lit(100.0) == c), scaled.cast("long"))


def _inexact(c: Column) -> Column:
    """How many values the decimal does not hold exactly."""
    held = F.when(_hundredths(c).isNotNull(), F.lit(True)).otherwise(F.coalesce(as_decimal(c).cast("double") == c, F.lit(False)))
    return F.count_if(c.isNotNull() & ~held)


def _total(c: Column) -> Column:
    """The exact sum of a double column as a decimal; NULL without values."""
    usual = F.sum(_hundredths(c)).cast("decimal(19,0)") * F.lit("0.01").cast("decimal(2,2)")
    others = F.sum(F.when(_hundredths(c).isNull(), as_decimal(c)))
    return F.coalesce(usual + others, usual, others)


def _rounded_quotient(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 places, without rounding the quotient first."""
    hundredths = F.abs(total.try_cast(TOTAL)) * F.lit(100)
    rest = hundredths % count
    whole = ((hundredths - rest) / count).cast("decimal(36,0)") + F.when(rest * 2 >= count, 1).otherwise(0)
    return F.when(count > 0, F.signum(total) * (whole / 100).cast("double"))


def round_stat(kind: str, c: Column) -> Column:
    """An aggregate of ``c`` (``avg``, ``sum``, ``min`` or ``max``), exact and rounded to 2 places.

    NULL values are ignored; the result is NULL when the group has none.
    """
    if kind == "avg":
        exact, fallback = _rounded_quotient(_total(c), F.count(c)), F.avg(c)
    elif kind == "sum":
        exact, fallback = F.round(_total(c), 2).cast("double"), F.sum(c)
    elif kind in ("min", "max"):
        fallback = {"min": F.min, "max": F.max}[kind](c)
        exact = F.round(as_decimal(fallback), 2).cast("double")
    else:
        raise ValueError(f"unknown statistic {kind!r}")
    return F.when(_inexact(c) == 0, exact).otherwise(F.round(fallback, 2))


def round_midpoint_avg(tmax: Column, tmin: Column) -> Column:
    """Mean of (tmax + tmin) / 2 over rows with both values, exact and rounded."""
    both = tmax.isNotNull() & tmin.isNotNull()
    high, low = F.when(both, tmax), F.when(both, tmin)
    exact = _rounded_quotient(_total(high).try_cast(TOTAL) + _total(low).try_cast(TOTAL), F.count(high) * 2)
    return (F.when(_inexact(high) + _inexact(low) == 0, exact)
            .otherwise(F.round(F.avg((high + low) / 2.0), 2)))
