"""Split rows into parts of equal weight by their places in one or more dimensions, without sorting or gathering them.

The cuts form a binary tree. All parts of a level are cut at once, by sums over ever finer ranges of places.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges whose weights are summed in one step over all parts, and the fewest for one part.
RANGES, LEAST_RANGES = 1 << 14, 16


def entry(values: list[int], place: Column) -> Column:
    """The entry of a driver-side list at the place that a column gives."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), place.cast("int"))


class Tree(NamedTuple):
    """For each level the dimension and the first point right of the cut of every part, and the numbers of the last parts."""

    levels: list[tuple[list[int], list[int]]]
    numbers: list[int]

    def placed(self, rows: DataFrame, points: str = "points", part: str = "part") -> DataFrame:
        """The rows with the number of their part."""
        rows = rows.withColumn(part, F.lit(0).cast("bigint"))
        for level in self.levels:
            rows = _descend(rows, *level, points, part)
        return rows.withColumn(part, entry(self.numbers, F.col(part)).cast("int"))


def _descend(rows: DataFrame, dims: list[int], cuts: list[int], points: str = "points", part: str = "part") -> DataFrame:
    """Rows one level further down: part p becomes 2p left of its cut and 2p + 1 right of it."""
    right = F.get(points, entry(dims, F.col(part)).cast("int")) >= entry(cuts, F.col(part))
    return rows.withColumn(part, 2 * F.col(part) + right.cast("bigint"))


def _cuts(rows: DataFrame, shares: list[float], dimensions: int) -> tuple[list[int], list[int]]:
    """The widest dimension of each part and the first point right of its cut, for rows (part, size, points).

    `shares` is how much of each part's weight goes left; a share of 1 leaves the part whole.
    """
    points = [F.get("points", F.lit(k)) for k in range(dimensions)]
    parts = rows.groupBy("part").agg(F.sum("size"), *(F.min(p) for p in points), *(F.max(p) for p in points)).collect()
    dims, cuts = [0] * len(shares), [(1 << 63) - 1] * len(shares)
    lows, highs, left = [0] * len(shares), [-1] * len(shares), [0.0] * len(shares)
    for part, size, *ends in parts:
        if shares[part] < 1:
            dims[part] = max(range(dimensions), key=lambda k: (ends[dimensions + k] >> 32) - (ends[k] >> 32))
            lows[part], highs[part] = ends[dims[part]], ends[dimensions + dims[part]]
            left[part] = size * shares[part]
    ranges, place = max(LEAST_RANGES, RANGES // len(shares)), F.col("part")
    while any(low <= high for low, high in zip(lows, highs, strict=True)):
        widths = [max(0, high - low) // ranges + 1 for low, high in zip(lows, highs, strict=True)]
        inside = rows.select("part", "size", F.get("points", entry(dims, place).cast("int")).alias("point"),
                             entry(lows, place).alias("low"), entry(highs, place).alias("high"),
                             entry(widths, place).alias("width")).where("point between low and high")
        sums = inside.groupBy("part", F.expr("(point - low) div width").alias("range")).agg(
            F.sum("size"), F.min("point"), F.max("point")).collect()
        settled = set()
        for part, _, size, low, high in sorted(sums):
            if part in settled:
                continue
            if size < left[part]:
                left[part] -= size
                continue
            settled.add(part)
            lows[part], highs[part] = low, high
            if low == high:
                cuts[part] = low if left[part] < size - left[part] else low + 1
                highs[part] = low - 1
    return dims, cuts


def grown(rows: DataFrame, parts: int, dimensions: int = 1) -> Tree:
    """A tree with `parts` parts of nearly equal weight, for rows (size bigint, points array<bigint>).

    Each part is cut along the dimension in which it is widest. Points lie within 2^63 of each other, and rows with
    equal points stay together. The rows are read several times, so they should be few bytes each and checkpointed.
    """
    rows, levels, leaves = rows.select(F.lit(0).cast("bigint").alias("part"), "size", "points"), [], [parts]
    while max(leaves) > 1:
        levels.append(_cuts(rows, [(n + 1) // 2 / n if n else 1 for n in leaves], dimensions))
        rows = _descend(rows, *levels[-1])
        leaves = [half for n in leaves for half in ((n + 1) // 2, n // 2)]
    return Tree(levels, [sum(leaves[:k]) for k in range(len(leaves))])
