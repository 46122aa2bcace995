"""The whole region's weather, weighted by the people who lived in it at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _utc_date(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def populations_on(days: DataFrame, history: DataFrame) -> DataFrame:
    """Rows (country_name, date, ...) with the `population` that each country had at the end of that UTC date.

    `history` holds versions as `country_change_history` gives them. Dates before the first version take that one, and
    countries without a version get NULL. Both sides are sorted together once: a country has at most one version for
    each day on which its attributes changed.
    """
    versions = history.groupBy("country_name", _utc_date("valid_from").alias("date")).agg(
        F.max(F.struct("version", "population")).alias("known"))
    first = history.where("version = 1").select(
        "country_name", F.lit("0001-01-01").cast("date").alias("date"), F.struct("version", "population").alias("known"))
    columns = [name for name in days.columns if name not in ("country_name", "date")]
    rows = days.select("country_name", "date", F.struct(*columns).alias("day")).unionByName(
        versions.unionByName(first), allowMissingColumns=True)
    # On one date the version comes before the day that it counts for.
    order = Window.partitionBy("country_name").orderBy("date", F.col("day").isNotNull())
    return rows.select("country_name", "date", "day", F.last("known", ignorenulls=True).over(order).alias("known")).where(
        "day is not null").select("country_name", "date", "day.*", F.col("known.population").alias("population"))


def region_daily_temperature(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Mean of the daily midpoint temperatures over all countries, weighted by population at the time.

    Days without both finite temperatures and countries without inhabitants are left out.
    """
    high, low = F.col("temperature_max_c"), F.col("temperature_min_c")
    usable = daily.where((F.abs(high) < float("inf")) & (F.abs(low) < float("inf")))
    middle = F.col("middle")
    found = populations_on(usable.select("country_name", "date", ((high + low) / 2).alias("middle")), history).where(
        "population > 0").groupBy("date").agg(
        F.count("*").alias("country_count"), F.sum("population").alias("population"),
        (F.sum(middle * F.col("population")) / F.sum("population")).alias("mean"), F.min(middle).alias("least"),
        F.max(middle).alias("greatest"))
    # Rounding must not carry the mean of nearly equal values beyond them.
    return found.select("date", "country_count", "population",
                        F.greatest("least", F.least("greatest", "mean")).alias("avg_temperature_c"))
