"""Merge stored countries whose names differ only in case, outer white space or Unicode composition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.countries import country_name_collisions
from skyledger.plans.warehouse import Warehouse, months_of
from skyledger.sources.tables import DAILY_WEATHER


def kept_names(countries: DataFrame, daily: DataFrame) -> DataFrame:
    """(country_name, kept_name) of every colliding name; the one with most stored days is kept, then the first by name."""
    names = country_name_collisions(countries).select("country_name", "normalized_name")
    days = daily.groupBy("country_name").agg(F.count("*").alias("days"))
    sized = names.join(days, "country_name", "left").withColumn("fewer", -F.coalesce("days", F.lit(0)))
    kept = sized.groupBy("normalized_name").agg(F.min(F.struct("fewer", "country_name"))["country_name"].alias("kept_name"))
    return names.join(kept, "normalized_name").select("country_name", "kept_name")


def merged_days(daily: DataFrame, names: DataFrame) -> DataFrame:
    """The days of colliding names under the kept name, with their `original_name`.

    Of several rows of a date the kept name's own stays whole, else that of the first name.
    """
    rows = daily.join(names, "country_name").withColumn("other", F.col("country_name") != F.col("kept_name"))
    values = [name for name in DAILY_WEATHER.names if name not in ("country_name", "date")]
    best = rows.groupBy("kept_name", "date").agg(F.min(F.struct("other", "country_name", *values)).alias("row"))
    return best.select(F.col("kept_name").alias("country_name"), "date", *(F.col(f"row.{v}").alias(v) for v in values),
                       F.col("row.country_name").alias("original_name"))


def merge_colliding_countries(wh: Warehouse) -> DataFrame:
    """Merge them in the warehouse and return daily_weather with the name under which each row was stored.

    countries keeps one row for each group, merged_countries lists the names that went, and only the months with days
    of such names are written anew. All three tables change together. A second run finds nothing to merge.
    """
    countries, daily = wh.read("countries"), wh.read("daily_weather")
    names = kept_names(countries, daily).checkpoint()
    merged = merged_days(daily, names).checkpoint()
    others = daily.join(names, "country_name", "left_anti")
    result = others.withColumn("original_name", F.col("country_name")).unionByName(merged)
    gone = names.where("country_name <> kept_name")
    if not gone.isEmpty():
        months = months_of(daily.join(names, "country_name", "left_semi"))
        touched = wh.read("daily_weather", months).join(names, "country_name", "left_anti").unionByName(merged.drop("original_name"))
        earlier = wh.read("merged_countries").join(gone, "country_name", "left_anti")
        wh.commit_together({"countries": countries.join(gone, "country_name", "left_anti"), "daily_weather": touched,
                            "merged_countries": earlier.unionByName(gone)}, months)
    return result
