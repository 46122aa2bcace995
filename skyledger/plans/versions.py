"""Every state that each stored day had while runs were loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_timestamp
from skyledger.operators.upsert import latest_per_key
from skyledger.operators.weather_payloads import DAILY_COLUMNS
from skyledger.plans.jobs import MEASURES, days_of_accepted_runs, refused_runs
from skyledger.plans.warehouse import DAILY_WEATHER_VERSIONS
from skyledger.session import ensure_rdd_checkpoint_dir


def daily_weather_versions(feed: DataFrame, daily: DataFrame, countries: DataFrame, run_log: DataFrame) -> DataFrame:
    """The versions of each (country_name, date): the stored row first, then each accepted run that changed a measure.

    ``run_id``, ``fetch_id`` and ``valid_from`` tell which run and fetch began a version, and when that run started; they
    are NULL for stored rows. ``valid_to`` is the start of the next version. A day has at most one row for each run.
    All rows of a day are brought together once.
    """
    ensure_rdd_checkpoint_dir(feed.sparkSession)
    refused, fetched = refused_runs(feed, countries).checkpoint(), ["fetched_at", "fetch_id", "position"]
    loaded = days_of_accepted_runs(feed, refused, run_log).select(
        *DAILY_COLUMNS, "run_id", *fetched, F.col("started_at").alias("valid_from"), F.lit(True).alias("loaded"))
    rows = loaded.unionByName(daily.select(*DAILY_COLUMNS, F.lit(False).alias("loaded")), allowMissingColumns=True)
    states = latest_per_key(rows.repartition("country_name", "date"), ["country_name", "date", "loaded", "valid_from", "run_id"],
                            fetched, [*MEASURES, "fetch_id"])
    order = Window.partitionBy("country_name", "date").orderBy("loaded", "valid_from", "run_id")
    same = reduce(lambda a, b: a & b, (F.col(m).eqNullSafe(F.lag(m).over(order)) for m in MEASURES))
    changed = states.select("*", F.row_number().over(order).alias("state"), same.alias("same")).where("state = 1 or not same")
    return changed.withColumn("version", F.row_number().over(order)).withColumn(
        "valid_to", F.lead("valid_from").over(order)).select(*DAILY_WEATHER_VERSIONS.names)


def daily_weather_at(versions: DataFrame, time: str) -> DataFrame:
    """The keys and measures of daily_weather as they stood at a UTC time."""
    at = utc_timestamp(time)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*DAILY_COLUMNS)
