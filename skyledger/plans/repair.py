"""Recover the good days of refused runs from their landed responses.

One row that breaks a constraint makes a load refuse the run's whole batch. Here only such rows are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.quality import violation
from skyledger.operators.upsert import latest_per_key, merge_replace
from skyledger.operators.weather_payloads import DAILY_COLUMNS, parsed_daily_rows
from skyledger.plans.jobs import MEASURES, stamp_of
from skyledger.plans.warehouse import REFUSED_DAYS, Warehouse, months_of

DAY = ["country_name", "date"]


def checked_days(weather_feed: DataFrame, countries: DataFrame) -> DataFrame:
    """The parsed days of all landings with the constraint that each one breaks, NULL for good rows.

    Only the names of places that are not stored are broadcast, so that the days need no shuffle for this.
    """
    unknown = weather_feed.select("country_name").distinct().join(countries, "country_name", "left_anti").withColumn("unknown", F.lit(True))
    known = F.col("country_name").isNotNull() & F.col("unknown").isNull()
    return parsed_daily_rows(weather_feed, dedupe=False).join(F.broadcast(unknown), "country_name", "left").withColumn(
        "violation", violation(known)).drop("unknown")


def repaired_days(rows: DataFrame, refused: DataFrame, run_log: DataFrame) -> DataFrame:
    """The winning good row per (country_name, date) over all logged runs, applied in order.

    ``rows`` are parsed days with their violation. ``recovered_from`` is the run of a row whose run is refused, else NULL.
    A refused run keeps its own place in the order, so its days never replace what a later run brought.
    """
    # Both broadcasts hold a row for each run at most.
    logged = rows.where("violation is null").join(F.broadcast(run_log.select("run_id", "started_at")), "run_id")
    latest = latest_per_key(logged.repartition(*DAY), DAY, ["started_at", "run_id", "fetched_at", "fetch_id", "position"],
                            [*MEASURES, "run_id"])
    return latest.join(F.broadcast(refused.withColumn("refused", F.lit(True))), "run_id", "left").select(
        *DAY, *MEASURES, F.when(F.col("refused"), F.col("run_id")).alias("recovered_from"))


def repair_refused_runs(wh: Warehouse, weather_feed: DataFrame, run_log: DataFrame, countries: DataFrame,
                        run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Load all landed runs without the rows that break a constraint; returns daily_weather with ``recovered_from``.

    The days, the rows left out (``refused_days``) and the origin of recovered days (``recovered_days``) change in one
    commit, so a run that was stopped can simply start again. A second run changes no measure.
    """
    stamp = stamp_of(run_ts)
    fetched = ["fetch_id", "position"]
    rows = checked_days(weather_feed, countries)
    bad = rows.where("violation is not null").dropDuplicates(fetched).checkpoint()
    latest = repaired_days(rows, bad.select("run_id").distinct(), run_log).checkpoint()
    months = months_of(latest)
    wh.commit_together({
        "daily_weather": merge_replace(wh.read("daily_weather", months), latest, DAY, DAILY_COLUMNS, stamp),
        "refused_days": merge_replace(wh.read("refused_days"), bad, fetched,
                                      REFUSED_DAYS.names[:-1], stamp),
        "recovered_days": merge_replace(wh.read("recovered_days"), latest, DAY, [*DAY, "recovered_from"])
        .where("recovered_from is not null"),
    }, months)
    recovered = wh.read("recovered_days", lasting=True)
    return wh.read("daily_weather", lasting=True).join(recovered, DAY, "left").select(
        *DAILY_COLUMNS, "loaded_at", "recovered_from")
