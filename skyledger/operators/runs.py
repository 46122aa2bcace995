"""One line per run: status, requests made, outcomes and whether its batch is refused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.payloads import daily_array, element_date, parse_weather_body
from skyledger.operators.fetches import request_summary
from skyledger.operators.weather_payloads import spread


def _attempts_with_day_flags(feed: DataFrame) -> DataFrame:
    """Narrow attempt rows with the success flag and, for successful bodies, whether
    they list any day and whether any listed day is not a valid date.

    Only status-200 bodies are parsed, once; the flags are computed on the
    ``time`` array without unnesting it.
    """
    parsed = parse_weather_body(F.col("body"))
    rows = spread(feed).select(
        "fetch_id", "request_id", "run_id", "country_name", "attempt", "fetched_at",
        "http_status", F.when(F.col("http_status") == 200, parsed).alias("_p"))
    time_arr = daily_array(F.col("_p.daily"), "time")
    succeeded = F.coalesce(F.col("_p.ok"), F.lit(False))
    return rows.select(
        "fetch_id", "request_id", "run_id", "country_name", "attempt", "fetched_at",
        "http_status", succeeded.alias("succeeded"),
        (succeeded & F.coalesce(F.size(time_arr) > 0, F.lit(False))).alias("has_days"),
        (succeeded & F.coalesce(F.exists(time_arr, lambda t: element_date(t).isNull()),
                                F.lit(False))).alias("has_bad_date"))


def run_summary(run_log: DataFrame, feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Every run_log row with its request counts, fetch-time range and refusal flag.

    One scan of the feed: attempts are hash-partitioned once by request_id
    (repeated landings removed there), reduced per request, then per run. A
    run is refused when a successful fetch lists an invalid date, or lists days
    for a place absent from countries (the rows ``constraint_violations``
    reports). run_log is calendar-bounded and drives the left joins.
    """
    attempts = (_attempts_with_day_flags(feed).repartition("request_id")
                .dropDuplicates(["request_id", "fetch_id"]))
    requests = attempts.groupBy("request_id").agg(
        F.min("run_id").alias("run_id"), F.min("country_name").alias("country_name"),
        F.count("*").alias("attempts"), F.bool_or("succeeded").alias("succeeded"),
        F.bool_or("has_days").alias("has_days"), F.bool_or("has_bad_date").alias("has_bad_date"),
        F.min("fetched_at").alias("first_fetch_at"), F.max("fetched_at").alias("last_fetch_at"))
    known = countries.select("country_name", F.lit(True).alias("_known"))
    flagged = requests.join(known, "country_name", "left").withColumn(
        "_bad", F.col("has_bad_date") | (F.col("has_days") & F.col("_known").isNull()))
    per_run = flagged.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("succeeded")).alias("succeeded_requests"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.min("first_fetch_at").alias("first_fetch_at"),
        F.max("last_fetch_at").alias("last_fetch_at"),
        F.bool_or("_bad").alias("_refused"))
    joined = run_log.select("run_id", "status").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id", "status",
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("succeeded_requests", zero).alias("succeeded_requests"),
        (F.coalesce("requests", zero) - F.coalesce("succeeded_requests", zero))
        .alias("failed_requests"),
        F.coalesce("attempts", zero).alias("attempts"),
        "first_fetch_at", "last_fetch_at",
        F.coalesce("_refused", F.lit(False)).alias("refused"))


def run_duration_summary(run_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per run: wall time, requests, attempts, back-off spent and attempt rate.

    duration_minutes is NULL for a run that stopped (no finish time);
    backoff_share is the back-off seconds over the run's wall time.
    """
    per_run = request_summary(feed).groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("backoff_seconds").cast("long").alias("backoff_seconds"))
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    zero = F.lit(0).cast("long")
    joined = run_log.select("run_id", "status", "started_at", "finished_at").join(
        per_run, "run_id", "left")
    return joined.select(
        "run_id", "status", (seconds / 60).alias("duration_minutes"),
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("attempts", zero).alias("attempts"),
        F.coalesce("backoff_seconds", zero).alias("backoff_seconds"),
        (F.coalesce("attempts", zero) / (seconds / 60)).alias("attempts_per_minute"),
        (F.coalesce("backoff_seconds", zero) / seconds).alias("backoff_share"))


def unlogged_runs(run_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Runs that landed weather but are missing from run_log, with the fetches that weather loads leave out for it.

    Loads apply runs in the order of their start, which only run_log tells.
    """
    logged = run_log.select("run_id").distinct()  # one row per scheduled run
    return feed.join(F.broadcast(logged), "run_id", "left_anti").groupBy("run_id").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetch_at"), F.max("fetched_at").alias("last_fetch_at"))


# Reference SQL (DuckDB) over tables registered under their own names.
UNLOGGED_RUNS_SQL = """
SELECT run_id, count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_fetch_at, max(fetched_at) AS last_fetch_at
FROM weather_feed f WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.run_id = f.run_id) GROUP BY run_id"""
