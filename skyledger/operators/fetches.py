"""Fetch statistics over the landed weather feed.

Each row of the feed is one attempt; attempts of one request share a
``request_id`` and a request belongs to one run and one location. Repeated
landings of an attempt (same ``fetch_id``) are identical rows.

The per-request summary is the workhorse: the narrow attempt rows (the body
is reduced to a success flag in the scan) are hash-partitioned once by
``request_id``; removing repeated landings by (request_id, fetch_id) and the
per-request aggregate both reuse that partitioning, so the feed is shuffled
exactly once. Per-run and per-location figures aggregate the much smaller
summary further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_timestamp
from skyledger.operators.analytics import missing_day_gaps
from skyledger.operators.weather_payloads import attempt_succeeded, spread
from skyledger.sources.tables import MEASURES


def attempt_rows(feed: DataFrame) -> DataFrame:
    """One narrow row per landing: ids, attempt number, status and success flag."""
    return spread(feed).select("fetch_id", "request_id", "run_id", "country_name", "attempt",
                       "fetched_at", "http_status",
                       attempt_succeeded(F.col("http_status"), F.col("body")).alias("succeeded"))


def distinct_attempts_by_request(feed: DataFrame) -> DataFrame:
    """Attempt rows with repeated landings removed, partitioned by request_id."""
    return (attempt_rows(feed).repartition("request_id")
            .dropDuplicates(["request_id", "fetch_id"]))


def request_summary(feed: DataFrame) -> DataFrame:
    """One row per weather request.

    attempts: distinct fetch ids; succeeded: some attempt succeeded;
    final_status: status of the successful attempt, else of the attempt with the
    highest attempt number (NULL without a response); backoff_seconds: 1, 2 and
    4 s after failed attempts 1, 2 and 3; rate_limited: attempts with HTTP 429;
    last_status / last_fetched_at: the attempt with the highest attempt number;
    first_fetch_at / last_fetch_at: the fetch-time range.
    """
    attempts = distinct_attempts_by_request(feed)
    last = F.max(F.struct("attempt", "fetch_id", "http_status", "fetched_at"))
    summary = attempts.groupBy("request_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("country_name").alias("country_name"),
        F.count("*").cast("int").alias("attempts"),
        F.bool_or("succeeded").alias("succeeded"),
        F.max(F.when(F.col("succeeded"), F.col("http_status"))).alias("_success_status"),
        last.alias("_last"),
        F.coalesce(F.sum(F.when(~F.col("succeeded"),
                                F.call_function("shiftleft", F.lit(1), F.col("attempt") - 1))), F.lit(0))
        .cast("int").alias("backoff_seconds"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.min("fetched_at").alias("first_fetch_at"),
        F.max("fetched_at").alias("last_fetch_at"))
    return summary.select(
        "request_id", "run_id", "country_name", "attempts", "succeeded",
        F.when(F.col("succeeded"), F.col("_success_status"))
        .otherwise(F.col("_last.http_status")).alias("final_status"),
        "backoff_seconds", "rate_limited",
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        "first_fetch_at", "last_fetch_at")


def fetch_attempt_summary(feed: DataFrame) -> DataFrame:
    """Each request's retries: attempts, outcome, final status and back-off spent."""
    return request_summary(feed).select("request_id", "run_id", "country_name", "attempts",
                                        "succeeded", "final_status", "backoff_seconds")


def failed_fetches(feed: DataFrame) -> DataFrame:
    """Requests that never got a usable response; their locations keep earlier rows."""
    return (request_summary(feed).filter(~F.col("succeeded"))
            .select("request_id", "run_id", "country_name", "attempts",
                    "last_status", "last_fetched_at"))


def fetch_failure_rate_by_run(feed: DataFrame) -> DataFrame:
    """Per run: requests, attempts, rate-limited attempts and requests failed after all retries."""
    per_run = request_summary(feed).groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("rate_limited").cast("long").alias("rate_limited"),
        F.count_if(~F.col("succeeded")).alias("failed_requests"))
    return per_run.withColumn(
        "failure_rate", F.col("failed_requests").cast("double") / F.col("requests"))


def rate_limited_locations(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k locations with the most rate-limited attempts (HTTP 429).

    Repeated landings are removed by (country_name, fetch_id) first; the
    per-location counts then combine map-side, so a hot location does not
    overload one task. The top-k is a bounded ``TakeOrderedAndProject``.
    """
    per_fetch = (feed.select("country_name", "fetch_id", "http_status")
                 .dropDuplicates(["country_name", "fetch_id"]))
    per_location = per_fetch.groupBy("country_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"))
    return (per_location
            .withColumn("share", F.col("rate_limited").cast("double") / F.col("attempts"))
            .orderBy(F.col("rate_limited").desc(), F.col("country_name").asc())
            .limit(k))


def duplicate_landings(weather_feed: DataFrame, country_feed: DataFrame) -> DataFrame:
    """Landings written more than once, in both feeds, with the number of copies."""
    def dupes(df: DataFrame, key: str, source: str) -> DataFrame:
        return (df.groupBy(key).count().filter(F.col("count") > 1)
                .select(F.lit(source).alias("source"), F.col(key).alias("landing_id"),
                        F.col("count").alias("copies")))
    return dupes(weather_feed, "fetch_id", "weather_feed").unionByName(
        dupes(country_feed, "response_id", "country_feed"))


def retry_after_compliance(feed: DataFrame, headers: DataFrame) -> DataFrame:
    """For every rate-limited attempt, the seconds that the service asked to wait and those until the next attempt.

    The first Retry-After header counts, in whole seconds or as an HTTP date; other values ask for nothing. The next
    attempt is that with the next higher number, and the earliest of several.
    """
    columns = ["fetch_id", "request_id", "run_id", "country_name", "attempt", "fetched_at", "http_status"]
    attempts = feed.select(*columns).repartition("request_id").dropDuplicates(["request_id", "fetch_id"])
    later = Window.partitionBy("request_id").orderBy("attempt").rangeBetween(1, Window.unboundedFollowing)
    limited = attempts.withColumn("next", F.min(F.struct("attempt", "fetched_at")).over(later)).where("http_status = 429")
    asked = F.get(F.filter("headers", lambda h: F.lower(h["name"]) == "retry-after"), F.lit(0))["value"]
    asked = headers.select("fetch_id", F.regexp_replace(asked, r"^\s+|\s+$", "").alias("asked"))
    date = F.regexp_extract("asked", r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) GMT$", 1)
    moment = F.try_to_timestamp(F.concat(F.nullif(date, F.lit("")), F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z"))

    def seconds(since: str, until: Column) -> Column:
        return (F.unix_micros(until) - F.unix_micros(since)) / F.lit(1e6)

    wait = F.when(F.col("asked").rlike("^[0-9]+$"), F.col("asked").try_cast("double")).otherwise(
        F.when(moment.isNotNull(), F.greatest(F.lit(0.0), seconds("fetched_at", moment))))
    found = limited.join(asked, "fetch_id", "left").select(
        *columns[:5], wait.alias("asked_seconds"), seconds("fetched_at", F.col("next.fetched_at")).alias("waited_seconds"))
    return found.withColumn("honoured", F.col("waited_seconds") >= F.col("asked_seconds"))


def backfill_requests(countries: DataFrame, daily: DataFrame, first_date: str, as_of: str) -> DataFrame:
    """The windows that would close every hole between ``first_date`` and five days before ``as_of``, ends included.

    A day is missing if it has no row or no measure. Each country gets one row per run of missing days, found between
    its stored days and two marks just outside the wanted dates.
    """
    first, last = F.lit(first_date).cast("date"), F.date_sub(F.lit(as_of).cast("date"), 5)
    stored = daily.where(F.col("date").between(first, last) & F.coalesce(*MEASURES).isNotNull()).select("country_name", "date")
    marks = countries.select("country_name", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("date"))
    gaps = missing_day_gaps(stored.join(countries.select("country_name"), "country_name", "left_semi").union(marks))
    return gaps.join(countries, "country_name").select(
        "country_name", "latitude", "longitude", F.col("gap_start").alias("start_date"), F.col("gap_end").alias("end_date"),
        "missing_days")


def expected_window(as_of, lookback_days):
    """The inclusive window a run implies: it ends ``as_of`` minus 5 days and
    holds ``lookback_days`` dates."""
    end = F.date_sub(as_of, 5)
    return F.date_sub(end, lookback_days - 1), end


def off_schedule_requests(feed: DataFrame, run_log: DataFrame) -> DataFrame:
    """Requests whose date window differs from the window their run's settings imply.

    run_log has one row per scheduled run (a bounded, calendar-sized table), so
    it is broadcast. A request whose run is missing from run_log is listed with
    NULL expected dates.
    """
    requests = (feed.select("request_id", "run_id", "country_name", "start_date", "end_date")
                .dropDuplicates(["request_id"]))
    runs = F.broadcast(run_log.select("run_id", "as_of", "lookback_days"))
    exp_start, exp_end = expected_window(F.col("as_of"), F.col("lookback_days"))
    joined = requests.join(runs, "run_id", "left").select(
        "request_id", "run_id", "country_name",
        F.try_to_date("start_date", "yyyy-MM-dd").alias("start_date"),
        F.try_to_date("end_date", "yyyy-MM-dd").alias("end_date"),
        exp_start.alias("expected_start"), exp_end.alias("expected_end"),
        F.col("as_of").isNull().alias("_no_run"))
    differs = (F.col("_no_run")
               | ~F.col("start_date").eqNullSafe(F.col("expected_start"))
               | ~F.col("end_date").eqNullSafe(F.col("expected_end")))
    return joined.filter(differs).drop("_no_run")


def resume_stopped_runs(run_log: DataFrame, feed: DataFrame) -> DataFrame:
    """For each stopped run and its restart: which locations were fetched before
    the stop, on restart, or both.

    The pairs come from run_log (bounded) and are broadcast as two rows per pair
    (one per role). Only attempts of those runs are parsed, and they are reduced
    to a success flag per (run, location) before the join.
    """
    pairs = run_log.filter(F.col("restart_of").isNotNull()).select(
        F.col("restart_of").alias("stopped_run_id"), F.col("run_id").alias("restart_run_id"))
    roles = pairs.select(
        "stopped_run_id", "restart_run_id",
        F.inline(F.array(
            F.struct(F.col("stopped_run_id").alias("run_id"), F.lit(True).alias("before_stop")),
            F.struct(F.col("restart_run_id").alias("run_id"), F.lit(False).alias("before_stop")))))
    paired = F.broadcast(roles.select("run_id").distinct())
    fetched = (feed.join(paired, "run_id", "left_semi").select("run_id", "country_name",
                           attempt_succeeded(F.col("http_status"), F.col("body")).alias("ok"))
               .groupBy("run_id", "country_name").agg(F.bool_or("ok").alias("ok")))
    joined = fetched.join(F.broadcast(roles), "run_id")
    out = joined.groupBy("stopped_run_id", "restart_run_id", "country_name").agg(
        F.coalesce(F.bool_or(F.col("before_stop") & F.col("ok")), F.lit(False))
        .alias("fetched_before_stop"),
        F.coalesce(F.bool_or(~F.col("before_stop") & F.col("ok")), F.lit(False))
        .alias("fetched_on_restart"))
    return out.select(
        F.col("stopped_run_id").alias("run_id"), "restart_run_id", "country_name",
        "fetched_before_stop", "fetched_on_restart",
        (F.col("fetched_before_stop") & F.col("fetched_on_restart")).alias("refetched"))


def stale_locations(countries: DataFrame, feed: DataFrame, as_of: str,
                    max_age_days: int = 30) -> DataFrame:
    """Stored countries with no successful weather fetch in the ``max_age_days`` before ``as_of``.

    ``as_of`` is a UTC timestamp text. days_since is whole days from the last
    success to ``as_of``, rounded down; NULL when never fetched.
    """
    cutoff = utc_timestamp(as_of)
    last = (feed.filter((F.col("fetched_at") < cutoff)
                        & attempt_succeeded(F.col("http_status"), F.col("body")))
            .groupBy("country_name").agg(F.max("fetched_at").alias("last_success_at")))
    joined = countries.select("country_name").join(last, "country_name", "left")
    stale = joined.filter(F.col("last_success_at").isNull()
                          | (F.col("last_success_at")
                             < cutoff - F.make_interval(days=F.lit(max_age_days))))
    seconds = F.unix_micros(cutoff) - F.unix_micros(F.col("last_success_at"))
    return stale.select("country_name", "last_success_at",
                        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_since"))


def approx_distinct_locations_per_run(feed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations requested per run."""
    return feed.groupBy("run_id").agg(
        F.approx_count_distinct("country_name", rsd).cast("long").alias("locations_estimate"))


def lookback_requests(countries: DataFrame, as_of: str, lookback_days: int = 30) -> DataFrame:
    """Every stored country's inclusive weather window ending five days before ``as_of``."""
    if lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, got {lookback_days}")
    start, end = expected_window(F.to_date(F.lit(as_of)), lookback_days)
    return countries.select("country_name", "latitude", "longitude",
                            start.alias("start_date"), end.alias("end_date"))


# Reference SQL (DuckDB) over tables registered under their own names.
DUPLICATE_LANDINGS_SQL = """
SELECT 'weather_feed' AS source, fetch_id AS landing_id, count(*) AS copies
FROM weather_feed GROUP BY fetch_id HAVING count(*) > 1
UNION ALL
SELECT 'country_feed', response_id, count(*) FROM country_feed GROUP BY response_id HAVING count(*) > 1"""

LOOKBACK_REQUESTS_SQL = """
SELECT country_name, latitude, longitude,
       CAST(DATE '2025-12-31' - INTERVAL 5 DAY - INTERVAL 29 DAY AS DATE) AS start_date,
       CAST(DATE '2025-12-31' - INTERVAL 5 DAY AS DATE) AS end_date
FROM countries"""

OFF_SCHEDULE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, run_id, country_name, start_date, end_date
           FROM weather_feed ORDER BY request_id),
     j AS (SELECT r.request_id, r.run_id, r.country_name,
                  try_strptime(r.start_date, '%Y-%m-%d')::DATE AS start_date,
                  try_strptime(r.end_date, '%Y-%m-%d')::DATE AS end_date,
                  CAST(l.as_of - INTERVAL 5 DAY - (l.lookback_days - 1) * INTERVAL 1 DAY AS DATE) AS expected_start,
                  CAST(l.as_of - INTERVAL 5 DAY AS DATE) AS expected_end, l.run_id IS NULL AS no_run
           FROM r LEFT JOIN run_log l ON l.run_id = r.run_id)
SELECT request_id, run_id, country_name, start_date, end_date, expected_start, expected_end FROM j
WHERE no_run OR start_date IS DISTINCT FROM expected_start OR end_date IS DISTINCT FROM expected_end"""

RATE_LIMITED_LOCATIONS_SQL = """
WITH f AS (SELECT DISTINCT country_name, fetch_id, http_status FROM weather_feed)
SELECT country_name, count(*) AS attempts, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       (count(*) FILTER (WHERE http_status = 429))::DOUBLE / count(*) AS share
FROM f GROUP BY country_name ORDER BY rate_limited DESC, country_name LIMIT 10"""
