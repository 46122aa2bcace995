"""One scheduled run end to end: land raw, clean, upsert, register views, verify, preview.

``run_pipeline`` works on landed feeds (DataFrames shaped like
``country_feed`` and ``weather_feed``); ``fetch_feeds`` produces such feeds
from the live services with ``skyledger.sources.http``; ``run_window`` loads
what was landed for one as-of date. Every write goes through
``Warehouse.commit``, so repeating a run, stopped or not, leaves the same
tables, except for ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.operators.countries import classified_records, flatten_countries, rejected_rows, usable_pages, valid_rows
from skyledger.operators.fetches import expected_window, lookback_requests
from skyledger.operators.runs import unlogged_runs
from skyledger.operators.upsert import latest_per_key, merge_replace
from skyledger.operators.weather_payloads import DAILY_COLUMNS
from skyledger.plans import jobs, views
from skyledger.plans.warehouse import Warehouse, months_of
from skyledger.session import ensure_rdd_checkpoint_dir
from skyledger.sources import http
from skyledger.sources.landed import country_source
from skyledger.sources.tables import SCHEMAS


@dataclass
class RunResult:
    """What a run returns instead of log lines: the check report, the previews and the runs it had to leave out."""

    report: DataFrame
    warmest: DataFrame
    wettest: DataFrame
    views: list[str]
    unlogged: DataFrame


def _stamp(run_ts) -> F.Column:
    return jobs.stamp_of(run_ts)


def stamp_audit_columns(df: DataFrame, run_ts) -> DataFrame:
    """Set ``loaded_at`` on rows a run writes."""
    return df.withColumn("loaded_at", _stamp(run_ts))


def quarantine_country_rejects(wh: Warehouse, classified: DataFrame, run_ts) -> None:
    """Keep rejected country records, with their reason, in the quarantine table."""
    rejects = rejected_rows(classified, with_run=True)
    quarantine = merge_replace(wh.read("country_rejects"), rejects, ["response_id", "position"],
                               ["response_id", "position", "run_id", "country_name",
                                "reject_reason"], _stamp(run_ts))
    wh.commit("country_rejects", quarantine)


def overwrite_raw_snapshot(wh: Warehouse, country_feed: DataFrame, run_ts) -> None:
    """Replace the raw country snapshot with the newest usable fetch, pages kept whole."""
    wh.commit("raw_countries", stamp_audit_columns(jobs.raw_country_snapshot(country_feed), run_ts))


def upsert_countries(wh: Warehouse, classified: DataFrame, run_ts) -> None:
    """Replace or insert whole country rows by exact name, the last record winning."""
    wh.commit("countries", jobs.upsert_country_records(valid_rows(classified), wh.read("countries"), run_ts))


def load_countries(wh: Warehouse, country_feed: DataFrame, run_ts) -> None:
    """Quarantine rejects, replace the raw snapshot and upsert countries, one commit each.

    The pages are parsed and their records classified once (checkpointed) for
    the quarantine and the upsert.
    """
    classified = classified_records(country_feed).checkpoint()
    quarantine_country_rejects(wh, classified, run_ts)
    overwrite_raw_snapshot(wh, country_feed, run_ts)
    upsert_countries(wh, classified, run_ts)


def upsert_raw_weather(wh: Warehouse, outcomes: DataFrame, weather_feed: DataFrame, run_ts) -> None:
    """Keep the latest successful payload per country in raw_weather."""
    order = ["fetched_at", "fetch_id"]
    winners = latest_per_key(outcomes.filter("ok"), ["country_name"], order, order)
    wh.commit("raw_weather", merge_replace(wh.read("raw_weather"), jobs.payloads_of(weather_feed, winners), ["country_name"],
                                           ["country_name", "payload"], _stamp(run_ts)))


def quarantine_malformed_payloads(wh: Warehouse, outcomes: DataFrame, run_ts) -> None:
    """Keep status-200 responses that cannot be read as a daily series in quarantine."""
    flagged = outcomes.filter("problem is not null").select("fetch_id", "run_id", "country_name", "problem").dropDuplicates(["fetch_id"])
    wh.commit("malformed_payloads",
              merge_replace(wh.read("malformed_payloads"), flagged, ["fetch_id"],
                            ["fetch_id", "run_id", "country_name", "problem"], _stamp(run_ts)))


def upsert_daily_weather(wh: Warehouse, latest: DataFrame, run_ts) -> None:
    """Replace or insert whole fact rows by (country_name, date); only the months
    holding an updated day are read, merged and rewritten."""
    latest = latest.checkpoint()
    months = months_of(latest)
    merged = merge_replace(wh.read("daily_weather", months), latest, ["country_name", "date"], DAILY_COLUMNS,
                           _stamp(run_ts))
    wh.commit("daily_weather", merged, months)


def load_weather(wh: Warehouse, weather_feed: DataFrame, run_log: DataFrame, run_ts=None, since: str | None = None,
                 reference_countries: DataFrame | None = None, one_batch: bool = False) -> None:
    """Land payloads, quarantine unreadable ones and upsert the touched months of daily_weather.

    What each fetch holds is found first (``jobs.fetch_outcomes``) and kept, a
    narrow row for each; the three commits read it, and the days of accepted
    runs are then parsed straight into the upsert. Country references are checked
    against ``reference_countries``, by default the stored countries table; a
    run breaking NOT NULL or the reference is refused whole. With ``since`` only
    the runs started then or later are read. With ``one_batch`` all rows count as one run.
    """
    if since is not None:
        weather_feed = jobs.of_runs(weather_feed, jobs.runs_since(run_log, since))
    outcomes = jobs.fetch_outcomes(weather_feed).checkpoint()
    upsert_raw_weather(wh, outcomes, weather_feed, run_ts)
    quarantine_malformed_payloads(wh, outcomes, run_ts)
    known = reference_countries if reference_countries is not None else wh.read("countries")
    if one_batch:
        weather_feed, outcomes = (rows.withColumn("run_id", F.lit(0).cast("long")) for rows in (weather_feed, outcomes))
        run_log = wh.spark.range(1).select(F.col("id").alias("run_id"), F.current_timestamp().alias("started_at"))
    refused = jobs.refused_among(outcomes, known).checkpoint()
    upsert_daily_weather(wh, jobs.accepted_updates(weather_feed, refused, run_log), run_ts)


def run_pipeline(spark: SparkSession, warehouse_root: str, country_feed: DataFrame,
                 weather_feed: DataFrame, run_log: DataFrame, run_ts=None, seed: dict[str, DataFrame | str] | None = None,
                 reference_countries: DataFrame | None = None, one_batch: bool = False) -> RunResult:
    """Load the landed feeds into the warehouse, then register views, verify and preview.

    ``seed`` gives the starting state of tables that do not exist yet, as rows or as the address of Parquet files;
    ``reference_countries`` overrides the table fact rows are checked against.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ensure_rdd_checkpoint_dir(spark)
    wh = Warehouse(spark, warehouse_root)
    wh.seed(seed or {})
    wh.ensure_tables()
    load_countries(wh, country_feed, run_ts)
    load_weather(wh, weather_feed, run_log, run_ts, reference_countries=reference_countries, one_batch=one_batch)
    daily, countries = wh.read("daily_weather"), wh.read("countries")
    names = views.register_views(spark, daily, countries)
    report = quality.verification_report(countries, daily, country_feed, wh.read("raw_weather"))
    return RunResult(report, views.top_warmest(daily), views.top_wettest(daily), names,
                     unlogged_runs(run_log, weather_feed))


def run_window(spark: SparkSession, warehouse_root: str, country_feed: DataFrame, weather_feed: DataFrame,
               run_log: DataFrame, as_of: dt.date, lookback_days: int, run_ts=None,
               seed: dict[str, DataFrame | str] | None = None) -> RunResult:
    """Run the whole load for one window from what the runs with that as-of date landed, leaving all other runs out.

    The window holds the ``lookback_days`` dates that end five days before ``as_of``. Weather counts for countries with
    a valid record in those runs' pages, and all of it is one batch, refused whole if a date is invalid. Raises
    RuntimeError, before anything is written, when no page of the country list can be used.
    """
    if lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, got {lookback_days}")
    runs = run_log.filter(F.col("as_of") == F.lit(as_of))
    pages = jobs.of_runs(country_feed, runs)
    if usable_pages(pages).isEmpty():
        raise RuntimeError(f"no usable country list was landed for {as_of}")
    start, end = expected_window(F.lit(as_of), lookback_days)
    fetches = jobs.of_runs(weather_feed, runs).filter(
        (F.try_to_date("start_date", "yyyy-MM-dd") == start) & (F.try_to_date("end_date", "yyyy-MM-dd") == end))
    listed = flatten_countries(pages).select("country_name").distinct()
    return run_pipeline(spark, warehouse_root, pages, fetches.join(listed, "country_name", "left_semi"), run_log, run_ts,
                        seed, one_batch=True)


def newest_window(country_feed: DataFrame, run_log: DataFrame) -> tuple[dt.date, int]:
    """The as-of date and window length of the latest started run that landed a usable country list, else of the latest run."""
    listed = usable_pages(country_feed).select("run_id", F.lit(True).alias("listed")).distinct()
    newest = run_log.join(listed, "run_id", "left").orderBy(F.desc_nulls_last("listed"), F.desc("started_at")).first()
    if newest is None:
        raise RuntimeError("run_log holds no run")
    return newest["as_of"], newest["lookback_days"]


def register_result(result: RunResult) -> None:
    """Keep what a run reports as the views ``run_checks``, ``run_warmest`` and ``run_wettest`` of the session."""
    for name, rows in (("run_checks", result.report), ("run_warmest", result.warmest), ("run_wettest", result.wettest)):
        rows.checkpoint().createOrReplaceTempView(name)


def _id_of(run_id: int, *names: str) -> Column:
    """An id for a row of a run: a 63-bit hash of the run's id and the columns that tell its rows apart."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(run_id).cast("long"), *names), 1)


def fetch_feeds(spark: SparkSession, wh: Warehouse, as_of: dt.date, lookback_days: int,
                run_id: int, partitions: int, transport: http.Transport = http.urllib_transport,
                sleep=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fetch the country list and every valid country's window; land both feeds once.

    Returns the landed (country_feed, weather_feed, run_log), read back from
    storage so later actions never repeat a request; run_log holds this run. Response, fetch and request ids differ
    between runs, whatever their ids, so several runs can be loaded together. A run id lands once, so
    what was landed is never replaced: give a run that is started again a new id. Raises RuntimeError
    when no page of the country list can be used, before any weather request.
    """
    import time as _time
    sleep = sleep or _time.sleep
    if lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, got {lookback_days}")

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    country_attempts = http.fetch_json_with_retry(http.country_requests(spark), "url", "params",
                                                  1, transport, sleep)
    country_feed = country_source(country_attempts.select(
        "*", _id_of(run_id, "region", "attempt").alias("response_id"), F.lit(run_id).cast("long").alias("run_id")))
    country_path = f"{wh.root}/landing/country_feed/run-{run_id}"
    country_feed.write.parquet(country_path)
    country_feed = spark.read.schema(SCHEMAS["country_feed"]).parquet(country_path)
    if usable_pages(country_feed).isEmpty():
        raise RuntimeError(f"run {run_id} got no usable country list; see {country_path}")
    valid = jobs.flatten_countries_latest(country_feed)
    windows = lookback_requests(valid, as_of.isoformat(), lookback_days)
    attempts = http.weather_source(windows, partitions, transport, sleep)
    weather_feed = (attempts.withColumn("run_id", F.lit(run_id).cast("long"))
                    .withColumn("fetch_id", _id_of(run_id, "country_name", "attempt"))
                    .withColumn("request_id", _id_of(run_id, "country_name"))
                    .select(*SCHEMAS["weather_feed"].names))
    weather_path = f"{wh.root}/landing/weather_feed/run-{run_id}"
    weather_feed.write.parquet(weather_path)
    weather_feed = spark.read.schema(SCHEMAS["weather_feed"]).parquet(weather_path)
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log_path = f"{wh.root}/landing/run_log/run-{run_id}"
    spark.createDataFrame([(run_id, started, finished, as_of, lookback_days, "succeeded", None)],
                          SCHEMAS["run_log"]).write.parquet(log_path)
    return country_feed, weather_feed, spark.read.schema(SCHEMAS["run_log"]).parquet(log_path)
