"""Load jobs: country list, weather facts, raw layers, and the refreshed summary.

Each job is a pure DataFrame function returning the table state after the
load; ``skyledger.plans.warehouse`` persists those states. Timestamps of
written rows (``loaded_at``) come from ``run_ts`` so runs are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.payloads import iso_date, may_list_invalid_date
from skyledger.functions.times import utc_timestamp
from skyledger.operators.countries import COUNTRY_COLUMNS, flatten_countries, usable_pages
from skyledger.operators.upsert import latest_per_key, merge_replace, upsert
from skyledger.operators.weather_payloads import (
    DAILY_COLUMNS,
    attempt_succeeded,
    day_values,
    parsed_daily_rows,
    spread,
    with_daily_series,
)
from skyledger.plans.views import period_summary
from skyledger.session import ensure_rdd_checkpoint_dir

MEASURES = DAILY_COLUMNS[2:]


def stamp_of(run_ts: dt.datetime | str | None) -> Column:
    """The ``loaded_at`` value for rows written by this run (the current time if None)."""
    if run_ts is None:
        return F.current_timestamp()
    return utc_timestamp(run_ts)


def country_load(country_feed: DataFrame, countries: DataFrame,
                 run_ts: dt.datetime | str | None = None) -> DataFrame:
    """countries after every valid landed record replaced or inserted its row by exact name.

    Records apply in (fetched_at, response_id, position) order, so the last
    one wins; untouched rows keep their loaded_at.
    """
    return upsert_country_records(flatten_countries(country_feed), countries, run_ts)


def upsert_country_records(records: DataFrame, countries: DataFrame,
                           run_ts: dt.datetime | str | None = None) -> DataFrame:
    """countries after valid flattened records replaced or inserted rows by name,
    in (fetched_at, response_id, position) order."""
    return upsert(countries, records, ["country_name"],
                  ["fetched_at", "response_id", "position"], COUNTRY_COLUMNS,
                  stamp_of(run_ts))


def runs_since(run_log: DataFrame, since: str) -> DataFrame:
    """The runs started at or after a UTC time."""
    return run_log.filter(F.col("started_at") >= utc_timestamp(since))


def of_runs(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The landed rows of some runs. run_log has one row per scheduled run, so the calendar bounds what is broadcast."""
    return feed.join(F.broadcast(runs.select("run_id").distinct()), "run_id", "left_semi").select(*feed.columns)


def fetch_outcomes(feed: DataFrame) -> DataFrame:
    """What each status-200 landing holds, without its days.

    ``ok`` tells whether the body is JSON, ``problem`` why it has no daily series (NULL if it has one), ``listed`` whether
    it lists any day, and ``undated`` whether the date of one is invalid.
    """
    meta = ["fetch_id", "run_id", "country_name", "fetched_at"]
    landed = spread(feed.filter(F.col("http_status") == 200).select(*meta, "body"))
    return with_daily_series(landed, "body", meta).select(
        *meta, "ok", F.when(~F.col("ok"), F.lit("unparsable")).when(F.col("series").isNull(), F.lit("no_daily_time")).alias("problem"),
        F.coalesce(F.size("series") > 0, F.lit(False)).alias("listed"),
        F.coalesce(F.exists("series", lambda day: iso_date(day["time"]).isNull()), F.lit(False)).alias("undated"))


def refused_among(outcomes: DataFrame, countries: DataFrame) -> DataFrame:
    """Run ids whose batch breaks NOT NULL on date or the country reference, from the outcomes of their fetches."""
    places = outcomes.groupBy("run_id", "country_name").agg(
        F.bool_or("listed").alias("listed"), F.bool_or("undated").alias("undated"))
    known = countries.select("country_name", F.lit(True).alias("known"))
    return places.join(known, "country_name", "left").where("undated or listed and known is null").select("run_id").distinct()


def refused_runs(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Run ids whose batch breaks NOT NULL on date or the country reference.

    Only two kinds of bodies can break them, so only those are parsed: ones that may list an invalid date, and all of the
    runs that asked for an unknown place.
    """
    landed = feed.filter(F.col("http_status") == 200)
    asked = landed.select("run_id", "country_name").distinct()
    strangers = asked.join(countries.select("country_name"), "country_name", "left_anti").select("run_id").distinct()
    # A row for each run at most is broadcast.
    marked = landed.join(F.broadcast(strangers.withColumn("_stranger", F.lit(True))), "run_id", "left")
    suspects = marked.filter(F.col("_stranger").isNotNull() | may_list_invalid_date(F.col("body")))
    return refused_among(fetch_outcomes(suspects), countries)


def days_of_accepted_runs(feed: DataFrame, refused: DataFrame, run_log: DataFrame) -> DataFrame:
    """The parsed days of logged runs that are not refused, with the time at which each run started.

    Both broadcasts hold a row for each run at most. Repeated landings stay.
    """
    accepted = feed.join(F.broadcast(refused), "run_id", "left_anti").select(*feed.columns)
    return parsed_daily_rows(accepted, dedupe=False).join(F.broadcast(run_log.select("run_id", "started_at")), "run_id")


def accepted_updates(feed: DataFrame, refused: DataFrame, run_log: DataFrame) -> DataFrame:
    """The winning row per (country_name, date) over all runs that are not refused.

    Windows of following runs overlap, so day rows are combined where they are parsed and only the best are shuffled.
    """
    return latest_per_key(days_of_accepted_runs(feed, refused, run_log),
                          ["country_name", "date"], ["started_at", "run_id", "fetched_at", "fetch_id", "position"], MEASURES)


def accepted_daily_updates(feed: DataFrame, countries: DataFrame, run_log: DataFrame,
                           since: str | None = None) -> DataFrame:
    """The winning row per (country_name, date) over all accepted runs.

    Runs apply in run_log.started_at order (only those started at or after
    ``since`` when given); a run with any constraint violation is refused whole.
    Every body is parsed once for its days, and before that only the few that
    could get a run refused, which takes less than keeping every day in between.
    """
    if since is not None:
        feed = of_runs(feed, runs_since(run_log, since))
    ensure_rdd_checkpoint_dir(feed.sparkSession)
    return accepted_updates(feed, refused_runs(feed, countries).checkpoint(), run_log)


def weather_load(feed: DataFrame, daily: DataFrame, countries: DataFrame, run_log: DataFrame,
                 run_ts: dt.datetime | str | None = None, since: str | None = None) -> DataFrame:
    """daily_weather after applying the landed runs in order, refusing broken runs.

    Whole rows are replaced (NULL measures overwrite values); keys no accepted
    run touches keep their row and loaded_at. Re-loading the same feed leaves
    the measures unchanged.
    """
    latest = accepted_daily_updates(feed, countries, run_log, since)
    return merge_replace(daily.select(*DAILY_COLUMNS, "loaded_at"), latest,
                         ["country_name", "date"], DAILY_COLUMNS, stamp_of(run_ts))


def raw_weather_upsert(raw_weather: DataFrame, feed: DataFrame,
                       run_ts: dt.datetime | str | None = None) -> DataFrame:
    """raw_weather after the latest successful payload per country replaced its row.

    The latest is by fetched_at, ties to the higher fetch_id; the payload is the
    body text unchanged. Countries without a candidate keep their row.

    The winners are found on narrow rows; only their payloads are then aggregated.
    """
    landed = feed.filter(F.col("http_status") == 200).select("country_name", "fetched_at", "fetch_id", "body")
    usable = attempt_succeeded(F.lit(200), F.col("body"))
    winners = latest_per_key(spread(landed).filter(usable), ["country_name"], ["fetched_at", "fetch_id"],
                             ["fetched_at", "fetch_id"])
    return merge_replace(raw_weather.select("country_name", "payload", "loaded_at"), payloads_of(landed, winners),
                         ["country_name"], ["country_name", "payload"], stamp_of(run_ts))


def payloads_of(feed: DataFrame, winners: DataFrame) -> DataFrame:
    """(country_name, payload): the bodies of the winning fetches (country_name, fetched_at, fetch_id), one for each country."""
    landed = feed.filter(F.col("http_status") == 200).select("country_name", "fetched_at", "fetch_id", "body")
    # The test stands in the aggregate, not in a filter, so that only the bodies of winners are parsed again.
    usable = attempt_succeeded(F.lit(200), F.col("body"))
    names = {name: f"won_{name}" for name in ("country_name", "fetched_at", "fetch_id")}
    winners, won = winners.withColumnsRenamed(names), [F.col(name).eqNullSafe(F.col(other)) for name, other in names.items()]
    return landed.join(winners, won, "left_semi").groupBy("country_name").agg(
        F.max(F.when(usable, F.col("body"))).alias("payload"))


def raw_country_snapshot(country_feed: DataFrame) -> DataFrame:
    """The newest successful country-list fetch, every usable page kept whole.

    The run of the usable page with the latest (fetched_at, response_id) is the
    snapshot; all its usable pages are returned with their body unchanged.
    """
    pages = usable_pages(country_feed).select("run_id", "response_id", "page", "fetched_at",
                                              F.col("body").alias("payload"))
    newest = pages.agg(F.max(F.struct("fetched_at", "response_id", "run_id")).alias("_n")) \
        .select(F.col("_n.run_id").alias("run_id"))
    # One row: safe to broadcast.
    return pages.join(F.broadcast(newest), "run_id").select("run_id", "response_id", "page",
                                                            "payload")


def refreshed_period_summary(country_feed: DataFrame, countries: DataFrame,
                             weather_feed: DataFrame, daily: DataFrame, run_log: DataFrame,
                             run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The period summary after loading all landed countries and weather.

    The weather load checks country references against the given countries.
    """
    new_countries = country_load(country_feed, countries, run_ts)
    new_daily = weather_load(weather_feed, daily, countries, run_log, run_ts)
    return period_summary(new_daily, new_countries)


def flatten_countries_latest(country_feed: DataFrame) -> DataFrame:
    """The last valid record per country name, ordered as the country load applies them."""
    records = flatten_countries(country_feed)
    return latest_per_key(records, ["country_name"], ["fetched_at", "response_id", "position"],
                          COUNTRY_COLUMNS[1:])


FANOUT_KEYS = ["kind", "country_name", "date", "run_id", "problem_fetch_id"]
FANOUT_ORDER = ["fetched_at", "fetch_id", "position"]
FANOUT_VALUES = ["fetched_at", "fetch_id", "position", *MEASURES, "payload", "problem"]


def weather_fanout(feed: DataFrame) -> DataFrame:
    """Everything a weather load needs from the feed, in one scan and one parse.

    Every status-200 landing is parsed once and exploded into its day rows plus
    two extra entries: its payload when it parses (a raw-layer candidate) and
    its problem when it cannot be read as a daily series. One aggregate keeps,
    per output key, the row with the greatest (fetched_at, fetch_id, position):

    - kind 'day': per (country_name, date, run_id), the run's winning day row;
    - kind 'raw': per country_name, the latest successful payload;
    - kind 'problem': per fetch_id, the unreadable landing.

    Repeated landings tie and collapse. Checkpoint the result, so that the raw
    layer, the quarantine and the fact upsert read it instead of the feed.
    """
    meta = ["fetch_id", "run_id", "country_name", "fetched_at"]
    landed = spread(feed.filter(F.col("http_status") == 200).select(*meta, "body"))
    parsed = with_daily_series(landed, "body", [*meta, "body"])
    problem = F.when(~F.col("ok"), F.lit("unparsable")).when(F.col("series").isNull(), F.lit("no_daily_time"))
    none = F.lit(None).cast(parsed.schema["series"].dataType.elementType)
    slots = F.concat(F.array(none, none), F.coalesce("series", F.array()))
    staged = parsed.select(*meta, "body", F.col("ok").alias("_ok"), problem.alias("problem"), F.posexplode(slots).alias("_slot", "_day"))
    day_pos = F.col("_slot") - 2
    kind = (F.when(F.col("_slot") == 0, F.when(F.col("_ok"), F.lit("raw")))
            .when(F.col("_slot") == 1, F.when(F.col("problem").isNotNull(), F.lit("problem")))
            .otherwise(F.lit("day")))
    is_day = F.col("_slot") >= 2
    date, *measures = day_values(F.col("_day"))
    payload = F.when(F.col("_slot") == 0, F.col("body"))
    entries = staged.select(
        kind.alias("kind"),
        F.col("country_name"),
        date,
        F.when(is_day | (F.col("_slot") == 1), F.col("run_id")).alias("run_id"),
        F.when(F.col("_slot") == 1, F.col("fetch_id")).alias("problem_fetch_id"),
        "fetched_at", "fetch_id",
        F.when(is_day, day_pos).otherwise(F.lit(-1)).cast("int").alias("position"),
        *measures,
        payload.alias("payload"),
        F.when(F.col("_slot") == 1, F.col("problem")).alias("problem"),
    ).filter(F.col("kind").isNotNull())
    return latest_per_key(entries, FANOUT_KEYS, FANOUT_ORDER, FANOUT_VALUES)


def fanout_days(fanout: DataFrame, countries: DataFrame) -> DataFrame:
    """The per-(key, run) day rows of a fan-out, flagged if they break a constraint (no date, or a name absent from countries)."""
    days = fanout.filter(F.col("kind") == "day").select(
        "country_name", "date", "run_id", "fetched_at", "fetch_id", "position", *MEASURES)
    known = countries.select("country_name", F.lit(True).alias("_known"))
    return (days.join(known, "country_name", "left")
            .withColumn("_bad", F.col("date").isNull() | F.col("_known").isNull()).drop("_known"))


def accepted_days(batches: DataFrame, run_log: DataFrame) -> DataFrame:
    """The rows of accepted runs among flagged batches, with the time at which each run started."""
    refused = batches.filter(F.col("_bad")).select("run_id").distinct()
    return (batches.filter(~F.col("_bad"))
            .join(F.broadcast(refused), "run_id", "left_anti")
            .join(F.broadcast(run_log.select("run_id", "started_at")), "run_id"))


def accepted_from_batches(batches: DataFrame, run_log: DataFrame) -> DataFrame:
    """The winning row per (country_name, date) over accepted runs of flagged batches."""
    return latest_per_key(accepted_days(batches, run_log), ["country_name", "date"],
                          ["started_at", "run_id", "fetched_at", "fetch_id", "position"],
                          MEASURES)
