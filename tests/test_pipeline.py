"""The whole run: warehouse commits, re-runs, views, checks, and live fetches with a fake transport."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from functools import reduce

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.weather_payloads import DAILY_COLUMNS
from skyledger.plans import jobs, views
from skyledger.plans.pipeline import fetch_feeds, newest_window, run_pipeline, run_window
from skyledger.plans.warehouse import Warehouse, months_of
from skyledger.sources.http import fetch_with_retry
from skyledger.sources.tables import read_table
from tests import helpers
from tests.conftest import as_rows


def _feeds(spark, d):
    return (read_table(spark, d, "country_feed"), read_table(spark, d, "weather_feed"),
            read_table(spark, d, "run_log"))


def test_fetch_with_retry_backs_off_then_succeeds():
    calls, sleeps = [], []
    # Made-up responses for the test: two failures, then a JSON body.
    replies = [(503, "busy"), (None, None), (200, '{"daily": {"time": []}}')]

    def transport(url, params, timeout):
        calls.append(url)
        return replies[len(calls) - 1]

    attempts = fetch_with_retry("http://example.invalid", {}, transport, sleeps.append)
    assert [a[0] for a in attempts] == [1, 2, 3]
    assert [a[2] for a in attempts] == [503, None, 200]
    assert sleeps == [1.0, 2.0]


def test_fetch_with_retry_gives_up_without_sleeping_after_last():
    sleeps = []
    attempts = fetch_with_retry("u", {}, lambda u, p, t: (500, "x"), sleeps.append)
    assert [a[2] for a in attempts] == [500, 500, 500]
    assert sleeps == [1.0, 2.0]


def test_fetch_feeds_with_fake_transport(spark):
    # Made-up service responses for the test: two countries, one of whose
    # weather requests always fails.
    countries = [
        {"name": {"common": "Alpha"}, "capital": ["A"], "capitalInfo": {"latlng": [1.0, 2.0]},
         "population": 10, "area": 5.0},
        {"name": {"common": "Beta"}, "capital": ["B"], "capitalInfo": {"latlng": [3.0, 4.0]}},
        {"name": {"common": "Gamma"}, "capital": []},
    ]

    def transport(url, params, timeout):
        if "restcountries" in url:
            return 200, json.dumps(countries)
        if params["latitude"] == "3.0":
            return 429, "slow down"
        start = dt.date.fromisoformat(params["start_date"])
        days = [(start + dt.timedelta(days=i)).isoformat() for i in range(3)]
        return 200, json.dumps({"daily": {"time": days, "temperature_2m_max": [1, 2, 3],
                                          "temperature_2m_min": [0, 0, 0],
                                          "precipitation_sum": [0, 1, 0],
                                          "wind_speed_10m_max": [5, 5, 5],
                                          "sunshine_duration": [3600, 54, 450]}})

    root = tempfile.mkdtemp(prefix="skyledger-live-")
    wh = Warehouse(spark, root)
    country_feed, weather_feed, run_log = fetch_feeds(spark, wh, dt.date(2026, 2, 4), 3, 7, 2,
                                             transport, lambda s: None)
    assert os.path.isdir(f"{root}/landing/weather_feed/run-7")
    attempts = weather_feed.groupBy("country_name").agg(F.count("*").alias("n")).collect()
    assert {r["country_name"]: r["n"] for r in attempts} == {"Alpha": 1, "Beta": 3}
    windows = weather_feed.select("start_date", "end_date").distinct().collect()
    assert [(w["start_date"], w["end_date"]) for w in windows] == [("2026-01-28", "2026-01-30")]
    result = run_pipeline(spark, root, country_feed, weather_feed, run_log,
                          run_ts="2026-02-04 03:00:00")
    daily = wh.read("daily_weather").orderBy("date").collect()
    assert [(r["country_name"], r["sunshine_hours"]) for r in daily] == \
        [("Alpha", 1.0), ("Alpha", 0.01), ("Alpha", 0.12)]
    checks = {r["check_name"]: (r["passed"], r["observed"]) for r in result.report.collect()}
    assert checks["weather_coverage"] == (False, 1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fetch_feeds(spark, wh, dt.date(2026, 2, 4), 3, 7, 2, transport, lambda s: None)
    assert weather_feed.count() == 4


def test_run_without_weather_keeps_stored_days_and_ids_differ_between_runs(spark):
    # Made-up service that answers the country list only.
    place = [{"name": {"common": "Norvale"}, "capital": ["Issen"], "capitalInfo": {"latlng": [66.1, -14.5]}}]

    def transport(url, params, timeout):
        return (200, json.dumps(place)) if "restcountries" in url else (503, "busy")

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="skyledger-live-"))
    feeds = [fetch_feeds(spark, wh, dt.date(2025, 3, 20), 2, run, 2, transport, lambda s: None) for run in (20250505, 20250506)]
    weather = feeds[0][1].union(feeds[1][1])
    assert weather.select("fetch_id").distinct().count() == weather.count() == 6
    assert weather.select("request_id").distinct().count() == 2
    result = run_pipeline(spark, wh.root, feeds[0][0], weather, feeds[0][2].union(feeds[1][2]))
    assert wh.read("daily_weather").count() == 0
    assert result.warmest.count() == 0


def test_run_stops_without_a_country_list(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="skyledger-live-"))
    with pytest.raises(RuntimeError, match="no usable country list"):
        fetch_feeds(spark, wh, dt.date(2025, 3, 20), 2, 1, 2, lambda *_: (503, "busy"), lambda s: None)


def test_refreshed_summary_job_writes_and_matches_pure_plan(spark, odd_dir):
    from skyledger import queries
    from skyledger.plans.views import PERIOD_SUMMARY_COLUMNS
    written = queries.refreshed_period_summary(spark, odd_dir)
    pure = jobs.refreshed_period_summary(
        read_table(spark, odd_dir, "country_feed"), read_table(spark, odd_dir, "countries"),
        read_table(spark, odd_dir, "weather_feed"), read_table(spark, odd_dir, "daily_weather"),
        read_table(spark, odd_dir, "run_log"))
    assert as_rows(written, PERIOD_SUMMARY_COLUMNS) == as_rows(pure, PERIOD_SUMMARY_COLUMNS)


def test_two_scheduled_batches_equal_one_load(spark, small_dir):
    from pyspark.sql import functions as F
    country_feed, weather_feed, run_log = _feeds(spark, small_dir)
    countries = read_table(spark, small_dir, "countries")
    cut = run_log.agg(F.percentile_approx("started_at", 0.5)).first()[0]
    early = run_log.filter(F.col("started_at") < F.lit(cut)).select("run_id")
    late = run_log.filter(F.col("started_at") >= F.lit(cut)).select("run_id")

    def part(feed, runs):
        return feed.join(runs, "run_id", "left_semi")

    once, twice = tempfile.mkdtemp(prefix="skyledger-once-"), tempfile.mkdtemp(prefix="skyledger-twice-")
    run_pipeline(spark, once, country_feed, weather_feed, run_log, run_ts="2026-01-01 00:00:00",
                 reference_countries=countries)
    for i, runs in enumerate([early, late]):
        run_pipeline(spark, twice, part(country_feed, runs), part(weather_feed, runs), run_log,
                     run_ts=f"2026-01-0{i + 1} 00:00:00",
                     reference_countries=countries)
    a, b = Warehouse(spark, once), Warehouse(spark, twice)
    assert as_rows(a.read("daily_weather"), DAILY_COLUMNS) == \
        as_rows(b.read("daily_weather"), DAILY_COLUMNS)
    cols = ["country_name", "capital_city", "latitude", "longitude", "population", "area_km2"]
    assert as_rows(a.read("countries"), cols) == as_rows(b.read("countries"), cols)
    assert as_rows(a.read("raw_weather"), ["country_name", "payload"]) == \
        as_rows(b.read("raw_weather"), ["country_name", "payload"])


def test_a_stopped_commit_leaves_the_table_as_it_was(spark, small_dir, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="skyledger-stop-"))
    daily = read_table(spark, small_dir, "daily_weather")
    wh.commit("daily_weather", daily)
    before = as_rows(wh.read("daily_weather"))
    assert before == as_rows(daily)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "list_entries", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            wh.commit("daily_weather", daily.limit(0))
    assert as_rows(Warehouse(spark, wh.root).read("daily_weather")) == before
    months = months_of(daily)
    wh.commit("daily_weather", daily.limit(0), months[:1])
    assert set(months_of(wh.read("daily_weather"))) == set(months[1:])


def _window_feeds(spark, times):
    """Made-up landings of runs 1 and 2: the window of 2025-03-20 and two days holds 2025-03-14 and 2025-03-15."""
    places = [{"name": {"common": "Norvale"}, "capital": ["Issen"], "capitalInfo": {"latlng": [66.1, -14.5]}}]
    weather = [helpers.weather_feed(spark, [{"daily": {"time": times, "temperature_2m_max": [run]}}], place, run)
               .withColumns({"fetch_id": F.lit(run * 10 + k), "start_date": F.lit("2025-03-14"), "end_date": F.lit("2025-03-15")})
               for run in (1, 2) for k, place in enumerate(["Norvale", "Elsewhere"])]
    log = [(run, dt.datetime(2025, 3, 20), None, dt.date(2025, 3, 20 + run - 1), 2, "succeeded", None) for run in (1, 2)]
    return (helpers.country_feed(spark, places), reduce(DataFrame.unionByName, weather), helpers.table(spark, "run_log", log))


def test_window_run_loads_only_its_runs(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="skyledger-window-"))
    run_window(spark, wh.root, *_window_feeds(spark, ["2025-03-14"]), dt.date(2025, 3, 20), 2)
    assert [tuple(r)[:3] for r in wh.read("daily_weather").collect()] == [("Norvale", dt.date(2025, 3, 14), 1.0)]
    run_window(spark, wh.root, *_window_feeds(spark, ["2025-03-15", "bad"]), dt.date(2025, 3, 20), 2)
    run_window(spark, wh.root, *_window_feeds(spark, ["2025-03-15"]), dt.date(2025, 3, 20), 3)
    assert wh.read("daily_weather").count() == 1
    with pytest.raises(RuntimeError, match="no usable country list"):
        run_window(spark, wh.root, *_window_feeds(spark, ["2025-03-14"]), dt.date(2025, 3, 21), 2)


def test_scheduled_runs_keep_their_checks_and_previews(spark, small_dir):
    from skyledger import queries

    stored = read_table(spark, small_dir, "daily_weather")
    daily = queries.window_run(spark, small_dir)
    assert spark.table("run_checks").count() == 7
    assert as_rows(spark.table("run_warmest")) == as_rows(views.top_warmest(daily))
    assert as_rows(spark.table("run_wettest")) == as_rows(views.top_wettest(daily))
    assert as_rows(daily.where("date < '2025-01-01'")) == as_rows(stored.where("date < '2025-01-01'"))
    pages, log = read_table(spark, small_dir, "country_feed"), read_table(spark, small_dir, "run_log")
    as_of, days = newest_window(pages, log)
    assert queries.weather_etl_run(spark, small_dir).count() == 7
    assert days >= 1
    assert spark.table(views.VIEW_NAMES["period_summary"]).agg(F.max("period_end")).first()[0] <= as_of - dt.timedelta(days=5)
