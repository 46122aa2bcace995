"""The feed jobs against row-by-row Python versions on small and odd tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from skyledger.operators import fetches
from skyledger.operators import weather_payloads as wp
from skyledger.plans import jobs, views
from skyledger.sources.tables import read_table
from tests import brute_force as bf
from tests.conftest import as_rows, dict_rows

FOLDERS = ["small_dir", "odd_dir"]


def _compare(df, expected, columns):
    got = as_rows(df, columns)
    want = dict_rows(expected, columns)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parsed_daily_rows(spark, request, folder):
    d = request.getfixturevalue(folder)
    _compare(wp.parsed_daily_rows(read_table(spark, d, "weather_feed")), bf.parsed_daily_rows(d),
             wp.PARSED_COLUMNS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_audits(spark, request, folder):
    d = request.getfixturevalue(folder)
    feed = read_table(spark, d, "weather_feed")
    _compare(wp.malformed_payloads(feed), bf.malformed_payloads(d),
             ["fetch_id", "run_id", "country_name", "problem"])
    _compare(wp.ragged_series(feed), bf.ragged_series(d),
             ["fetch_id", "variable", "time_length", "array_length"])
    _compare(wp.window_completeness(feed), bf.window_completeness(d),
             ["fetch_id", "country_name", "requested_days", "returned_days", "extra_entries"])
    _compare(wp.measure_value_coercion(feed), bf.measure_value_coercion(d),
             ["fetch_id", "variable", "position", "kind", "value"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_statistics(spark, request, folder):
    d = request.getfixturevalue(folder)
    feed = read_table(spark, d, "weather_feed")
    summaries = list(bf.request_summaries(d).values())
    _compare(fetches.fetch_attempt_summary(feed), summaries,
             ["request_id", "run_id", "country_name", "attempts", "succeeded", "final_status",
              "backoff_seconds"])
    _compare(fetches.failed_fetches(feed), [s for s in summaries if not s["succeeded"]],
             ["request_id", "run_id", "country_name", "attempts", "last_status",
              "last_fetched_at"])
    _compare(fetches.fetch_failure_rate_by_run(feed), bf.fetch_failure_rate_by_run(d),
             ["run_id", "requests", "attempts", "rate_limited", "failed_requests",
              "failure_rate"])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("since", [None, "2025-07-01 00:00:00"])
def test_weather_load_job(spark, request, folder, since):
    import datetime as dt
    d = request.getfixturevalue(folder)
    out = jobs.weather_load(read_table(spark, d, "weather_feed"),
                            read_table(spark, d, "daily_weather"),
                            read_table(spark, d, "countries"), read_table(spark, d, "run_log"),
                            run_ts="2026-01-01 00:00:00", since=since)
    since_ts = dt.datetime.fromisoformat(since) if since else None
    _compare(out, bf.weather_load_job(d, since_ts), wp.DAILY_COLUMNS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_layers(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = jobs.raw_weather_upsert(read_table(spark, d, "raw_weather"),
                                  read_table(spark, d, "weather_feed"))
    _compare(out, bf.raw_weather_upsert(d), ["country_name", "payload"])
    _compare(wp.rebuild_daily_from_raw(read_table(spark, d, "raw_weather")),
             bf.rebuild_daily_from_raw(d), wp.DAILY_COLUMNS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_summary_matches_exact_decimals(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = views.period_summary(read_table(spark, d, "daily_weather"), read_table(spark, d, "countries"))
    _compare(out, bf.period_summary(bf.rows(d, "daily_weather"), bf.rows(d, "countries")),
             views.PERIOD_SUMMARY_COLUMNS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_violations_revisions_and_reconciliation(spark, request, folder):
    from skyledger.operators import quality
    from skyledger.operators.reconcile import raw_clean_reconciliation
    d = request.getfixturevalue(folder)
    feed = read_table(spark, d, "weather_feed")
    _compare(quality.constraint_violations(wp.parsed_daily_rows(feed), read_table(spark, d, "countries")),
             bf.constraint_violations(d),
             ["fetch_id", "position", "run_id", "country_name", "violation"])
    _compare(wp.revision_history(wp.parsed_daily_rows(feed, dedupe=False)), bf.revision_history(d),
             ["country_name", "date", "versions", "fetches", "first_fetched_at", "last_fetched_at",
              "max_change_max_c"])
    _compare(raw_clean_reconciliation(read_table(spark, d, "daily_weather"),
                                      read_table(spark, d, "raw_weather")),
             bf.raw_clean_reconciliation(d), ["country_name", "date", "issue"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_level_reports(spark, request, folder):
    import datetime as dt

    from skyledger.operators.runs import run_summary
    d = request.getfixturevalue(folder)
    feed, run_log = read_table(spark, d, "weather_feed"), read_table(spark, d, "run_log")
    countries = read_table(spark, d, "countries")
    _compare(run_summary(run_log, feed, countries), bf.run_summary(d),
             ["run_id", "status", "requests", "succeeded_requests", "failed_requests", "attempts",
              "first_fetch_at", "last_fetch_at", "refused"])
    _compare(fetches.resume_stopped_runs(run_log, feed), bf.resume_stopped_runs(d),
             ["run_id", "restart_run_id", "country_name", "fetched_before_stop",
              "fetched_on_restart", "refetched"])
    _compare(fetches.stale_locations(countries, feed, "2025-12-31 00:00:00"),
             bf.stale_locations(d, dt.datetime(2025, 12, 31)),
             ["country_name", "last_success_at", "days_since"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_refreshed_period_summary(spark, request, folder):
    import datetime as dt
    d = request.getfixturevalue(folder)
    out = jobs.refreshed_period_summary(
        read_table(spark, d, "country_feed"), read_table(spark, d, "countries"),
        read_table(spark, d, "weather_feed"), read_table(spark, d, "daily_weather"),
        read_table(spark, d, "run_log"))
    expected = bf.period_summary(bf.weather_load_job(d), bf.country_load_job(d))
    _compare(out, expected, views.PERIOD_SUMMARY_COLUMNS)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approximate_answers_stay_within_bounds(spark, request, folder):
    from skyledger.operators import analytics
    d = request.getfixturevalue(folder)
    feed = read_table(spark, d, "weather_feed")
    exact = {r["run_id"]: r["n"] for r in feed.groupBy("run_id").agg(
        F.count_distinct("country_name").alias("n")).collect()}
    for r in fetches.approx_distinct_locations_per_run(feed).collect():
        n = exact[r.run_id]
        assert int(n * 0.9) <= r.locations_estimate <= -(-n * 11 // 10)
    values = defaultdict(list)
    for r in bf.rows(d, "daily_weather"):
        if r["temperature_max_c"] is not None:
            values[r["country_name"]].append(r["temperature_max_c"])
    for r in analytics.approx_temperature_quantiles(read_table(spark, d, "daily_weather")).collect():
        vals = values.get(r.country_name, [])
        assert r.n == len(vals)
        for p, q in [(0.5, r.median_max_c), (0.9, r.p90_max_c)]:
            if not vals:
                assert q is None
                continue
            assert q in vals
            n = len(vals)
            assert sum(v < q for v in vals) <= p * n + 0.01 * n
            assert sum(v <= q for v in vals) >= p * n - 0.01 * n
