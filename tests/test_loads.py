"""Upserts, batch refusal and the quality checks on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.operators.upsert import upsert
from skyledger.operators.weather_payloads import DAILY_COLUMNS
from skyledger.plans import jobs
from skyledger.sources.tables import SCHEMAS
from tests import helpers

T = dt.datetime(2026, 1, 4)
D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def test_upsert_last_wins_null_wins_and_untouched_kept(spark):
    current = spark.createDataFrame([("a", 1.0, T), ("b", 2.0, T)], "k string, v double, loaded_at timestamp")
    updates = spark.createDataFrame([("a", 5.0, 1), ("a", None, 2), ("c", 3.0, 1)], "k string, v double, seq int")
    out = {r.k: (r.v, r.loaded_at) for r in upsert(current, updates, ["k"], ["seq"], ["k", "v"],
                                                   F.lit(dt.datetime(2026, 2, 1))).collect()}
    assert out == {"a": (None, dt.datetime(2026, 2, 1)), "b": (2.0, T), "c": (3.0, dt.datetime(2026, 2, 1))}


def _run_log(spark, runs):
    return spark.createDataFrame(
        [(rid, T + dt.timedelta(days=i), None, D3, 30, "succeeded", None) for i, rid in enumerate(runs)],
        SCHEMAS["run_log"])


def _body(days, tmax):
    return {"daily": {"time": days, "temperature_2m_max": tmax}}


def test_weather_load_runs_in_order_and_refuses_broken_runs(spark):
    countries = helpers.table(spark, "countries", [("Norvale", "Issen", 1.0, 2.0, 1, 1.0, T)])
    daily = helpers.table(spark, "daily_weather", [("Norvale", D3, 9.0, None, None, None, None, T)])
    run1 = helpers.weather_feed(spark, [_body(["2026-01-01", "2026-01-02"], [1, 2])], run_id=1)
    run2 = helpers.weather_feed(spark, [_body(["2026-01-02"], [None])], run_id=2) \
        .withColumn("fetch_id", F.lit(10)).withColumn("request_id", F.lit(10))
    # Run 3 carries an unknown place, so its rows (which would win) are refused.
    run3 = helpers.weather_feed(spark, [_body(["2026-01-01"], [99])], run_id=3, country="Nowhere") \
        .withColumn("fetch_id", F.lit(20)).unionByName(
        helpers.weather_feed(spark, [_body(["2026-01-01"], [98])], run_id=3)
        .withColumn("fetch_id", F.lit(21)))
    feed = run1.unionByName(run2).unionByName(run3)
    out = jobs.weather_load(feed, daily, countries, _run_log(spark, [1, 2, 3]), run_ts="2026-02-01 00:00:00")
    got = {r.date: (r.temperature_max_c, r.loaded_at) for r in out.collect()}
    assert got[D1][0] == 1.0
    assert got[D2][0] is None
    assert got[D3] == (9.0, T)
    again = jobs.weather_load(feed, out, countries, _run_log(spark, [1, 2, 3]))
    assert sorted(tuple(r) for r in again.select(*DAILY_COLUMNS).collect()) == \
        sorted(tuple(r) for r in out.select(*DAILY_COLUMNS).collect())
    refused = [r.run_id for r in jobs.refused_runs(feed, countries).collect()]
    assert refused == [3]


def test_null_date_refuses_the_run(spark):
    countries = helpers.table(spark, "countries", [("Norvale", "Issen", 1.0, 2.0, 1, 1.0, T)])
    daily = helpers.table(spark, "daily_weather", [])
    feed = helpers.weather_feed(spark, [_body(["2026-01-01", "bad"], [1, 2])])
    assert jobs.weather_load(feed, daily, countries, _run_log(spark, [1])).count() == 0


def _check_results(spark, rows):
    daily = helpers.table(spark, "daily_weather", rows)
    return {r.check_name: (r.passed, r.observed) for r in
            [*quality.check_temperature_order(daily).collect(),
             *quality.check_precipitation_non_negative(daily).collect(),
             *quality.check_sunshine_range(daily).collect()]}


def test_boundary_values_pass(spark):
    rows = [("A", D1, 5.0, 5.0, 0.0, 1.0, 0.0, T), ("A", D2, None, 3.0, None, 1.0, 24.0, T),
            ("A", D3, None, None, None, None, None, T)]
    assert _check_results(spark, rows) == {"temperature_order": (True, 0),
                                    "precipitation_non_negative": (True, 0),
                                    "sunshine_range": (True, 0)}


def test_violations_fail_without_raising(spark):
    rows = [("A", D1, 4.0, 5.0, -0.1, 1.0, 24.01, T)]
    assert _check_results(spark, rows) == {"temperature_order": (False, 1),
                                    "precipitation_non_negative": (False, 1),
                                    "sunshine_range": (False, 1)}
    bad = quality.invalid_measure_rows(helpers.table(spark, "daily_weather", rows)).collect()
    assert sorted((r.violation, round(r.value, 2)) for r in bad) == [
        ("negative_precipitation", -0.1), ("sunshine_range", 24.01), ("temperature_order", -1.0)]


def test_report_on_empty_tables(spark):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in
             ["countries", "daily_weather", "country_feed", "raw_weather"]}
    rows = quality.verification_report(empty["countries"], empty["daily_weather"],
                                       empty["country_feed"], empty["raw_weather"]).collect()
    assert [(r.check_no, r.passed) for r in rows] == [(1, False), (2, False), (3, True), (4, True),
                                                      (5, True), (6, True), (7, False)]


def test_time_literals_do_not_depend_on_session_zone(spark):
    from skyledger.functions.times import utc_hour, utc_timestamp
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.range(1).select(
            F.unix_micros(utc_timestamp("2025-12-31 00:00:00")).alias("a"),
            F.unix_micros(utc_hour(utc_timestamp("2025-12-31 10:45:00"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.a == int(dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert row.h == int(dt.datetime(2025, 12, 31, 10, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_time_literal_forms(spark):
    from skyledger.functions.times import utc_timestamp
    forms = ["2026-01-01", "2026-01-01 00:00:00", "2026-01-01T02:00:00+02:00", "2026-01-01T00:00:00Z",
             dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)]
    row = spark.range(1).select(*[F.unix_micros(utc_timestamp(f)).alias(f"c{i}")
                                  for i, f in enumerate(forms)]).first()
    assert set(row) == {int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)}


def test_days_go_straight_into_the_load(spark):
    countries = helpers.table(spark, "countries", [("Norvale", "Issen", 1.0, 2.0, 1, 1.0, T)])
    feed = helpers.weather_feed(spark, [_body(["2026-01-01"], [1])])
    latest = jobs.accepted_daily_updates(feed, countries, _run_log(spark, [1]))
    assert 'concat({"documents":[' in latest._jdf.queryExecution().optimizedPlan().toString()
    assert [r["temperature_max_c"] for r in latest.collect()] == [1.0]


def test_only_bodies_that_could_refuse_a_run_are_parsed_for_it(spark):
    from skyledger.functions.payloads import may_list_invalid_date
    long = [str(dt.date(1990, 1, 1) + dt.timedelta(days=k)) for k in range(15_000)]
    usual = [{"daily_units": {"time": "iso8601"}, **_body(["2026-01-31", "2026-04-30"], [1, 2])}, _body([], []), "cut off",
             _body([day for day in long if not day.endswith("02-29")], []), '{"daily": {"time" : [ "2026-12-31" ,\n"2026-02-28" ] } }']
    # Made up for this test: each body lists something that is no date, in a form that is read all the same.
    broken = [_body(["2026-01-01", "2026-02-30"], []), _body(["2026-04-31"], []), _body(["2026-1-1"], []), _body([None], []), _body([7], []),
              _body(["0000-13-01"], []), '{"daily": {"\\u0074ime": ["bad"]}}', "{'daily': {'time': ['bad']}}",
              '{"time": ["2026-01-01"], "daily": {"time": ["2026-01-01", ""]}}']
    bodies = [*usual, *broken, _body(["2024-02-29"], [])]
    feed = helpers.weather_feed(spark, bodies).withColumn("run_id", F.col("fetch_id") - 1)
    countries = helpers.table(spark, "countries", [("Norvale", "Issen", 1.0, 2.0, 1, 1.0, T)])
    parsed = {r.run_id for r in feed.where(may_list_invalid_date(F.col("body"))).collect()}
    assert parsed == set(range(len(usual), len(bodies)))
    refused = {r.run_id for r in jobs.refused_runs(feed, countries).collect()}
    assert refused == set(range(len(usual), len(bodies) - 1))
    assert refused == {r.run_id for r in jobs.refused_among(jobs.fetch_outcomes(feed), countries).collect()}
