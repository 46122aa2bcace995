"""Parsing and cleaning of country records and daily weather series."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions.payloads import coerce_measure, iso_date, parse_weather_body, sunshine_seconds_to_hours
from skyledger.operators.weather_payloads import (
    archive_settling_by_lag,
    json_body_ok,
    malformed_payloads,
    measure_value_coercion,
    parsed_daily_rows,
    ragged_series,
    revision_history,
    unnest_daily_series,
)
from tests import helpers

BASE = {"name": {"common": "Varnholm"}, "capital": ["Osby"],
        "capitalInfo": {"latlng": [12.5, -7.25]}, "population": 48210, "area": 377.5}


def _coerce(spark, json_values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(json_values)], "i int, v string")
    out = df.select("i", coerce_measure(F.try_variant_get(
        F.from_json(F.concat(F.lit('{"x":'), "v", F.lit("}")), "struct<x: variant>",
                    {"allowNonNumericNumbers": "true"})["x"], "$", "variant")).alias("d"))
    return [r["d"] for r in out.orderBy("i").collect()]


def test_numeric_coercion(spark):
    got = _coerce(spark, ["-273", '"1000"', "null", "0.25", '"n/a"', "NaN", '"-18"', "41"])
    assert got == [-273.0, 1000.0, None, 0.25, None, None, -18.0, 41.0]


def test_coercion_of_odd_elements(spark):
    got = _coerce(spark, ["Infinity", "-Infinity", "true", "false", '"true"', "[1]", '{"a": 1}',
                          '"Infinity"', '" 5"', '"+2.5"'])
    assert got == [math.inf, -math.inf, 1.0, 0.0, None, None, None, None, None, 2.5]


# Three made-up days of one place; the middle one is dry.
DAILY = {"time": ["2025-03-07", "2025-03-08", "2025-03-10"], "temperature_2m_max": [3.25, -1, 11.5],
         "temperature_2m_min": [-4.75, -9.5, 6], "precipitation_sum": [7.1, 0, 0.25],
         "wind_speed_10m_max": [33, 12.5, 48.75], "sunshine_duration": [1800, 34200, 9000]}


def _days(spark, bodies):
    return parsed_daily_rows(helpers.weather_feed(spark, bodies)).orderBy("fetch_id", "position") \
        .collect()


def test_unnested_days_keep_their_order_and_values(spark):
    rows = _days(spark, [{"daily": DAILY}])
    assert [(str(r.date), r.country_name, *r[-5:]) for r in rows] == [
        ("2025-03-07", "Norvale", 3.25, -4.75, 7.1, 33.0, 0.5),
        ("2025-03-08", "Norvale", -1.0, -9.5, 0.0, 12.5, 9.5),
        ("2025-03-10", "Norvale", 11.5, 6.0, 0.25, 48.75, 2.5)]


@pytest.mark.parametrize("body,ok", [
    ("{}", True), ("null", True), ('[1, "a"]', True), ('{"a": NaN}', True), (" 5 ", True), ("", False), ("  ", False), (None, False),
    ('{"a": 1} x', False), ('{"a": 1}{"a": 2}', False), ('{"a": 1}, {"a": 2}', False), ('{"daily": {"time": ["20', False),
])
def test_only_one_whole_document_is_json(spark, body, ok):
    table = spark.createDataFrame([(body,)], "body string")
    assert table.select(json_body_ok(F.col("body")), parse_weather_body(F.col("body"))["ok"]).first()[:] == (ok, ok)


def test_all_null_and_all_nan_days_are_kept(spark):
    nulls = {"time": ["2026-01-01"], **{k: [None] for k in DAILY if k != "time"}}
    # Made-up payload for the test: bare NaN tokens, as some archives send them.
    nans = '{"daily": {"time": ["2026-01-01"], "temperature_2m_max": [NaN], ' \
           '"temperature_2m_min": [NaN], "precipitation_sum": [NaN], ' \
           '"wind_speed_10m_max": [NaN], "sunshine_duration": [NaN]}}'
    rows = _days(spark, [{"daily": nulls}, nans])
    assert len(rows) == 2
    for r in rows:
        assert [r.temperature_max_c, r.temperature_min_c, r.precipitation_mm,
                r.wind_speed_max_kmh, r.sunshine_hours] == [None] * 5


@pytest.mark.parametrize("body", [{"daily": {}}, {}, {"daily": None}, {"daily": {"time": None}}])
def test_no_daily_time_gives_no_rows(spark, body):
    assert _days(spark, [body]) == []


def test_ragged_arrays_pad_and_truncate(spark):
    daily = {"time": ["2026-01-01", "2026-01-02"], "temperature_2m_max": [],
             "temperature_2m_min": [1.0], "precipitation_sum": [1.0, 2.0, 3.0]}
    rows = _days(spark, [{"daily": daily}])
    assert [(r.temperature_max_c, r.temperature_min_c, r.precipitation_mm) for r in rows] == \
        [(None, 1.0, 1.0), (None, None, 2.0)]
    ragged = ragged_series(helpers.weather_feed(spark, [{"daily": daily}])).collect()
    assert sorted((r.variable, r.array_length) for r in ragged) == [
        ("precipitation_sum", 3), ("sunshine_duration", 0), ("temperature_2m_max", 0),
        ("temperature_2m_min", 1), ("wind_speed_10m_max", 0)]


def test_text_and_junk_measures(spark):
    daily = {"time": ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"],
             "temperature_2m_max": [1, "3.14", "abc", None]}
    rows = _days(spark, [{"daily": daily}])
    assert [r.temperature_max_c for r in rows] == [1.0, 3.14, None, None]


def test_invalid_dates_become_null(spark):
    daily = {"time": ["2026-02-30", "2026-1-3", 20260101, "2026-01-03"]}
    rows = _days(spark, [{"daily": daily}])
    assert [None if r.date is None else str(r.date) for r in rows] == [None, None, None,
                                                                       "2026-01-03"]


def test_sunshine_rounding_follows_exact_binary_value(spark):
    rows = _days(spark, [{"daily": {"time": ["2026-01-01"] * 3,
                                    "sunshine_duration": [54, 450, 86400]}}])
    assert [r.sunshine_hours for r in rows] == [0.01, 0.12, 24.0]


def test_sunshine_rounding_matches_python_round(spark):
    rng = random.Random(11)
    seconds = list(range(0, 86401, 7)) + [round(rng.uniform(0, 90000), 2) for _ in range(5000)]
    df = spark.createDataFrame([(float(s),) for s in seconds], "s double")
    got = [r[0] for r in df.select(sunshine_seconds_to_hours(F.col("s"))).collect()]
    assert got == [round(s / 3600, 2) for s in seconds]


def test_malformed_and_element_kinds(spark):
    # Made-up payloads for the test: one cut off mid-document, one without a series.
    bodies = ['{"daily": {"time": ["2026-01-01"', {"latitude": 1}, None,
              '{"daily": {"time": ["2026-01-01"], "precipitation_sum": '
              '[NaN, Infinity, "2.5", "n/a", true, {"x": 1}, null, 1.5]}}']
    feed = helpers.weather_feed(spark, bodies)
    problems = {r.fetch_id: r.problem for r in malformed_payloads(feed).collect()}
    assert problems == {1: "unparsable", 2: "no_daily_time", 3: "unparsable"}
    kinds = [(r.position, r.kind, r.value) for r in
             measure_value_coercion(feed).orderBy("position").collect()]
    assert kinds == [(0, "nan", None), (1, "infinity", math.inf), (2, "numeric_text", 2.5),
                     (3, "other_text", None), (4, "boolean", 1.0), (5, "other", None),
                     (6, "null", None)]


def test_usual_and_odd_bodies_give_the_same_days(spark):
    def body(*highs: str, rest: str = "") -> str:
        return f'{{"daily": {{"time": ["2025-01-01", 5, "2025-02-30"], "temperature_2m_max": [{", ".join(highs)}]{rest}}}}}'

    # Made-up bodies; those with an odd element are parsed in another way than the others.
    odd = ', "precipitation_sum": ["x"]'
    bodies = [body("-0.0", "7"), body("-0.0", "7", rest=odd), body('"Infinity"', "Infinity", '"2.5"', "4"), body("NaN", '"NaN"', "1e999"),
              body("1") + " {}", "null", "[1]", '{"daily": null}', '{"daily": {"time": "2025-01-01"}}', "", None, body("1")[:-1]]
    df = spark.createDataFrame(list(enumerate(bodies)), "k int, body string")
    days = unnest_daily_series(df, "body", ["k"])
    found = [(r["k"], r["position"], str(r["date"]), str(r["temperature_max_c"])) for r in days.orderBy("k", "position").collect()]
    highs = [["0.0", "7.0", "None"], ["0.0", "7.0", "None"], ["None", "inf", "2.5"], ["None", "None", "inf"]]
    assert found == [(k, i, ["2025-01-01", "None", "None"][i], high) for k, row in enumerate(highs) for i, high in enumerate(row)]


def test_bodies_are_parsed_once(spark):
    df = spark.createDataFrame([(1, "{}")], "k int, body string")
    plan = unnest_daily_series(df, "body", ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('concat({"documents":[') == 1


def test_repeated_landings_are_one_reading(spark):
    feed = helpers.weather_feed(spark, [{"daily": {"time": ["2026-01-01"], "temperature_2m_max": [high]}} for high in (1, 2, 2)])
    found = archive_settling_by_lag(parsed_daily_rows(feed.unionByName(feed), dedupe=False)).collect()
    assert [tuple(r) for r in found] == [(4, 2, 1, 0.5)]


def test_revisions_shuffle_the_days_once(spark):
    feed = helpers.weather_feed(spark, [{"daily": {"time": ["2026-01-01"], "temperature_2m_max": [high]}} for high in (1, None, None, 4)])
    found = revision_history(parsed_daily_rows(feed.unionByName(feed), dedupe=False))
    assert [(r["versions"], r["fetches"], r["max_change_max_c"]) for r in found.collect()] == [(3, 4, 3.0)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("collect_set") == 0


def test_only_whole_valid_dates_count(spark):
    texts = ["2024-02-29", "2025-02-29", "2025-1-01", "2025-01-01 ", "2025-01-01\n", "2025-01-01T00", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    assert [str(r[0]) for r in df.orderBy("k").select(iso_date(F.col("t"))).collect()] == ["2024-02-29"] + ["None"] * 7
