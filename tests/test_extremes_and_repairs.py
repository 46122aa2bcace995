"""Warm spells, old records, implausible values, recovered days and day versions, each against a plain version."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger import queries
from skyledger.operators import weather_payloads as wp
from skyledger.operators.quality import constraint_violations
from skyledger.plans import jobs, repair, versions
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import MEASURES, read_table
from tests import helpers
from tests.conftest import as_rows

DAY = dt.timedelta(days=1)
FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


def table(spark, tables, *names):
    return [read_table(spark, tables, name) for name in names]


def stored_highs(history, daily):
    """{country: {date: finite maximum}} of both tables, the daily one first."""
    found = {(r["country_name"], r["date"]): r["temperature_max_c"] for frame in (history, daily) for r in frame.collect()}
    highs = defaultdict(dict)
    for (name, date), value in found.items():
        if value is not None and math.isfinite(value):
            highs[name][date] = value
    return highs


def anchor(year, date):
    """A calendar date in another year; 29 February is 28 February in common years."""
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    return dt.date(year, date.month, 28 if (date.month, date.day) == (2, 29) and not leap else date.day)


def plain_spells(highs):
    found = {}
    for name, days in highs.items():
        thresholds = {}
        for date in days:
            if (date.month, date.day) not in thresholds:
                near = sorted(value for other, value in days.items()
                              if any(abs((anchor(other.year + k, date) - other).days) <= 7 for k in (-1, 0, 1)))
                thresholds[date.month, date.day] = next(v for k, v in enumerate(near, 1) if 10 * k >= 9 * len(near))
        excess = {date: value - thresholds[date.month, date.day] for date, value in days.items()}
        for date in sorted(days):
            run = [date]
            while excess.get(run[-1] + DAY, 0) > 0:
                run.append(run[-1] + DAY)
            if excess[date] > 0 and excess.get(date - DAY, 0) <= 0 and len(run) >= 3:
                found[name, date] = (run[-1], len(run), max(days[d] for d in run), pytest.approx(sum(excess[d] for d in run) / len(run)))
    return found


def spells_of(frame):
    return {(r["country_name"], r["start_date"]): tuple(r[c] for c in ("end_date", "days", "peak_max_c", "mean_excess_c"))
            for r in frame.collect()}


@FOLDERS
def test_good_days_of_refused_runs_come_back(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    feed, daily, countries, log = table(spark, tables, "weather_feed", "daily_weather", "countries", "run_log")
    parsed = wp.parsed_daily_rows(feed).cache()
    broken = {(r["fetch_id"], r["position"]): r["run_id"] for r in constraint_violations(parsed, countries).collect()}
    started = {r["run_id"]: r["started_at"] for r in log.collect()}
    expected = {(r["country_name"], r["date"]): (*(r[m] for m in MEASURES), None) for r in daily.collect()}
    good = [r for r in parsed.collect() if (r["fetch_id"], r["position"]) not in broken and r["run_id"] in started]
    for r in sorted(good, key=lambda r: (started[r["run_id"]], r["run_id"], r["fetched_at"], r["fetch_id"], r["position"])):
        source = r["run_id"] if r["run_id"] in broken.values() else None
        expected[r["country_name"], r["date"]] = (*(r[m] for m in MEASURES), source)
    wh = Warehouse(spark, str(tmp_path))
    wh.seed({"daily_weather": daily})
    found = as_rows(repair.repair_refused_runs(wh, feed, log, countries).drop("loaded_at"))
    assert found == sorted(((*key, *row) for key, row in expected.items()), key=repr)
    assert any(row[-1] for row in found)
    assert {(r["fetch_id"], r["position"]) for r in wh.read("refused_days").collect()} == broken.keys()
    assert as_rows(repair.repair_refused_runs(wh, feed, log, countries).drop("loaded_at")) == found
    assert wh.read("refused_days").count() == len(broken)


@FOLDERS
def test_versions_give_each_past_state(spark, request, folder):
    feed, daily, countries, log = table(spark, request.getfixturevalue(folder), "weather_feed", "daily_weather", "countries", "run_log")
    found = versions.daily_weather_versions(feed, daily, countries, log).cache()
    starts = [r["started_at"] for r in log.orderBy("started_at").collect()]
    for at in (starts[0] - DAY, starts[len(starts) // 2], starts[-1]):
        state = jobs.weather_load(feed, daily, countries, log.where(F.col("started_at") <= F.lit(at)))
        past = versions.daily_weather_at(found, at.isoformat(sep=" "))
        assert as_rows(past) == as_rows(state, past.columns)
    fetched = {(r["fetch_id"], r["country_name"], r["date"], *(repr(r[m]) for m in MEASURES)): r["run_id"]
               for r in wp.parsed_daily_rows(feed).collect()}
    rows = defaultdict(list)
    for r in found.orderBy("version").collect():
        rows[r["country_name"], r["date"]].append(r)
        if r["run_id"] is not None:
            assert fetched[r["fetch_id"], r["country_name"], r["date"], *(repr(r[m]) for m in MEASURES)] == r["run_id"]
    for day in rows.values():
        assert [r["version"] for r in day] == list(range(1, len(day) + 1))
        for before, after in zip(day, day[1:]):
            assert before["valid_to"] == after["valid_from"] and [before[m] for m in MEASURES] != [after[m] for m in MEASURES]
    assert any(len(day) > 2 for day in rows.values())


def test_days_are_checked_without_a_shuffle(spark):
    body = {"daily": {"time": ["2026-01-01", "bad"]}}
    feed = helpers.weather_feed(spark, [body]).unionByName(helpers.weather_feed(spark, [body], country="Nowhere"))
    countries = helpers.table(spark, "countries", [("Norvale", "Issen", 1.0, 2.0, 1, 1.0, None)])
    rows = repair.checked_days(feed, countries).collect()
    assert {(r["country_name"], r["position"]): r["violation"] for r in rows} == {
        ("Norvale", 0): None, ("Norvale", 1): "null_date", ("Nowhere", 0): "unknown_country", ("Nowhere", 1): "null_date"}
