"""Version history of names that many pages share, climate profiles of incomplete countries, unlogged runs."""

from __future__ import annotations

import datetime as dt
import json
import random

from skyledger.operators.analytics import climate_profile_clusters
from skyledger.operators.runs import unlogged_runs
from tests import helpers
from tests.helpers import T0


def test_profiles_cover_countries_that_lack_a_measure(spark):
    day = dt.date(2025, 3, 1)
    # Made-up days: two warm and two cold places, one without wind, one with an infinite value, one without anything.
    rows = [("Warm", day, 30.0, 20.0, 0.0, 5.0, 9.0, T0), ("Warmer", day, 31.0, 21.0, 0.0, None, 9.0, T0),
            ("Cold", day, -10.0, -20.0, 3.0, 50.0, 1.0, T0), ("Colder", day, -11.0, -21.0, float("inf"), 50.0, 1.0, T0),
            ("Silent", day, None, None, None, None, None, T0)]
    found = {r.country_name: r for r in climate_profile_clusters(helpers.table(spark, "daily_weather", rows), k=3).collect()}
    assert len(found) == 5
    assert found["Warmer"].mean_wind_kmh is None and found["Colder"].mean_precipitation_mm is None
    assert found["Warm"].profile == found["Warmer"].profile != found["Cold"].profile


def test_runs_missing_from_the_log_are_reported(spark):
    feed = helpers.weather_feed(spark, [{}, {}], run_id=1).union(helpers.weather_feed(spark, [{}, {}, None], run_id=2))
    log = helpers.table(spark, "run_log", [(1, T0, T0, T0.date(), 30, "succeeded", None)])
    assert [tuple(r)[:2] for r in unlogged_runs(log, feed).collect()] == [(2, 3)]
