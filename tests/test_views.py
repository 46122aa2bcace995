"""The three views and the reports on a two-country table, plus NULL and rounding cases."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from skyledger.plans import views
from tests import helpers

T = dt.datetime(2025, 4, 2)
D1, D2, D3, D4 = (dt.date(2025, 3, day) for day in (7, 8, 9, 12))

# Made-up places: Norvale has four cold days, Sudmark two hot ones.
COUNTRIES = [("Norvale", "Issen", 66.1, -14.5, 48210, 377.5, T),
             ("Sudmark", "Calado", -8.25, 31.0, 7300500, 91250.0, T)]
DAILY = [("Norvale", D1, 3.0, -5.0, 0.4, 40.0, 0.5, T), ("Norvale", D2, 5.0, -3.0, 0.0, 12.0, 8.0, T),
         ("Norvale", D3, -1.0, -7.0, 7.1, 33.0, 3.5, T), ("Norvale", D4, 9.0, 1.0, 2.5, 15.0, 6.0, T),
         ("Sudmark", D1, 31.0, 18.0, 0.2, 9.0, 12.0, T), ("Sudmark", D4, 27.0, 16.0, 0.1, 14.0, 11.0, T)]


@pytest.fixture()
def tables(spark):
    return helpers.table(spark, "daily_weather", DAILY), helpers.table(spark, "countries", COUNTRIES)


def test_rankings(tables):
    daily, _ = tables
    assert [tuple(r) for r in views.avg_temperature_ranking(daily).collect()] == [
        ("Sudmark", 23.0, 29.0, 17.0, 2), ("Norvale", 0.25, 4.0, -3.5, 4)]
    assert [tuple(r) for r in views.rainfall_ranking(daily).collect()] == [
        ("Norvale", 10.0, 2.5, 4), ("Sudmark", 0.3, 0.15, 2)]


def test_period_summary(tables):
    daily, countries = tables
    north, south = (r.asDict() for r in views.period_summary(daily, countries).collect())
    expected = {"country_name": "Norvale", "capital_city": "Issen", "population": 48210, "area_km2": 377.5,
                "period_start": D1, "period_end": D4, "days_observed": 4, "avg_temperature_c": 0.25,
                "min_temperature_c": -7.0, "max_temperature_c": 9.0, "total_precipitation_mm": 10.0,
                "avg_daily_precipitation_mm": 2.5, "peak_wind_speed_kmh": 40.0, "avg_wind_speed_kmh": 25.0,
                "total_sunshine_hours": 18.0, "avg_daily_sunshine_hours": 4.5}
    assert expected.items() <= north.items()
    assert (south["country_name"], south["avg_wind_speed_kmh"], south["total_sunshine_hours"]) == ("Sudmark", 11.5, 23.0)


def test_large_and_small_values_count(spark):
    rows = [("L", D1, 2e12, 2e12, 5.0, 0.0, 0.0, T), ("L", D2, 1.0, 0.0049999999, 2e12, 0.0, 0.0, T),
            ("S", D1, 1.0, 0.0049999999, 3e20, 0.0, 0.0, T), ("S", D2, 1.0, 1.0, 1.0, 0.0, 0.0, T)]
    daily = helpers.table(spark, "daily_weather", rows)
    found = {r.country_name: r for r in views.rainfall_ranking(daily).collect()}
    assert tuple(found["L"])[1:] == (2000000000005.0, 1000000000002.5, 2)
    assert tuple(found["S"])[1:] == (3e20, 1.5e20, 2)
    countries = helpers.table(spark, "countries", [("S", "C", 0.0, 0.0, 1, 1.0, T)])
    assert views.period_summary(daily, countries).first()["min_temperature_c"] == 0.0


def test_null_countries_leave_rankings(spark):
    extra = [("Gamma", D1, None, None, 5.0, 10.0, 2.0, T), ("Delta", D1, 10.0, 5.0, None, 10.0, 2.0, T)]
    daily = helpers.table(spark, "daily_weather", DAILY + extra)
    assert "Gamma" not in [r.country_name for r in views.avg_temperature_ranking(daily).collect()]
    assert "Delta" not in [r.country_name for r in views.rainfall_ranking(daily).collect()]


def test_summary_nulls_missing_facts_and_long_periods(spark):
    countries = helpers.table(spark, "countries", COUNTRIES + [
        ("Gamma", "G", 0.0, 0.0, 1, 1.0, T), ("Empty", "E", 0.0, 0.0, 1, 1.0, T)])
    days = [("Gamma", dt.date(2026, 1, 1) + dt.timedelta(days=i), None, None, None, None, None, T)
            for i in range(31)]
    rows = {r.country_name: r for r in views.period_summary(
        helpers.table(spark, "daily_weather", DAILY + days), countries).collect()}
    assert "Empty" not in rows
    g = rows["Gamma"]
    assert g.days_observed == 31
    assert (g.avg_temperature_c, g.total_precipitation_mm, g.avg_daily_sunshine_hours) == (None, None, None)


def test_rounding_is_exact_half_away_from_zero(spark):
    # Means of 1.005 and -1.005 exactly: binary doubles would round them down.
    rows = [("R", D1, 1.0, 0.0, 1.00, 0.0, 0.0, T), ("R", D2, 1.0, 0.0, 1.01, 0.0, 0.0, T),
            ("N", D1, 1.0, 0.0, -1.00, 0.0, 0.0, T), ("N", D2, 1.0, 0.0, -1.01, 0.0, 0.0, T)]
    out = {r.country_name: r.avg_daily_precipitation_mm
           for r in views.rainfall_ranking(helpers.table(spark, "daily_weather", rows)).collect()}
    assert out == {"R": 1.01, "N": -1.01}


def test_infinite_values_fall_back_to_double(spark):
    rows = [("I", D1, float("inf"), 0.0, 1.0, 0.0, 0.0, T), ("I", D2, 1.0, 0.0, 1.0, 0.0, 0.0, T)]
    (r,) = views.avg_temperature_ranking(helpers.table(spark, "daily_weather", rows)).collect()
    assert r.avg_max_c == float("inf") and r.avg_min_c == 0.0


def test_reports(tables, spark):
    daily, countries = tables
    assert [tuple(r) for r in views.top_warmest(daily).collect()] == [("Sudmark", 23.0), ("Norvale", 0.25)]
    assert [tuple(r) for r in views.top_wettest(daily, 1).collect()] == [("Norvale", 10.0)]
    assert [r.country_name for r in views.country_summary_lookup(daily, countries, "Sudmark").collect()] == ["Sudmark"]
    assert views.country_summary_lookup(daily, countries, "sudmark").count() == 0
    assert [tuple(r) for r in views.coldest_days(daily, 2).collect()] == [("Norvale", D3, -7.0), ("Norvale", D1, -5.0)]
    assert [r.country_name for r in views.top_sunniest(daily, countries).collect()] == ["Sudmark", "Norvale"]


def test_ties_break_by_name(spark):
    rows = [("B", D1, 10.0, 0.0, 1.0, 0.0, 0.0, T), ("A", D1, 10.0, 0.0, 1.0, 0.0, 0.0, T)]
    daily = helpers.table(spark, "daily_weather", rows)
    assert [r.country_name for r in views.avg_temperature_ranking(daily).collect()] == ["A", "B"]
    assert [r.country_name for r in views.rainfall_ranking(daily).collect()] == ["A", "B"]


def test_register_views(tables, spark):
    daily, countries = tables
    views.register_views(spark, daily, countries)
    assert spark.sql("SELECT country_name FROM v_most_rainfall LIMIT 1").collect()[0][0] == "Norvale"
    assert spark.table("v_30day_summary").count() == 2


def test_hundredths_and_longer_values_add_up_exactly(spark):
    lows = [0.29, -3.07, 12345678.25, 0.005, 0.000000000001, 9999999.99, None]
    rows = [("Norvale", D1 + dt.timedelta(days=k), 1.15, low, low, None, None, T) for k, low in enumerate(lows)]
    daily, values = helpers.table(spark, "daily_weather", rows), [Fraction(repr(low)) for low in lows if low is not None]

    def rounded(value: Fraction) -> float:
        return float(Fraction(int(value * 100 + Fraction(1, 2)), 100))

    wettest = views.rainfall_ranking(daily)
    assert [tuple(r) for r in wettest.collect()] == [("Norvale", rounded(sum(values)), rounded(sum(values) / 6), 6)]
    middle = (sum(values) + 6 * Fraction("1.15")) / 12
    assert [r["avg_temperature_c"] for r in views.avg_temperature_ranking(daily).collect()] == [rounded(middle)]
    # Usual values are summed as whole hundredths, not as decimals.
    assert "as bigint" in wettest._jdf.queryExecution().optimizedPlan().toString()
