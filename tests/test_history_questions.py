"""Questions about holes, neighbours, populations, forecasts and the archive, each against a plain version.

All places and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger import queries
from skyledger.operators import fetches, forecast, neighbours, region
from skyledger.operators import weather_payloads as wp
from skyledger.plans import merge
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import MEASURES, read_table
from tests import helpers
from tests.conftest import as_rows

T = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


def day(name, date, value=1.0, rest=0.0):
    return (name, date, value, value and value - 2, rest, rest, rest, T)


def country(name, lat=0.0, lon=0.0, population=5):
    return (name, "C", lat, lon, population, 1.0, T)


def plain_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(1, half))), 3)


def plain_neighbours(daily, places):
    """(name, date, donor, km) of every day missing between stored ones, by comparing all places."""
    stored, complete = defaultdict(set), defaultdict(list)
    for name, date, *rest in daily:
        stored[name].add(date)
        if name in places and None not in rest[:5]:
            complete[date].append(name)
    found = set()
    for name, dates in stored.items():
        at = min(dates)
        while at < max(dates) and name in places:
            at += DAY
            if at not in dates:
                near = min(((plain_km(places[name], places[d]), d) for d in complete[at]), default=(None, None))
                found.add((name, at, near[1], near[0]))
    return found


def test_missing_days_come_from_the_nearest_place(spark):
    dice = random.Random(3)
    spots = [(0.0, 0.0), (0.0, 0.0), (89.9, 10.0), (89.9, -170.0), (10.0, 179.99), (10.0, -179.99), (0.001, 0.0), (-60.0, 50.0)]
    places = {f"P{k}": spot for k, spot in enumerate(spots)}
    places |= {f"Q{k}": (dice.uniform(50, 55), dice.uniform(5, 15)) for k in range(20)}
    first = dt.date(2025, 1, 1)
    daily = [day(name, first + k * DAY, dice.choice([1.0, 2.0, 3.0, None])) for name in [*places, "absent"] for k in range(12)
             if k in (0, 11) or dice.random() < 0.4 and k != 5]
    found = neighbours.neighbour_filled_days(helpers.table(spark, "daily_weather", daily),
                                             helpers.table(spark, "countries", [country(n, *at) for n, at in places.items()]))
    rows = found.collect()
    assert {(r["country_name"], r["date"], r["donor_name"], r["distance_km"]) for r in rows} == plain_neighbours(daily, places)
    assert len({(r["country_name"], r["date"]) for r in rows}) == len(rows)
    stored = {row[:2]: row[2:7] for row in daily}
    assert all(tuple(r[m] for m in MEASURES) == stored.get((r["donor_name"], r["date"]), (None,) * 5) for r in rows)
    assert any(r["donor_name"] is None for r in rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_neighbours_in_stored_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    daily = [tuple(r) for r in read_table(spark, tables, "daily_weather").collect()]
    places = {r["country_name"]: (r["latitude"], r["longitude"]) for r in read_table(spark, tables, "countries").collect()}
    found = queries.neighbour_filled_days(spark, tables).select("country_name", "date", "donor_name", "distance_km").collect()
    assert {tuple(r) for r in found} == plain_neighbours(daily, places)


def test_population_follows_the_version_of_the_day(spark):
    versions = [("A", 1, 10, dt.datetime(2025, 1, 3, 12)), ("A", 2, 20, dt.datetime(2025, 1, 5, 1)),
                ("A", 3, 40, dt.datetime(2025, 1, 5, 23)), ("A", 4, 0, dt.datetime(2025, 1, 7)), ("B", 1, 30, dt.datetime(2025, 1, 5))]
    history = spark.createDataFrame(versions, "country_name string, version int, population bigint, valid_from timestamp")
    first = dt.date(2025, 1, 1)
    daily = [day(name, first + k * DAY, value) for name, value in (("A", 3.0), ("B", 7.0), ("C", 99.0)) for k in range(8)]
    daily += [day("A", first - DAY, None), day("A", first - 2 * DAY, float("inf"))]
    found = region.region_daily_temperature(helpers.table(spark, "daily_weather", daily), history).orderBy("date").collect()
    people = [10, 10, 10, 10, 40, 40, 0, 0]
    assert [tuple(r) for r in found] == [
        (first + k * DAY, 1 + (n > 0), 30 + n, pytest.approx((30 * 6.0 + n * 2.0) / (30 + n))) for k, n in enumerate(people)]


def test_forecasts_beat_yesterday_and_never_look_ahead(spark, mid_dir):
    history, daily = (read_table(spark, mid_dir, name) for name in ("weather_history", "daily_weather"))
    rows = {(r["country_name"], r["date"]): r for r in forecast.next_day_temperature_forecast(history, daily).collect()}
    actual = {(r["country_name"], r["date"]): r["temperature_max_c"] for r in history.collect()}
    before = {key: actual[key[0], key[1] - DAY] for key in rows}
    assert sum(abs(r["forecast_max_c"] - r["actual_max_c"]) for r in rows.values()) < \
        0.97 * sum(abs(before[key] - r["actual_max_c"]) for key, r in rows.items())
    cut = dt.date(2024, 6, 10)
    changed = history.withColumn("temperature_max_c", F.when(F.col("date") >= cut, F.lit(55.5)).otherwise(F.col("temperature_max_c")))
    again = forecast.next_day_temperature_forecast(changed, daily).where(F.col("date") <= cut).collect()
    assert again and all(r["forecast_max_c"] == pytest.approx(rows[r["country_name"], r["date"]]["forecast_max_c"], abs=1e-9)
                         for r in again if (r["country_name"], r["date"]) in rows)
    new = helpers.table(spark, "weather_history", [day("New", dt.date(2024, 2, k), 4.0) for k in (1, 2)])
    found = forecast.next_day_temperature_forecast(new, helpers.table(spark, "daily_weather", [])).collect()
    assert [tuple(r) for r in found] == [("New", dt.date(2024, 2, 2), 4.0, 4.0)]


def test_backfill_windows_hold_exactly_the_missing_days(spark):
    first = dt.date(2025, 1, 1)
    stored = {"A": {0, 1, 4, 9}, "B": set(), "C": set(range(10)), "D": {3, 50}, "absent": {2}}
    daily = [day(name, first + k * DAY) for name, days in stored.items() for k in days]
    daily += [("D", first + 4 * DAY, *[None] * 5, T), ("D", first + 5 * DAY, *[None] * 4, 2.0, T)]
    places = helpers.table(spark, "countries", [country(name, 1.0, 2.0) for name in "ABCD"])
    found = fetches.backfill_requests(places, helpers.table(spark, "daily_weather", daily), "2025-01-01", "2025-01-15").collect()
    windows = {(r["country_name"], (r["start_date"] - first).days, (r["end_date"] - first).days, r["missing_days"]) for r in found}
    assert windows == {("A", 2, 3, 2), ("A", 5, 8, 4), ("B", 0, 9, 10), ("D", 0, 2, 3), ("D", 4, 4, 1), ("D", 6, 9, 4)}
    assert len(found) == 6 and found[0]["longitude"] == 2.0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_archive_readings_settle(spark, request, folder):
    parsed = wp.parsed_daily_rows(read_table(spark, request.getfixturevalue(folder), "weather_feed"))
    readings = defaultdict(list)
    for r in parsed.where("date is not null").collect():
        readings[r["country_name"], r["date"]].append((r["fetched_at"], r["fetch_id"], r["position"], [r[m] for m in MEASURES]))
    expected = defaultdict(lambda: [0, 0])
    for (_, date), rows in readings.items():
        *earlier, last = sorted(rows, key=lambda row: row[:3])
        for fetched, _, _, values in earlier:
            counts = expected[(fetched.date() - date).days]
            counts[0] += 1
            counts[1] += values == last[3]
    found = wp.archive_settling_by_lag(parsed).collect()
    assert {r["lag_days"]: [r["readings"], r["settled"]] for r in found} == expected
    assert all(r["settled_share"] == r["settled"] / r["readings"] for r in found)


def test_waits_are_compared_with_what_was_asked(spark):
    at = dt.datetime(2025, 1, 6, 2, 0, 0)
    attempts = [(1, 1, 1, 0.0, 429), (2, 1, 2, 2.5, 429), (2, 1, 2, 2.5, 429), (3, 1, 3, 9.0, 200), (4, 2, 1, 0.0, 429),
                (5, 3, 1, 0.0, 429), (6, 3, 3, 8.0, 200), (7, 3, 3, 7.0, 503), (8, 4, 1, 0.0, 429), (9, 4, 2, 1.0, 429)]
    feed = helpers.table(spark, "weather_feed", [
        (fetch, request, 1, "A", 0.0, 0.0, "", "", attempt, at + dt.timedelta(seconds=after), status, None)
        for fetch, request, attempt, after, status in attempts])
    headers = {1: [("X", "9"), ("retry-AFTER", " 2 "), ("Retry-After", "50")], 2: [("Retry-After", "Mon, 06 Jan 2025 02:00:10 GMT")],
               4: [("Retry-After", "-3")], 5: [("Retry-After", "7")], 8: [("Retry-After", "Sun, 05 Jan 2025 02:00:00 GMT")],
               9: [("Retry-After", None), ("Retry-After", "1")]}
    found = fetches.retry_after_compliance(feed, helpers.table(spark, "fetch_headers", list(headers.items()))).orderBy("fetch_id")
    assert [(r["fetch_id"], r["asked_seconds"], r["waited_seconds"], r["honoured"]) for r in found.collect()] == [
        (1, 2.0, 2.5, True), (2, 7.5, 6.5, False), (4, None, None, None), (5, 7.0, 7.0, True), (8, 0.0, 1.0, True),
        (9, None, None, None)]


def test_colliding_countries_become_one(spark, tmp_path):
    names = ["Norvale", " norvale", "NORVALE", "Éste", "Éste", "Else"]
    first = dt.date(2025, 1, 30)
    stored = {"Norvale": [0, 1], " norvale": [1, 2, 3], "NORVALE": [0, 4], "Éste": [0], "Else": [0, 40], "gone": [1]}
    daily = [day(name, first + k * DAY, float(k + 10 * len(name))) for name, days in stored.items() for k in days]
    wh = Warehouse(spark, str(tmp_path))
    wh.seed({"countries": helpers.table(spark, "countries", [country(n) for n in names]),
             "daily_weather": helpers.table(spark, "daily_weather", daily)})
    found = {(r["country_name"], (r["date"] - first).days): r["original_name"] for r in merge.merge_colliding_countries(wh).collect()}
    assert found == {(" norvale", 0): "NORVALE", (" norvale", 1): " norvale", (" norvale", 2): " norvale",
                     (" norvale", 3): " norvale", (" norvale", 4): "NORVALE", ("Éste", 0): "Éste", ("Else", 0): "Else",
                     ("Else", 40): "Else", ("gone", 1): "gone"}
    assert {r["country_name"] for r in wh.read("countries").collect()} == {" norvale", "Éste", "Else"}
    assert {r["country_name"] for r in wh.read("merged_countries").collect()} == {"Norvale", "NORVALE", "Éste"}
    before = as_rows(wh.read("daily_weather"))
    assert len(before) == len(found)
    assert as_rows(merge.merge_colliding_countries(wh).drop("original_name")) == before == as_rows(wh.read("daily_weather"))


def test_a_stop_leaves_all_tables_old(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.seed({"countries": helpers.table(spark, "countries", [country("A"), country("a")]),
             "daily_weather": helpers.table(spark, "daily_weather", [day("a", dt.date(2025, 1, 1))])})
    before = [as_rows(wh.read(name)) for name in ("countries", "daily_weather", "merged_countries")]
    monkeypatch.setattr(Warehouse, "list_entries", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge.merge_colliding_countries(wh)
    monkeypatch.undo()
    assert [as_rows(Warehouse(spark, wh.root).read(name)) for name in ("countries", "daily_weather", "merged_countries")] == before
    merge.merge_colliding_countries(wh)
    assert [wh.read(name).count() for name in ("countries", "daily_weather", "merged_countries")] == [1, 1, 1]


def test_an_incremental_load_writes_only_the_months_it_touches(spark, small_dir, tmp_path):
    daily = read_table(spark, small_dir, "daily_weather")
    wh = Warehouse(spark, str(tmp_path))
    wh.seed({"daily_weather": os.path.join(small_dir, "daily_weather.parquet")})
    assert as_rows(wh.read("daily_weather")) == as_rows(daily)
    update = helpers.table(spark, "daily_weather", [day("New", dt.date(2025, 3, 4)), day("New", dt.date(2024, 12, 31))])
    wh.commit("daily_weather", update, [dt.date(2025, 3, 1), dt.date(2024, 12, 1)])
    kept = daily.where("date < '2024-12-01' or date >= '2025-01-01'")
    assert as_rows(wh.read("daily_weather")) == as_rows(kept.unionByName(update))
    assert as_rows(wh.read("daily_weather", [dt.date(2025, 3, 1)], lasting=True)) == as_rows(update.where("date > '2025-01-01'"))
    written = {name for _, folders, _ in os.walk(tmp_path) for name in folders if name.startswith("month=")}
    assert written == {"month=2025-03-01", "month=2024-12-01"}
