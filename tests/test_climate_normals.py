"""Climate normals over both stored tables."""

from __future__ import annotations

import datetime as dt

from skyledger.operators.analytics import capital_climate_normals, monthly_climate_anomalies
from tests import helpers

T = dt.datetime(2025, 4, 2)


def test_each_day_counts_once_and_newer_rows_win(spark):
    # Made-up days of one place in three years.
    history = [("Norvale", dt.date(2023, 3, 1), 4.0, -2.0, 1.0, 0.0, 0.0, T),
               ("Norvale", dt.date(2024, 3, 1), 5.0, None, 2.0, 0.0, 0.0, T),
               ("Norvale", dt.date(2025, 3, 1), 99.0, 99.0, 99.0, 0.0, 0.0, T)]
    daily = [("Norvale", dt.date(2025, 3, 1), 7.01, None, None, 0.0, 0.0, T),
             ("Norvale", dt.date(2025, 4, 1), None, None, None, 0.0, 0.0, T)]
    found = capital_climate_normals(helpers.table(spark, "weather_history", history),
                                    helpers.table(spark, "daily_weather", daily)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [("Norvale", 3, 3, 3, 5.34, -2.0, 1.5), ("Norvale", 4, 1, 1, None, None, None)]


def test_months_are_compared_with_all_years(spark):
    history = [("Norvale", dt.date(year, 3, 1), high, None, rain, 0.0, 0.0, T)
               for year, high, rain in ((2022, 1.0, 0.0), (2023, 2.0, None), (2024, 6.01, 3.0))]
    daily = [("Norvale", dt.date(2024, 3, 2), 8.0, None, None, 0.0, 0.0, T)]
    found = monthly_climate_anomalies(helpers.table(spark, "weather_history", history),
                                      helpers.table(spark, "daily_weather", daily)).orderBy("month").collect()
    # The normal high is (1 + 2 + 6.01 + 8) / 4 = 4.25, the normal rain 1.5.
    assert [tuple(r)[1:] for r in found] == [
        (dt.date(2022, 3, 1), 1, 1.0, None, 0.0, -3.25, None, -1.5), (dt.date(2023, 3, 1), 1, 2.0, None, None, -2.25, None, None),
        (dt.date(2024, 3, 1), 2, 7.01, None, 3.0, 2.76, None, 1.5)]
