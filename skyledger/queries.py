"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
tables (``<tables_dir>/<name>.parquet``) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``skyledger.operators``, ``skyledger.plans`` and ``skyledger.streaming``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import analytics, fetches, forecast, neighbours, quality, reconcile, region, runs
from skyledger.operators import weather_payloads as wp
from skyledger.plans import jobs, merge, pipeline, repair, versions, views
from skyledger.plans.views import VIEW_NAMES
from skyledger.plans.warehouse import Warehouse, working_warehouse
from skyledger.sources.tables import read_table

# Defaults of the parameterised jobs.
LOOKUP_NAME = "Ostrevania"
AS_OF_DATE = "2025-12-31"
AS_OF_TIME = "2025-12-31 00:00:00"
INCREMENTAL_SINCE = "2025-07-01 00:00:00"
WINDOW_AS_OF = dt.date(2025, 5, 5)
FIRST_ALERT_DATE = dt.date(2025, 1, 1)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Views and reports over the stored tables.
def avg_temperature_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries by mean daily midpoint temperature, warmest first."""
    return views.avg_temperature_ranking(_t(spark, tables_dir, "daily_weather"))


def rainfall_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries by total precipitation, wettest first."""
    return views.rainfall_ranking(_t(spark, tables_dir, "daily_weather"))


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension attributes plus counts, date range and rounded statistics per country."""
    return views.period_summary(_t(spark, tables_dir, "daily_weather"),
                                _t(spark, tables_dir, "countries"))


def top_warmest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five warmest countries, as a run's preview prints them."""
    return views.top_warmest(_t(spark, tables_dir, "daily_weather"))


def top_wettest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five wettest countries, as a run's preview prints them."""
    return views.top_wettest(_t(spark, tables_dir, "daily_weather"))


def country_summary_lookup(spark: SparkSession, tables_dir: str,
                           name: str = LOOKUP_NAME) -> DataFrame:
    """The period summary of one exactly named country."""
    return views.country_summary_lookup(_t(spark, tables_dir, "daily_weather"),
                                        _t(spark, tables_dir, "countries"), name)


def coldest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five coldest stored days over all countries."""
    return views.coldest_days(_t(spark, tables_dir, "daily_weather"))


def wettest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored days with the most precipitation."""
    return views.wettest_days(_t(spark, tables_dir, "daily_weather"))


def top_sunniest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most total sunshine."""
    return views.top_sunniest(_t(spark, tables_dir, "daily_weather"),
                              _t(spark, tables_dir, "countries"))


# Data-quality checks.
def check_countries_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: countries holds at least one row."""
    return quality.check_countries_loaded(_t(spark, tables_dir, "countries"))


def check_weather_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: daily_weather holds at least one row."""
    return quality.check_weather_loaded(_t(spark, tables_dir, "daily_weather"))


def check_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: every stored country has a daily row."""
    return quality.check_weather_coverage(_t(spark, tables_dir, "countries"),
                                          _t(spark, tables_dir, "daily_weather"))


def check_temperature_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: no day has its maximum below its minimum."""
    return quality.check_temperature_order(_t(spark, tables_dir, "daily_weather"))


def check_precipitation_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: no stored precipitation is negative."""
    return quality.check_precipitation_non_negative(_t(spark, tables_dir, "daily_weather"))


def check_sunshine_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: sunshine lies within 0 to 24 hours."""
    return quality.check_sunshine_range(_t(spark, tables_dir, "daily_weather"))


def check_raw_preserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: both raw layers hold rows."""
    return quality.check_raw_preserved(_t(spark, tables_dir, "country_feed"),
                                       _t(spark, tables_dir, "raw_weather"))


def countries_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored countries with no daily row, the offenders of the coverage check."""
    return quality.countries_without_weather(_t(spark, tables_dir, "countries"),
                                             _t(spark, tables_dir, "daily_weather"))


def verification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven post-load checks in one report."""
    return quality.verification_report(
        _t(spark, tables_dir, "countries"), _t(spark, tables_dir, "daily_weather"),
        _t(spark, tables_dir, "country_feed"), _t(spark, tables_dir, "raw_weather"))


def invalid_measure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days breaking a measure rule, one row per rule, for quarantine."""
    return quality.invalid_measure_rows(_t(spark, tables_dir, "daily_weather"))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed daily rows that would break the fact table's constraints."""
    return quality.constraint_violations(wp.parsed_daily_rows(_t(spark, tables_dir, "weather_feed")),
                                         _t(spark, tables_dir, "countries"))


# Analytics over the stored facts.
def monthly_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and month: day count and unrounded statistics."""
    return analytics.monthly_country_summary(_t(spark, tables_dir, "daily_weather"))


def capital_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean highs, lows and rainfall per country and calendar month over all stored years."""
    return analytics.capital_climate_normals(_t(spark, tables_dir, "weather_history"),
                                             _t(spark, tables_dir, "daily_weather"))


def monthly_climate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer or wetter each stored month was than normal for that country and calendar month."""
    return analytics.monthly_climate_anomalies(_t(spark, tables_dir, "weather_history"), _t(spark, tables_dir, "daily_weather"))


def next_day_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecasts of the maximum temperature over most of 2024, beside what was observed."""
    return forecast.next_day_temperature_forecast(_t(spark, tables_dir, "weather_history"), _t(spark, tables_dir, "daily_weather"))


def neighbour_filled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing inside a country's stored series, with the measures of the nearest country that has them."""
    return neighbours.neighbour_filled_days(_t(spark, tables_dir, "daily_weather"), _t(spark, tables_dir, "countries"))


def _days_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_weather as loading all landed runs would leave it, without writing any table."""
    return jobs.weather_load(*(_t(spark, tables_dir, name) for name in ["weather_feed", "daily_weather", "countries", "run_log"]))


def backfill_requests(spark: SparkSession, tables_dir: str, first_date: str = "2024-12-01", as_of: str = AS_OF_DATE) -> DataFrame:
    """The weather windows that would close every hole left after all landed runs."""
    return fetches.backfill_requests(_t(spark, tables_dir, "countries"), _days_after_load(spark, tables_dir), first_date, as_of)


def rolling_7day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean maximum temperature over the seven days ending each stored day."""
    return analytics.rolling_7day_temperature(_t(spark, tables_dir, "daily_weather"))


def extreme_days_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's hottest and coldest stored day."""
    return analytics.extreme_days_per_country(_t(spark, tables_dir, "daily_weather"))


def missing_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days between a country's stored days."""
    return analytics.missing_day_gaps(_t(spark, tables_dir, "daily_weather"))


def temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of daily maxima per country."""
    return analytics.temperature_percentiles(_t(spark, tables_dir, "daily_weather"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per country."""
    return analytics.approx_temperature_quantiles(_t(spark, tables_dir, "daily_weather"))


def longest_dry_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's longest run of consecutive dry days."""
    return analytics.longest_dry_spell(_t(spark, tables_dir, "daily_weather"))


def wettest_country_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country with the most precipitation in each month."""
    return analytics.wettest_country_per_month(_t(spark, tables_dir, "daily_weather"))


def climate_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries grouped into climate profiles by k-means."""
    return analytics.climate_profile_clusters(_t(spark, tables_dir, "daily_weather"))


def monthly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and month: stored days against days in the month."""
    return analytics.monthly_coverage(_t(spark, tables_dir, "daily_weather"))


def lookback_requests(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE,
                      lookback_days: int = 30) -> DataFrame:
    """Every stored country's weather window ending five days before ``as_of``."""
    return fetches.lookback_requests(_t(spark, tables_dir, "countries"), as_of, lookback_days)


# Weather feed: payloads.
def parsed_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful weather payload as one typed row per reported day."""
    return wp.parsed_daily_rows(_t(spark, tables_dir, "weather_feed"))


def ragged_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric arrays whose length differs from the time array."""
    return wp.ragged_series(_t(spark, tables_dir, "weather_feed"))


def window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose dates do not cover the requested window exactly."""
    return wp.window_completeness(_t(spark, tables_dir, "weather_feed"))


def measure_value_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric elements that are not plain finite numbers, with their coerced value."""
    return wp.measure_value_coercion(_t(spark, tables_dir, "weather_feed"))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose values changed between fetches."""
    return wp.revision_history(wp.parsed_daily_rows(_t(spark, tables_dir, "weather_feed"),
                                                    dedupe=False))


def archive_settling_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon after a day the archive's values for it stop changing."""
    return wp.archive_settling_by_lag(wp.parsed_daily_rows(_t(spark, tables_dir, "weather_feed"), dedupe=False))


def rebuild_daily_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows rebuilt from the stored raw payloads."""
    return wp.rebuild_daily_from_raw(_t(spark, tables_dir, "raw_weather"))


def raw_clean_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days missing from or differing with the rebuilt ones."""
    return reconcile.raw_clean_reconciliation(_t(spark, tables_dir, "daily_weather"), _t(spark, tables_dir, "raw_weather"))


# Weather feed: fetch statistics.
def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's attempts, outcome, final status and back-off."""
    return fetches.fetch_attempt_summary(_t(spark, tables_dir, "weather_feed"))


def failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that never got a usable response."""
    return fetches.failed_fetches(_t(spark, tables_dir, "weather_feed"))


def fetch_failure_rate_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: requests, attempts, rate limiting and failed requests."""
    return fetches.fetch_failure_rate_by_run(_t(spark, tables_dir, "weather_feed"))


def rate_limited_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations rate limited most."""
    return fetches.rate_limited_locations(_t(spark, tables_dir, "weather_feed"))


def retry_after_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the attempt after each rate-limited one waited as long as the service asked."""
    return fetches.retry_after_compliance(_t(spark, tables_dir, "weather_feed"), _t(spark, tables_dir, "fetch_headers"))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses written more than once, in both feeds."""
    return fetches.duplicate_landings(_t(spark, tables_dir, "weather_feed"),
                                      _t(spark, tables_dir, "country_feed"))


def off_schedule_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose window differs from the one their run implies."""
    return fetches.off_schedule_requests(_t(spark, tables_dir, "weather_feed"),
                                         _t(spark, tables_dir, "run_log"))


def resume_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations fetched before a stop, on restart, or both."""
    return fetches.resume_stopped_runs(_t(spark, tables_dir, "run_log"),
                                       _t(spark, tables_dir, "weather_feed"))


def stale_locations(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TIME) -> DataFrame:
    """Stored countries without a successful fetch in the 30 days before ``as_of``."""
    return fetches.stale_locations(_t(spark, tables_dir, "countries"),
                                   _t(spark, tables_dir, "weather_feed"), as_of)


def approx_distinct_locations_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locations requested per run."""
    return fetches.approx_distinct_locations_per_run(_t(spark, tables_dir, "weather_feed"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: status, requests, outcomes and refusal."""
    return runs.run_summary(_t(spark, tables_dir, "run_log"), _t(spark, tables_dir, "weather_feed"),
                     _t(spark, tables_dir, "countries"))


def run_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: wall time, attempts, back-off and attempt rate."""
    return runs.run_duration_summary(_t(spark, tables_dir, "run_log"), _t(spark, tables_dir, "weather_feed"))


def unlogged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose weather the loads leave out because run_log lacks them."""
    return runs.unlogged_runs(_t(spark, tables_dir, "run_log"), _t(spark, tables_dir, "weather_feed"))


# Load jobs: each starts a warehouse from the stored tables, writes what the load changes and returns the new table.
def _stored(tables_dir: str, names: list[str]) -> dict[str, str]:
    """The addresses of stored tables; a warehouse lists them instead of copying their rows."""
    return {name: f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names}


def _loaded(spark: SparkSession, tables_dir: str, stored: list[str], load: Callable[[Warehouse], None],
            result: str) -> DataFrame:
    """The table ``result`` after ``load`` wrote to a working warehouse that began with the ``stored`` tables."""
    with working_warehouse(spark) as wh:
        wh.seed(_stored(tables_dir, stored))
        load(wh)
        return wh.read(result, lasting=True)


def country_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """countries after upserting every valid landed record by exact name."""
    feed = _t(spark, tables_dir, "country_feed")
    return _loaded(spark, tables_dir, ["countries"], lambda wh: pipeline.load_countries(wh, feed, None), "countries")


def weather_load_job(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    """daily_weather after applying every run in order (or those started since a time), refusing broken runs."""
    feed, log, countries = (_t(spark, tables_dir, name) for name in ["weather_feed", "run_log", "countries"])
    return _loaded(spark, tables_dir, ["daily_weather"],
                   lambda wh: pipeline.load_weather(wh, feed, log, since=since, reference_countries=countries),
                   "daily_weather")


def incremental_weather_load(spark: SparkSession, tables_dir: str,
                             since: str = INCREMENTAL_SINCE) -> DataFrame:
    """daily_weather after applying only the runs started since ``since``."""
    return weather_load_job(spark, tables_dir, since)


def repair_refused_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_weather after loading all runs without the rows that break constraints, with the origin of recovered days."""
    feed, log, countries = (_t(spark, tables_dir, name) for name in ["weather_feed", "run_log", "countries"])
    with working_warehouse(spark) as wh:
        wh.seed(_stored(tables_dir, ["daily_weather"]))
        return repair.repair_refused_runs(wh, feed, log, countries)


def daily_weather_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each stored day had as runs were loaded, with the run and fetch that brought it."""
    state = versions.daily_weather_versions(*(_t(spark, tables_dir, name) for name in [
        "weather_feed", "daily_weather", "countries", "run_log"]))
    return _loaded(spark, tables_dir, [], lambda wh: wh.commit("daily_weather_versions", state), "daily_weather_versions")


def merge_colliding_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_weather after countries whose names differ only in form were merged, with the name each row had before."""
    with working_warehouse(spark) as wh:
        wh.seed(_stored(tables_dir, ["countries", "daily_weather"]))
        return merge.merge_colliding_countries(wh)


def malformed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 responses that cannot be read as a daily series, from the quarantine table."""
    found = wp.malformed_payloads(_t(spark, tables_dir, "weather_feed")).withColumn("loaded_at", F.current_timestamp())
    return _loaded(spark, tables_dir, [], lambda wh: wh.commit("malformed_payloads", found),
                   "malformed_payloads").drop("loaded_at")


def raw_weather_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_weather after keeping the latest successful payload per country."""
    state = jobs.raw_weather_upsert(_t(spark, tables_dir, "raw_weather"), _t(spark, tables_dir, "weather_feed"))
    return _loaded(spark, tables_dir, [], lambda wh: wh.commit("raw_weather", state), "raw_weather")


def raw_country_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest successful country-list fetch, every usable page whole."""
    feed = _t(spark, tables_dir, "country_feed")
    return _loaded(spark, tables_dir, [], lambda wh: pipeline.overwrite_raw_snapshot(wh, feed, None),
                   "raw_countries").drop("loaded_at")


def refreshed_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period summary after loading all landed countries and weather.

    Writes the countries and the touched months of daily_weather (references checked against the stored countries),
    registers the views over both tables and returns the summary view.
    """
    country_feed, feed, countries, log = (_t(spark, tables_dir, name) for name in [
        "country_feed", "weather_feed", "countries", "run_log"])
    with working_warehouse(spark) as wh:
        wh.seed(_stored(tables_dir, ["daily_weather"]))
        wh.commit("countries", jobs.country_load(country_feed, countries))
        pipeline.upsert_daily_weather(wh, jobs.accepted_daily_updates(feed, countries, log), None)
        views.register_views(spark, wh.read("daily_weather", lasting=True), wh.read("countries", lasting=True))
    return spark.table(VIEW_NAMES["period_summary"])


STORED = ["countries", "daily_weather", "raw_weather"]


def _window_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None, lookback_days: int) -> DataFrame:
    """daily_weather after the load of one window, by default the newest run's; views keep the tables and the report."""
    feeds = [_t(spark, tables_dir, name) for name in ["country_feed", "weather_feed", "run_log"]]
    if as_of is None:
        as_of, lookback_days = pipeline.newest_window(feeds[0], feeds[2])
    with working_warehouse(spark) as wh:
        result = pipeline.run_window(spark, wh.root, *feeds, as_of, lookback_days, seed=_stored(tables_dir, STORED))
        pipeline.register_result(result)
        daily = wh.read("daily_weather", lasting=True)
        views.register_views(spark, daily, wh.read("countries", lasting=True))
    return daily


def weather_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest scheduled run for its window, into a warehouse that starts from the stored tables; returns its checks."""
    _window_run(spark, tables_dir, None, 0)
    return spark.table("run_checks")


def window_run(spark: SparkSession, tables_dir: str, as_of: dt.date = WINDOW_AS_OF, lookback_days: int = 30) -> DataFrame:
    """daily_weather after the whole load for one as-of date and window length."""
    return _window_run(spark, tables_dir, as_of, lookback_days)
