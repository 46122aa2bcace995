"""Post-load data-quality checks.

Every check returns rows and never raises: a failing check is a row with
``passed = false`` and the count behind it. The report fuses the four checks on
``daily_weather`` into one scan, and offending rows stay on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_ORDER = ["countries_loaded", "weather_loaded", "weather_coverage", "temperature_order",
               "precipitation_non_negative", "sunshine_range", "raw_preserved"]


def temperature_order_broken() -> Column:
    """Both temperatures present and the maximum below the minimum."""
    tmax, tmin = F.col("temperature_max_c"), F.col("temperature_min_c")
    return tmax.isNotNull() & tmin.isNotNull() & (tmax < tmin)


def precipitation_negative() -> Column:
    return F.col("precipitation_mm") < 0


def sunshine_out_of_range() -> Column:
    s = F.col("sunshine_hours")
    return s.isNotNull() & ((s < 0) | (s > 24))


def _check(name: str, observed: Column, pass_when_zero: bool) -> list[Column]:
    passed = (observed == 0) if pass_when_zero else (observed > 0)
    return [F.lit(name).alias("check_name"), passed.alias("passed"),
            observed.cast("long").alias("observed")]


def _count_check(df: DataFrame, name: str, pass_when_zero: bool) -> DataFrame:
    return df.agg(F.count("*").alias("n")).select(*_check(name, F.col("n"), pass_when_zero))


def check_countries_loaded(countries: DataFrame) -> DataFrame:
    """countries holds at least one row."""
    return _count_check(countries, "countries_loaded", False)


def check_weather_loaded(daily: DataFrame) -> DataFrame:
    """daily_weather holds at least one row."""
    return _count_check(daily, "weather_loaded", False)


def countries_without_weather(countries: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored countries with no daily row at all (exact name match).

    The fact side is first reduced to its distinct names, which combines
    map-side: the anti join then sees one row per name instead of every fact
    row, so a place holding a large share of the facts cannot overload a task,
    and adaptive execution can broadcast the small side.
    """
    names = daily.select("country_name").distinct()
    return (countries.join(names, "country_name", "left_anti")
            .select("country_name", "capital_city"))


def check_weather_coverage(countries: DataFrame, daily: DataFrame) -> DataFrame:
    """Every stored country has at least one daily row, on any date."""
    return _count_check(countries_without_weather(countries, daily), "weather_coverage", True)


def _filtered_count_check(daily: DataFrame, name: str, broken: Column) -> DataFrame:
    return daily.agg(F.count_if(broken).alias("n")).select(*_check(name, F.col("n"), True))


def check_temperature_order(daily: DataFrame) -> DataFrame:
    """No stored day has its maximum below its minimum; equal values and NULLs pass."""
    return _filtered_count_check(daily, "temperature_order", temperature_order_broken())


def check_precipitation_non_negative(daily: DataFrame) -> DataFrame:
    """No stored precipitation is negative; NULL and 0 pass."""
    return _filtered_count_check(daily, "precipitation_non_negative", precipitation_negative())


def check_sunshine_range(daily: DataFrame) -> DataFrame:
    """Stored sunshine lies within 0 to 24 hours inclusive; NULLs pass."""
    return _filtered_count_check(daily, "sunshine_range", sunshine_out_of_range())


def check_raw_preserved(country_feed: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Both raw layers hold rows: landed country pages with HTTP 200 and stored payloads.

    observed is the smaller of the two counts.
    """
    pages = (country_feed.filter(F.col("http_status") == 200)
             .agg(F.count_distinct("response_id").alias("pages")))
    payloads = raw_weather.agg(F.count("*").alias("payloads"))
    both = pages.unionByName(payloads, allowMissingColumns=True).agg(
        F.least(F.max("pages"), F.max("payloads")).alias("n"))
    return both.select(*_check("raw_preserved", F.col("n"), False))


def verification_report(countries: DataFrame, daily: DataFrame, country_feed: DataFrame,
                        raw_weather: DataFrame) -> DataFrame:
    """The seven post-load checks as rows (check_no 1..7) with pass/fail and counts.

    The four fact-table checks share one aggregate over daily_weather.
    """
    fact = daily.agg(
        F.count("*").alias("weather_loaded"),
        F.count_if(temperature_order_broken()).alias("temperature_order"),
        F.count_if(precipitation_negative()).alias("precipitation_non_negative"),
        F.count_if(sunshine_out_of_range()).alias("sunshine_range"))
    fact_rows = fact.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("observed"))
        for name in ["weather_loaded", "temperature_order", "precipitation_non_negative",
                     "sunshine_range"]])))
    fact_rows = fact_rows.select(
        "check_name",
        F.when(F.col("check_name") == "weather_loaded", F.col("observed") > 0)
        .otherwise(F.col("observed") == 0).alias("passed"),
        "observed")
    parts = [check_countries_loaded(countries), fact_rows,
             check_weather_coverage(countries, daily),
             check_raw_preserved(country_feed, raw_weather)]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    order = F.array_position(F.array(*[F.lit(n) for n in CHECK_ORDER]), F.col("check_name"))
    return report.select(order.cast("int").alias("check_no"), "check_name", "passed",
                         "observed").orderBy("check_no")


def invalid_measure_rows(daily: DataFrame) -> DataFrame:
    """Stored days breaking a measure rule, one row per broken rule, with the offending value."""
    tmax, tmin = F.col("temperature_max_c"), F.col("temperature_min_c")
    rules = F.array(
        F.struct(F.when(temperature_order_broken(), F.lit("temperature_order")).alias("violation"),
                 (tmax - tmin).alias("value")),
        F.struct(F.when(precipitation_negative(), F.lit("negative_precipitation")).alias("violation"),
                 F.col("precipitation_mm").alias("value")),
        F.struct(F.when(sunshine_out_of_range(), F.lit("sunshine_range")).alias("violation"),
                 F.col("sunshine_hours").alias("value")))
    broken = F.filter(rules, lambda r: r["violation"].isNotNull())
    return (daily.select("country_name", "date", broken.alias("_r"))
            .filter(F.size("_r") > 0)
            .select("country_name", "date", F.inline("_r")))


def with_violation(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Parsed daily rows with the constraint of the fact table that each one breaks, NULL for good rows.

    'null_date' when the date is NULL, else 'unknown_country' when the name is
    not a stored country (exact match).
    """
    known = countries.select("country_name", F.lit(True).alias("_known")).dropDuplicates(
        ["country_name"])
    return parsed.join(known, "country_name", "left").withColumn("violation", violation(F.col("_known").isNotNull())).drop("_known")


def violation(known: Column) -> Column:
    """The constraint that a parsed day breaks, given whether its name is that of a stored country."""
    return F.when(F.col("date").isNull(), F.lit("null_date")).when(~known, F.lit("unknown_country"))


def constraint_violations(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Parsed daily rows that would break the fact table's constraints. A run with any row here is refused."""
    return (with_violation(parsed, countries).select("fetch_id", "position", "run_id", "country_name", "violation")
            .filter(F.col("violation").isNotNull()))


# Reference SQL (DuckDB) for the checks, over tables registered under their names.
CHECK_COUNTRIES_LOADED_SQL = """SELECT 'countries_loaded' AS check_name, count(*) > 0 AS passed,
count(*) AS observed FROM countries"""
CHECK_WEATHER_LOADED_SQL = """SELECT 'weather_loaded' AS check_name, count(*) > 0 AS passed,
count(*) AS observed FROM daily_weather"""
COUNTRIES_WITHOUT_WEATHER_SQL = """SELECT c.country_name, c.capital_city FROM countries c
WHERE NOT EXISTS (SELECT 1 FROM daily_weather d WHERE d.country_name = c.country_name)"""
CHECK_WEATHER_COVERAGE_SQL = f"""SELECT 'weather_coverage' AS check_name, count(*) = 0 AS passed,
count(*) AS observed FROM ({COUNTRIES_WITHOUT_WEATHER_SQL})"""
CHECK_TEMPERATURE_ORDER_SQL = """SELECT 'temperature_order' AS check_name,
count(*) FILTER (WHERE temperature_max_c < temperature_min_c) = 0 AS passed,
count(*) FILTER (WHERE temperature_max_c < temperature_min_c) AS observed FROM daily_weather"""
CHECK_PRECIPITATION_NON_NEGATIVE_SQL = """SELECT 'precipitation_non_negative' AS check_name,
count(*) FILTER (WHERE precipitation_mm < 0) = 0 AS passed,
count(*) FILTER (WHERE precipitation_mm < 0) AS observed FROM daily_weather"""
CHECK_SUNSHINE_RANGE_SQL = """SELECT 'sunshine_range' AS check_name,
count(*) FILTER (WHERE sunshine_hours < 0 OR sunshine_hours > 24) = 0 AS passed,
count(*) FILTER (WHERE sunshine_hours < 0 OR sunshine_hours > 24) AS observed FROM daily_weather"""
CHECK_RAW_PRESERVED_SQL = """SELECT 'raw_preserved' AS check_name, least(p, r) > 0 AS passed,
least(p, r) AS observed FROM
(SELECT count(DISTINCT response_id) AS p FROM country_feed WHERE http_status = 200),
(SELECT count(*) AS r FROM raw_weather)"""
VERIFICATION_REPORT_SQL = f"""
SELECT * FROM (
  SELECT 1 AS check_no, * FROM ({CHECK_COUNTRIES_LOADED_SQL})
  UNION ALL SELECT 2, * FROM ({CHECK_WEATHER_LOADED_SQL})
  UNION ALL SELECT 3, * FROM ({CHECK_WEATHER_COVERAGE_SQL})
  UNION ALL SELECT 4, * FROM ({CHECK_TEMPERATURE_ORDER_SQL})
  UNION ALL SELECT 5, * FROM ({CHECK_PRECIPITATION_NON_NEGATIVE_SQL})
  UNION ALL SELECT 6, * FROM ({CHECK_SUNSHINE_RANGE_SQL})
  UNION ALL SELECT 7, * FROM ({CHECK_RAW_PRESERVED_SQL})) ORDER BY check_no"""
INVALID_MEASURE_ROWS_SQL = """
SELECT country_name, date, 'temperature_order' AS violation, temperature_max_c - temperature_min_c AS value
FROM daily_weather WHERE temperature_max_c < temperature_min_c
UNION ALL SELECT country_name, date, 'negative_precipitation', precipitation_mm
FROM daily_weather WHERE precipitation_mm < 0
UNION ALL SELECT country_name, date, 'sunshine_range', sunshine_hours
FROM daily_weather WHERE sunshine_hours < 0 OR sunshine_hours > 24"""
