"""The three analytical views and the reports built on them.

Statistics are exact: measures are read as decimals, summed and divided
exactly, then rounded half away from zero to two places (see
``skyledger.functions.rounding``). Each view is one partial aggregate, one
shuffle on ``country_name`` and a final aggregate; map-side combining keeps a
hot country from loading one task. Top-k reports compile to a bounded
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.rounding import round_midpoint_avg, round_stat

VIEW_NAMES = {
    "avg_temperature_ranking": "v_avg_temperature_ranking",
    "rainfall_ranking": "v_most_rainfall",
    "period_summary": "v_30day_summary",
}


def avg_temperature_ranking(daily: DataFrame) -> DataFrame:
    """Countries by mean daily midpoint temperature, warmest first (ties by name)."""
    tmax, tmin = F.col("temperature_max_c"), F.col("temperature_min_c")
    out = (daily.filter(tmax.isNotNull() & tmin.isNotNull())
           .groupBy("country_name")
           .agg(round_midpoint_avg(tmax, tmin).alias("avg_temperature_c"),
                round_stat("avg", tmax).alias("avg_max_c"),
                round_stat("avg", tmin).alias("avg_min_c"),
                F.count("*").alias("days_observed")))
    return out.orderBy(F.col("avg_temperature_c").desc(), F.col("country_name").asc())


def rainfall_ranking(daily: DataFrame) -> DataFrame:
    """Countries by total precipitation, wettest first (ties by name)."""
    p = F.col("precipitation_mm")
    out = (daily.filter(p.isNotNull()).groupBy("country_name")
           .agg(round_stat("sum", p).alias("total_precipitation_mm"),
                round_stat("avg", p).alias("avg_daily_precipitation_mm"),
                F.count("*").alias("days_observed")))
    return out.orderBy(F.col("total_precipitation_mm").desc(), F.col("country_name").asc())


PERIOD_SUMMARY_COLUMNS = [
    "country_name", "capital_city", "population", "area_km2", "days_observed", "period_start",
    "period_end", "avg_temperature_c", "min_temperature_c", "max_temperature_c",
    "total_precipitation_mm", "avg_daily_precipitation_mm", "peak_wind_speed_kmh",
    "avg_wind_speed_kmh", "total_sunshine_hours", "avg_daily_sunshine_hours"]


def period_summary(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Every country's stored days: dimension attributes, counts, date range and
    rounded statistics of all five measures, ordered by name.

    The facts are aggregated before the join, so the join sees one row per
    country; adaptive execution broadcasts the smaller side when it is small.
    """
    c = F.col
    stats = daily.groupBy("country_name").agg(
        F.count("*").alias("days_observed"),
        F.min("date").alias("period_start"),
        F.max("date").alias("period_end"),
        round_midpoint_avg(c("temperature_max_c"), c("temperature_min_c")).alias("avg_temperature_c"),
        round_stat("min", c("temperature_min_c")).alias("min_temperature_c"),
        round_stat("max", c("temperature_max_c")).alias("max_temperature_c"),
        round_stat("sum", c("precipitation_mm")).alias("total_precipitation_mm"),
        round_stat("avg", c("precipitation_mm")).alias("avg_daily_precipitation_mm"),
        round_stat("max", c("wind_speed_max_kmh")).alias("peak_wind_speed_kmh"),
        round_stat("avg", c("wind_speed_max_kmh")).alias("avg_wind_speed_kmh"),
        round_stat("sum", c("sunshine_hours")).alias("total_sunshine_hours"),
        round_stat("avg", c("sunshine_hours")).alias("avg_daily_sunshine_hours"))
    dims = countries.select("country_name", "capital_city", "population", "area_km2")
    return stats.join(dims, "country_name", "inner").select(*PERIOD_SUMMARY_COLUMNS) \
        .orderBy("country_name")


def top_warmest(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k warmest countries as the run's preview prints them."""
    return avg_temperature_ranking(daily).limit(k).select("country_name", "avg_temperature_c")


def top_wettest(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k wettest countries as the run's preview prints them."""
    return rainfall_ranking(daily).limit(k).select("country_name", "total_precipitation_mm")


def country_summary_lookup(daily: DataFrame, countries: DataFrame, name: str) -> DataFrame:
    """The period summary of one exactly named country (zero or one row).

    The filter is on the grouping and join key, so Catalyst pushes it below the
    aggregate into both Parquet scans.
    """
    return period_summary(daily, countries).filter(F.col("country_name") == F.lit(name))


def top_sunniest(daily: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most total sunshine (NULLs last, ties by name)."""
    return (period_summary(daily, countries)
            .orderBy(F.col("total_sunshine_hours").desc_nulls_last(), F.col("country_name").asc())
            .limit(k).select("country_name", "total_sunshine_hours", "avg_daily_sunshine_hours"))


def coldest_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k coldest stored days by minimum temperature, over all countries."""
    return (daily.filter(F.col("temperature_min_c").isNotNull())
            .orderBy("temperature_min_c", "country_name", "date").limit(k)
            .select("country_name", "date", "temperature_min_c"))


def wettest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k stored days with the most precipitation, over all countries."""
    return (daily.filter(F.col("precipitation_mm").isNotNull())
            .orderBy(F.col("precipitation_mm").desc(), "country_name", "date").limit(k)
            .select("country_name", "date", "precipitation_mm"))


def register_views(spark: SparkSession, daily: DataFrame, countries: DataFrame) -> list[str]:
    """Drop and recreate the three views over the given tables, for SQL users.

    Call again after a load so the views see the newly written files.
    """
    views = {
        VIEW_NAMES["avg_temperature_ranking"]: avg_temperature_ranking(daily),
        VIEW_NAMES["rainfall_ranking"]: rainfall_ranking(daily),
        VIEW_NAMES["period_summary"]: period_summary(daily, countries),
    }
    for name, df in views.items():
        spark.catalog.dropTempView(name)
        df.createOrReplaceTempView(name)
    return list(views)


# Reference SQL (DuckDB) for the views, over tables registered under their own
# names. Stored values carry at most two decimals, so summing integer
# hundredths s over n values and taking sign(s) * ((2|s| + n) // 2n) / 100 is
# the exact mean rounded half away from zero; the midpoint uses n = 2 * rows.
_ROUND_AVG = "(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0)"


def _hund(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def _avg2(col: str) -> str:
    return _ROUND_AVG.format(s=f"sum({_hund(col)})", n=f"count({col})")


AVG_TEMPERATURE_RANKING_SQL = f"""
SELECT country_name,
       CAST({_ROUND_AVG.format(s="sum(" + _hund("temperature_max_c") + " + " + _hund("temperature_min_c") + ")", n="(2 * count(*))")} AS DOUBLE) AS avg_temperature_c,
       CAST({_avg2("temperature_max_c")} AS DOUBLE) AS avg_max_c,
       CAST({_avg2("temperature_min_c")} AS DOUBLE) AS avg_min_c,
       count(*) AS days_observed
FROM daily_weather
WHERE temperature_max_c IS NOT NULL AND temperature_min_c IS NOT NULL
GROUP BY country_name
ORDER BY avg_temperature_c DESC, country_name
"""

RAINFALL_RANKING_SQL = f"""
SELECT country_name,
       CAST(sum({_hund("precipitation_mm")}) / 100.0 AS DOUBLE) AS total_precipitation_mm,
       CAST({_avg2("precipitation_mm")} AS DOUBLE) AS avg_daily_precipitation_mm,
       count(*) AS days_observed
FROM daily_weather
WHERE precipitation_mm IS NOT NULL
GROUP BY country_name
ORDER BY total_precipitation_mm DESC, country_name
"""

PERIOD_SUMMARY_SQL = f"""
WITH s AS (
  SELECT country_name, count(*) AS days_observed, min(date) AS period_start, max(date) AS period_end,
         sum(CASE WHEN temperature_max_c IS NOT NULL AND temperature_min_c IS NOT NULL
                  THEN {_hund("temperature_max_c")} + {_hund("temperature_min_c")} END) AS mid_s,
         2 * count(CASE WHEN temperature_max_c IS NOT NULL AND temperature_min_c IS NOT NULL THEN 1 END) AS mid_n,
         min(temperature_min_c) AS min_t, max(temperature_max_c) AS max_t,
         sum({_hund("precipitation_mm")}) AS p_s, count(precipitation_mm) AS p_n,
         max(wind_speed_max_kmh) AS w_max, sum({_hund("wind_speed_max_kmh")}) AS w_s,
         count(wind_speed_max_kmh) AS w_n,
         sum({_hund("sunshine_hours")}) AS sun_s, count(sunshine_hours) AS sun_n
  FROM daily_weather GROUP BY country_name)
SELECT s.country_name, c.capital_city, c.population, c.area_km2, s.days_observed,
       s.period_start, s.period_end,
       CAST(CASE WHEN mid_n > 0 THEN {_ROUND_AVG.format(s="mid_s", n="mid_n")} END AS DOUBLE) AS avg_temperature_c,
       CAST(round(CAST(min_t AS DECIMAL(18,6)), 2) AS DOUBLE) AS min_temperature_c,
       CAST(round(CAST(max_t AS DECIMAL(18,6)), 2) AS DOUBLE) AS max_temperature_c,
       CAST(p_s / 100.0 AS DOUBLE) AS total_precipitation_mm,
       CAST(CASE WHEN p_n > 0 THEN {_ROUND_AVG.format(s="p_s", n="p_n")} END AS DOUBLE) AS avg_daily_precipitation_mm,
       CAST(round(CAST(w_max AS DECIMAL(18,6)), 2) AS DOUBLE) AS peak_wind_speed_kmh,
       CAST(CASE WHEN w_n > 0 THEN {_ROUND_AVG.format(s="w_s", n="w_n")} END AS DOUBLE) AS avg_wind_speed_kmh,
       CAST(sun_s / 100.0 AS DOUBLE) AS total_sunshine_hours,
       CAST(CASE WHEN sun_n > 0 THEN {_ROUND_AVG.format(s="sun_s", n="sun_n")} END AS DOUBLE) AS avg_daily_sunshine_hours
FROM s JOIN countries c ON c.country_name = s.country_name
ORDER BY s.country_name
"""

TOP_WARMEST_SQL = f"SELECT country_name, avg_temperature_c FROM ({AVG_TEMPERATURE_RANKING_SQL}) LIMIT 5"
TOP_WETTEST_SQL = f"SELECT country_name, total_precipitation_mm FROM ({RAINFALL_RANKING_SQL}) LIMIT 5"
TOP_SUNNIEST_SQL = f"""SELECT country_name, total_sunshine_hours, avg_daily_sunshine_hours
FROM ({PERIOD_SUMMARY_SQL}) ORDER BY total_sunshine_hours DESC NULLS LAST, country_name LIMIT 10"""
COUNTRY_SUMMARY_LOOKUP_SQL = f"SELECT * FROM ({PERIOD_SUMMARY_SQL}) WHERE country_name = 'Ostrevania'"
COLDEST_DAYS_SQL = """SELECT country_name, date, temperature_min_c FROM daily_weather
WHERE temperature_min_c IS NOT NULL ORDER BY temperature_min_c, country_name, date LIMIT 5"""
WETTEST_DAYS_SQL = """SELECT country_name, date, precipitation_mm FROM daily_weather
WHERE precipitation_mm IS NOT NULL ORDER BY precipitation_mm DESC, country_name, date LIMIT 10"""
