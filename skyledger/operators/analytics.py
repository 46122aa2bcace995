"""Analytics over the stored daily facts.

Per-country statistics aggregate with map-side combining. Sequence questions
(rolling means, gaps, dry spells) use windows partitioned by country and
ordered by date; a country's partition holds at most one row per calendar day
of the stored span, so it stays small even for the busiest place.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.rounding import round_stat


def monthly_country_summary(daily: DataFrame) -> DataFrame:
    """Per country and calendar month: day count and unrounded statistics."""
    return (daily.groupBy("country_name", F.trunc("date", "month").alias("month"))
            .agg(F.count("*").alias("days_observed"),
                 F.avg("temperature_max_c").alias("avg_max_c"),
                 F.avg("temperature_min_c").alias("avg_min_c"),
                 F.sum("precipitation_mm").alias("total_precipitation_mm"),
                 F.max("wind_speed_max_kmh").alias("peak_wind_speed_kmh"),
                 F.sum("sunshine_hours").alias("total_sunshine_hours")))


def rolling_7day_temperature(daily: DataFrame) -> DataFrame:
    """Mean maximum temperature over the seven calendar days ending each stored day.

    A range frame on the day number counts only stored rows; missing dates
    are not filled.
    """
    day = F.unix_date("date")
    frame = (Window.partitionBy("country_name").orderBy(day).rangeBetween(-6, 0))
    tmax = F.col("temperature_max_c")
    return daily.select("country_name", "date",
                        F.avg(tmax).over(frame).alias("avg_max_7d"),
                        F.count(tmax).over(frame).cast("int").alias("days_in_window"))


def extreme_days_per_country(daily: DataFrame) -> DataFrame:
    """Each country's hottest and coldest stored day; ties go to the earliest date."""
    tmax, tmin = F.col("temperature_max_c"), F.col("temperature_min_c")
    warm = F.max(F.when(tmax.isNotNull(),
                        F.struct(tmax.alias("v"), (-F.unix_date("date")).alias("k"),
                                 F.col("date").alias("d"))))
    cold = F.min(F.when(tmin.isNotNull(),
                        F.struct(tmin.alias("v"), F.col("date").alias("d"))))
    out = daily.groupBy("country_name").agg(warm.alias("_w"), cold.alias("_c"))
    return out.select("country_name", F.col("_w.d").alias("warmest_date"),
                      F.col("_w.v").alias("warmest_max_c"), F.col("_c.d").alias("coldest_date"),
                      F.col("_c.v").alias("coldest_min_c"))


def missing_day_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing calendar days between a country's consecutive stored days."""
    order = Window.partitionBy("country_name").orderBy("date")
    prev = F.lag("date").over(order)
    pairs = daily.select("country_name", prev.alias("_prev"), F.col("date").alias("_next"))
    gaps = pairs.filter(F.datediff("_next", "_prev") > 1)
    return gaps.select("country_name", F.date_add("_prev", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "_prev") - 1).cast("int").alias("missing_days"))


def temperature_percentiles(daily: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of daily maxima."""
    tmax = F.col("temperature_max_c")
    out = daily.groupBy("country_name").agg(
        F.count(tmax).alias("n"),
        F.percentile(tmax, F.array(F.lit(0.5), F.lit(0.9))).alias("_p"))
    return out.select("country_name", "n", F.col("_p")[0].alias("median_max_c"),
                      F.col("_p")[1].alias("p90_max_c"))


def approx_temperature_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima with bounded sketches.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error is
    at most n / accuracy, and always returns one of the values.
    """
    tmax = F.col("temperature_max_c")
    out = daily.groupBy("country_name").agg(
        F.count(tmax).alias("n"),
        F.percentile_approx(tmax, [0.5, 0.9], accuracy).alias("_p"))
    return out.select("country_name", "n", F.col("_p")[0].alias("median_max_c"),
                      F.col("_p")[1].alias("p90_max_c"))


def longest_dry_spell(daily: DataFrame) -> DataFrame:
    """Each country's longest run of consecutive dry days (precipitation exactly 0).

    Gaps and islands: among dry days, day number minus row number is constant
    along a run of consecutive dates. The earliest spell wins ties; countries
    without a dry day get 0 and NULL.
    """
    dry = daily.filter(F.col("precipitation_mm") == 0)
    rn = F.row_number().over(Window.partitionBy("country_name").orderBy("date"))
    islands = dry.select("country_name", "date", (F.unix_date("date") - rn).alias("_island"))
    spells = islands.groupBy("country_name", "_island").agg(
        F.count("*").alias("days"), F.min("date").alias("start"))
    best = spells.groupBy("country_name").agg(
        F.max(F.struct(F.col("days"), (-F.unix_date("start")).alias("k"),
                       F.col("start"))).alias("_b"))
    names = daily.select("country_name").distinct()
    return names.join(best, "country_name", "left").select(
        "country_name", F.coalesce(F.col("_b.days"), F.lit(0)).cast("int").alias("spell_days"),
        F.col("_b.start").alias("spell_start"))


def wettest_country_per_month(daily: DataFrame) -> DataFrame:
    """For each calendar month, the country with the most stored precipitation.

    Ties go to the smallest name: ``min(struct(-total, name))`` per month.
    """
    p = F.col("precipitation_mm")
    totals = (daily.filter(p.isNotNull())
              .groupBy(F.trunc("date", "month").alias("month"), "country_name")
              .agg(F.sum(p).alias("total_precipitation_mm")))
    best = totals.groupBy("month").agg(
        F.min(F.struct((-F.col("total_precipitation_mm")).alias("k"), F.col("country_name"),
                       F.col("total_precipitation_mm"))).alias("_b"))
    return best.select("month", F.col("_b.country_name").alias("country_name"),
                       F.col("_b.total_precipitation_mm").alias("total_precipitation_mm"))


PROFILE_FEATURES = {"mean_max_c": "temperature_max_c", "mean_min_c": "temperature_min_c",
                    "mean_precipitation_mm": "precipitation_mm", "mean_wind_kmh": "wind_speed_max_kmh",
                    "mean_sunshine_h": "sunshine_hours"}


def climate_features(daily: DataFrame) -> DataFrame:
    """Per-country means of the finite values of the five measures, NULL where there are none."""
    return daily.groupBy("country_name").agg(*[
        F.avg(F.when(F.abs(measure) < float("inf"), F.col(measure))).alias(name)
        for name, measure in PROFILE_FEATURES.items()])


def climate_profile_clusters(daily: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group countries into k climate profiles with k-means on standardised means.

    One row per country: its profile number and the features. A country that
    lacks a measure counts as average in it. Training runs distributed in Spark
    ML (k-means||).
    """
    feats = climate_features(daily)
    average = feats.agg(*[F.avg(f).alias(f) for f in PROFILE_FEATURES]).first()
    filled = feats.select("*", *[F.coalesce(f, F.lit(average[f]), F.lit(0.0)).alias(f"_{f}") for f in PROFILE_FEATURES])
    assembled = VectorAssembler(inputCols=[f"_{f}" for f in PROFILE_FEATURES], outputCol="_raw").transform(filled)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="profile").fit(scaled)
    return model.transform(scaled).select(
        "country_name", F.col("profile").cast("int").alias("profile"), *PROFILE_FEATURES)


# Reference SQL (DuckDB) over tables registered under their own names.
MONTHLY_COUNTRY_SUMMARY_SQL = """
SELECT country_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days_observed,
       avg(temperature_max_c) AS avg_max_c, avg(temperature_min_c) AS avg_min_c,
       sum(precipitation_mm) AS total_precipitation_mm, max(wind_speed_max_kmh) AS peak_wind_speed_kmh,
       sum(sunshine_hours) AS total_sunshine_hours
FROM daily_weather GROUP BY 1, 2"""
ROLLING_7DAY_TEMPERATURE_SQL = """
SELECT a.country_name, a.date, avg(b.temperature_max_c) AS avg_max_7d,
       CAST(count(b.temperature_max_c) AS INTEGER) AS days_in_window
FROM daily_weather a LEFT JOIN daily_weather b
  ON b.country_name = a.country_name AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.country_name, a.date"""
EXTREME_DAYS_PER_COUNTRY_SQL = """
SELECT country_name,
       arg_min(date, struct_pack(v := -temperature_max_c, d := date)) FILTER (WHERE temperature_max_c IS NOT NULL) AS warmest_date,
       max(temperature_max_c) AS warmest_max_c,
       arg_min(date, struct_pack(v := temperature_min_c, d := date)) FILTER (WHERE temperature_min_c IS NOT NULL) AS coldest_date,
       min(temperature_min_c) AS coldest_min_c
FROM daily_weather GROUP BY country_name"""
MISSING_DAY_GAPS_SQL = """
SELECT country_name, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS missing_days
FROM (SELECT country_name, date, lag(date) OVER (PARTITION BY country_name ORDER BY date) AS prev
      FROM daily_weather) WHERE date - prev > 1"""
TEMPERATURE_PERCENTILES_SQL = """
SELECT country_name, count(temperature_max_c) AS n,
       quantile_cont(temperature_max_c, 0.5) AS median_max_c,
       quantile_cont(temperature_max_c, 0.9) AS p90_max_c
FROM daily_weather GROUP BY country_name"""
LONGEST_DRY_SPELL_SQL = """
WITH dry AS (SELECT country_name, date,
                    date - CAST(row_number() OVER (PARTITION BY country_name ORDER BY date) AS INTEGER) AS island
             FROM daily_weather WHERE precipitation_mm = 0),
     spells AS (SELECT country_name, count(*) AS days, min(date) AS start FROM dry GROUP BY country_name, island),
     best AS (SELECT country_name, arg_max(start, struct_pack(d := days, k := -epoch(start))) AS start,
                     max(days) AS days FROM spells GROUP BY country_name)
SELECT n.country_name, CAST(coalesce(b.days, 0) AS INTEGER) AS spell_days, b.start AS spell_start
FROM (SELECT DISTINCT country_name FROM daily_weather) n LEFT JOIN best b USING (country_name)"""
WETTEST_COUNTRY_PER_MONTH_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_name,
                  sum(precipitation_mm) AS total_precipitation_mm
           FROM daily_weather WHERE precipitation_mm IS NOT NULL GROUP BY 1, 2)
SELECT month, arg_min(country_name, struct_pack(k := -total_precipitation_mm, n := country_name)) AS country_name,
       max(total_precipitation_mm) AS total_precipitation_mm
FROM t GROUP BY month"""


def monthly_coverage(daily: DataFrame) -> DataFrame:
    """Per country and calendar month: stored days against the days in the month.

    complete_days counts days with all five measures present; coverage is
    days_stored / days_in_month. Months without any stored day are absent.
    """
    measures = ["temperature_max_c", "temperature_min_c", "precipitation_mm",
                "wind_speed_max_kmh", "sunshine_hours"]
    complete = F.lit(True)
    for m in measures:
        complete = complete & F.col(m).isNotNull()
    out = daily.groupBy("country_name", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days_stored"), F.count_if(complete).alias("complete_days"))
    days_in_month = F.dayofmonth(F.last_day("month"))
    return out.select("country_name", "month", "days_stored",
                      days_in_month.cast("int").alias("days_in_month"), "complete_days",
                      (F.col("days_stored") / days_in_month).alias("coverage"))


MONTHLY_COVERAGE_SQL = """
SELECT country_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days_stored,
       CAST(day(last_day(min(date))) AS INTEGER) AS days_in_month,
       count(*) FILTER (WHERE temperature_max_c IS NOT NULL AND temperature_min_c IS NOT NULL
                        AND precipitation_mm IS NOT NULL AND wind_speed_max_kmh IS NOT NULL
                        AND sunshine_hours IS NOT NULL) AS complete_days,
       count(*) / day(last_day(min(date))) AS coverage
FROM daily_weather GROUP BY 1, 2"""


def stored_days(history: DataFrame, daily: DataFrame) -> DataFrame:
    """The days of both tables together; a day in both counts as ``daily`` has it."""
    older = history.join(daily.select("country_name", "date"), ["country_name", "date"], "left_anti")
    return older.select(*daily.columns).unionByName(daily)


NORMALS = {"avg_max_c": "temperature_max_c", "avg_min_c": "temperature_min_c", "avg_daily_precipitation_mm": "precipitation_mm"}


def capital_climate_normals(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Per country and calendar month over all years: mean highs, lows and rainfall, exact and rounded."""
    return stored_days(history, daily).groupBy("country_name", F.month("date").alias("month")).agg(
        F.size(F.collect_set(F.year("date"))).alias("years"), F.count("*").alias("days_observed"),
        *(round_stat("avg", F.col(measure)).alias(name) for name, measure in NORMALS.items()))


def monthly_climate_anomalies(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Each stored month's means and how far they lie above the country's normals for that calendar month."""
    months = stored_days(history, daily).groupBy("country_name", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days_observed"),
        *(round_stat("avg", F.col(measure)).alias(name) for name, measure in NORMALS.items()))
    normals = capital_climate_normals(history, daily).select(
        "country_name", F.col("month").alias("calendar_month"), *(F.col(name).alias(f"normal_{name}") for name in NORMALS))

    def above(name: str) -> Column:
        """The difference of two rounded means, to two places."""
        mean, normal = F.col(name), F.col(f"normal_{name}")
        exact = (mean.try_cast("decimal(20,2)") - normal.try_cast("decimal(20,2)")).cast("double")
        return F.coalesce(exact, F.round(mean - normal, 2))

    joined = months.withColumn("calendar_month", F.month("month")).join(normals, ["country_name", "calendar_month"])
    return joined.select("country_name", "month", "days_observed", *NORMALS, above("avg_max_c").alias("anomaly_max_c"),
                         above("avg_min_c").alias("anomaly_min_c"),
                         above("avg_daily_precipitation_mm").alias("anomaly_precipitation_mm"))
