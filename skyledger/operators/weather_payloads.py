"""Weather payload operators: success detection, unnesting and payload audits.

A weather body holds ``daily.time`` and five parallel metric arrays. Unnesting
turns each body into one typed row per ``time`` entry with ``posexplode`` and
positional ``get``; everything runs as native expressions inside the scan
stage, so the only shuffle is the one that removes repeated landings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.payloads import (
    METRIC_ARRAYS,
    coerce_measure,
    daily_array,
    element_date,
    element_text,
    iso_date,
    measure_kind,
    parse_json,
    parse_plain_weather_body,
    parse_weather_body,
    sunshine_seconds_to_hours,
)

PARSE_PARTITIONS = "spark.skyledger.parse.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over as many partitions as the setting ``spark.skyledger.parse.partitions`` asks for.

    Set it when a feed lies in few large row groups, which few tasks would
    parse. Without it rows are parsed where they are read.
    """
    count = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(count)) if count else df


def json_body_ok(body: Column) -> Column:
    """True when ``body`` is one JSON document (bare NaN and Infinity allowed)."""
    return parse_json(body).isNotNull()


def attempt_succeeded(feed_status: Column, body: Column) -> Column:
    """A fetch attempt succeeded: HTTP 200 and a body that parses as JSON."""
    return F.coalesce((feed_status == 200) & json_body_ok(body), F.lit(False))


def with_daily_series(df: DataFrame, body_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each row, whether its weather body is JSON (``ok``), and its ``series``.

    ``series`` has an element for each one of ``daily.time``: that text (NULL if it is none) and the measures at the same
    place, coerced to doubles (NULL past the end of a short array; surplus elements are ignored). It is NULL without a
    ``daily.time`` array. Usual bodies are parsed into typed arrays, only the others into variants.
    """
    # Each step is a projection of its own, so that no body is parsed once for each use.
    read = df.select(*keep, F.col(body_col).alias("_body"), parse_plain_weather_body(F.col(body_col)).alias("_plain"))
    document = F.get("_plain.documents", F.lit(0))
    fits = F.col("_plain.broken").isNull() & (F.size("_plain.documents") == 1) & document.isNotNull()
    sorted_out = read.select(*keep, F.when(fits, document["daily"]).alias("_daily"), F.coalesce(fits, F.lit(False)).alias("_fits"),
                             F.when(~F.coalesce(fits, F.lit(False)), parse_weather_body(F.col("_body"))).alias("_odd"))

    def zipped(time: Column, measures: list[Column], none: Column) -> Column:
        together = F.arrays_zip(time.alias("time"), *(F.coalesce(m, none).alias(out) for m, (_, out) in zip(measures, METRIC_ARRAYS, strict=True)))
        return F.slice(together, F.lit(1), F.size(time))

    keys = [key for key, _ in METRIC_ARRAYS]
    plain = zipped(F.col("_daily.time"), [F.col(f"_daily.{key}") for key in keys], F.array().cast("array<double>"))
    odd = zipped(daily_array(F.col("_odd.daily"), "time"), [daily_array(F.col("_odd.daily"), key) for key in keys],
                 F.array().cast("array<variant>"))
    coerced = F.transform(odd, lambda day: F.struct(
        element_text(day["time"]).alias("time"), *(coerce_measure(day[out]).alias(out) for _, out in METRIC_ARRAYS)))
    return sorted_out.select(*keep, (F.col("_fits") | F.coalesce(F.col("_odd.ok"), F.lit(False))).alias("ok"),
                             F.when(F.col("_fits"), plain).otherwise(coerced).alias("series"))


def day_values(day: Column) -> list[Column]:
    """The date and the stored measures of an element of a series; sunshine seconds become hours rounded to 2 places."""
    values = [iso_date(day["time"]).alias("date")]
    for _, out in METRIC_ARRAYS:
        value = sunshine_seconds_to_hours(day[out]) if out == "sunshine_hours" else day[out] + F.lit(0.0)  # no -0.0
        values.append(value.alias(out))
    return values


def unnest_daily_series(df: DataFrame, body_col: str, keep: list[str], once: str | None = None) -> DataFrame:
    """Unnest weather bodies into one row per ``daily.time`` element.

    Rows whose body does not parse, or has no ``daily.time`` array, give no
    rows. ``position`` is the 0-based index in ``time``. The ``keep`` columns are
    carried along. Of rows that are equal in the column ``once`` only one counts.
    """
    series = with_daily_series(df, body_col, keep).select(*keep, "series")
    if once:
        series = series.dropDuplicates([once])
    # An empty array stands for a missing series: a filter would move below the parse and repeat it.
    days = series.select(*keep, F.posexplode(F.coalesce("series", F.array())).alias("position", "_day"))
    return days.select(*keep, F.col("position").cast("int").alias("position"), *day_values(F.col("_day")))


PARSED_COLUMNS = ["fetch_id", "run_id", "country_name", "fetched_at", "position", "date",
                  "temperature_max_c", "temperature_min_c", "precipitation_mm",
                  "wind_speed_max_kmh", "sunshine_hours"]


def parsed_daily_rows(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every successful weather fetch as one typed row per reported day.

    A successful fetch has HTTP 200 and a body that parses as JSON. Repeated
    landings (same ``fetch_id``) are identical; with ``dedupe`` they are removed
    on the parsed series, which are smaller than both the bodies and the day rows. Callers that group by a key anyway can pass
    ``dedupe=False`` and let their own shuffle absorb the copies.
    """
    keep = ["fetch_id", "run_id", "country_name", "fetched_at"]
    landed = spread(feed.filter(F.col("http_status") == 200).select(*keep, "body"))
    return unnest_daily_series(landed, "body", keep, once="fetch_id" if dedupe else None).select(*PARSED_COLUMNS)


def malformed_payloads(feed: DataFrame) -> DataFrame:
    """Status-200 responses whose body cannot be read as a daily series.

    problem is 'unparsable' (NULL or not JSON) or 'no_daily_time' (JSON without
    a ``daily`` object holding a ``time`` array). The flags are computed in the
    scan; only the few flagged rows are shuffled to remove repeated landings.
    """
    p = parse_weather_body(F.col("body"))
    has_time = daily_array(p["daily"], "time").isNotNull()
    flagged = (spread(feed.filter(F.col("http_status") == 200)
                      .select("fetch_id", "run_id", "country_name", "body"))
               .select("fetch_id", "run_id", "country_name",
                       F.when(~p["ok"], F.lit("unparsable"))
                       .when(~has_time, F.lit("no_daily_time")).alias("problem"))
               .filter(F.col("problem").isNotNull()))
    return flagged.dropDuplicates(["fetch_id"])


def _successful_series(feed: DataFrame, extra: list[str]) -> DataFrame:
    """Parsed status-200 bodies with a ``daily.time`` array, one row per landing."""
    parsed = (spread(feed.filter(F.col("http_status") == 200).select("fetch_id", *extra, "body"))
              .select("fetch_id", *extra, parse_weather_body(F.col("body")).alias("_p"))
              .filter(F.col("_p.ok")))
    return (parsed.select("fetch_id", *extra, F.col("_p.daily").alias("_daily"),
                          daily_array(F.col("_p.daily"), "time").alias("_time"))
            .filter(F.col("_time").isNotNull()))


def ragged_series(feed: DataFrame) -> DataFrame:
    """Metric arrays whose length differs from the length of ``daily.time``.

    One row per (fetch_id, variable); an absent or null array has length 0.
    """
    series = _successful_series(feed, [])
    lengths = F.array(*[
        F.struct(F.lit(key).alias("variable"),
                 F.coalesce(F.size(daily_array(F.col("_daily"), key)), F.lit(0))
                 .cast("int").alias("array_length"))
        for key, _ in METRIC_ARRAYS])
    rows = series.select("fetch_id", F.size("_time").cast("int").alias("time_length"),
                         F.inline(lengths))
    return (rows.filter(F.col("array_length") != F.col("time_length"))
            .select("fetch_id", "variable", "time_length", "array_length")
            .dropDuplicates(["fetch_id", "variable"]))


def window_completeness(feed: DataFrame) -> DataFrame:
    """Successful responses whose dates do not cover the requested window exactly.

    requested_days counts the inclusive window; returned_days counts distinct
    valid dates inside it; extra_entries counts the other ``time`` elements.
    Computed per row with higher-order functions, no explode.
    """
    series = _successful_series(feed, ["country_name", "start_date", "end_date"])
    start = F.try_to_date(F.col("start_date"), "yyyy-MM-dd")
    end = F.try_to_date(F.col("end_date"), "yyyy-MM-dd")
    dates = F.transform("_time", element_date)
    inside = F.filter(dates, lambda d: d.isNotNull() & (d >= start) & (d <= end))
    returned = F.size(F.array_distinct(inside))
    rows = series.select(
        "fetch_id", "country_name",
        (F.datediff(end, start) + 1).cast("int").alias("requested_days"),
        returned.cast("int").alias("returned_days"),
        (F.size("_time") - returned).cast("int").alias("extra_entries"))
    return (rows.filter((F.col("returned_days") < F.col("requested_days"))
                        | (F.col("extra_entries") > 0))
            .dropDuplicates(["fetch_id"]))


def measure_value_coercion(feed: DataFrame) -> DataFrame:
    """Every metric element that is not a plain finite JSON number, with its coerced double.

    All positions are listed, surplus elements included.
    """
    parsed = (spread(feed.filter(F.col("http_status") == 200).select("fetch_id", "body"))
              .select("fetch_id", parse_weather_body(F.col("body")).alias("_p"))
              .filter(F.col("_p.ok")))
    per_variable = parsed.select(
        "fetch_id",
        F.inline(F.array(*[
            F.struct(F.lit(key).alias("variable"),
                     daily_array(F.col("_p.daily"), key).alias("values"))
            for key, _ in METRIC_ARRAYS])))
    # Most arrays hold only plain numbers: their JSON text has nothing but digits,
    # signs, dots, exponents and commas (NaN and Infinity are written quoted), so
    # one pattern test per array skips exploding and classifying them.
    odd = per_variable.filter(F.col("values").isNotNull()
                              & ~F.to_json("values").rlike(r"^\[[-+0-9.eE,]*\]$"))
    elements = odd.select("fetch_id", "variable", F.posexplode("values").alias("position", "e"))
    classified = elements.select(
        "fetch_id", "variable", F.col("position").cast("int").alias("position"),
        measure_kind(F.col("e")).alias("kind"), coerce_measure(F.col("e")).alias("value"))
    return (classified.filter(F.col("kind") != "number")
            .dropDuplicates(["fetch_id", "variable", "position"]))


DAILY_COLUMNS = ["country_name", "date", "temperature_max_c", "temperature_min_c",
                 "precipitation_mm", "wind_speed_max_kmh", "sunshine_hours"]


def rebuild_daily_from_raw(raw_weather: DataFrame) -> DataFrame:
    """Clean daily rows rebuilt from stored raw payloads, without re-fetching.

    Payloads are unnested by the same rules as fetched bodies and tagged with
    the row's country_name. Rows with an invalid date are dropped, and a date
    listed twice keeps its later position: one ``max(struct(position, ...))``
    per (country_name, date), which combines map-side before the shuffle.
    """
    rows = unnest_daily_series(spread(raw_weather.select("country_name", "payload")), "payload",
                               ["country_name"])
    days = rows.filter(F.col("date").isNotNull())
    measures = DAILY_COLUMNS[2:]
    latest = (days.groupBy("country_name", "date")
              .agg(F.max(F.struct("position", *measures)).alias("_w")))
    return latest.select("country_name", "date", *[F.col(f"_w.{m}").alias(m) for m in measures])


def revision_history(parsed: DataFrame) -> DataFrame:
    """Days whose values changed between fetches.

    Over parsed rows with a date, grouped by (country_name, date): versions is
    the number of distinct measure tuples (NULL equal to NULL), fetches the
    distinct fetch ids, the fetch-time range and the spread of the maximum
    temperature. Only days with more than one version are kept.

    The rows of a day are brought together once. There the distinct values are counted as ranks in sorted order, so no
    set of them is held in memory.
    """
    day, maximum = ["country_name", "date"], F.col("temperature_max_c")
    values = [(F.col(m) + F.lit(0.0)).alias(m) for m in DAILY_COLUMNS[2:]]  # -0.0 equals 0.0
    rows = parsed.filter(F.col("date").isNotNull()).select(*day, "fetch_id", "fetched_at", *values).repartition(*day)
    of_day = Window.partitionBy(*day)
    ranked = rows.withColumn("version", F.dense_rank().over(of_day.orderBy(*DAILY_COLUMNS[2:]))).withColumn(
        "fetch", F.dense_rank().over(of_day.orderBy("fetch_id")))
    out = ranked.groupBy(*day).agg(
        F.max("version").cast("long").alias("versions"), F.max("fetch").cast("long").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        (F.max(maximum) - F.min(maximum)).alias("max_change_max_c"))
    return out.filter(F.col("versions") > 1)


def archive_settling_by_lag(parsed: DataFrame) -> DataFrame:
    """How many readings of a day, by their age, already had the values of its last reading.

    The last reading of a (country_name, date) has the latest fetched_at, then the higher fetch_id, then the later
    position. Repeated landings (same fetch_id and position) count once. The rows of a day are brought together once and
    read in that order, so a place that is fetched very often takes no more memory.
    """
    day, measures = ["country_name", "date"], DAILY_COLUMNS[2:]
    fetched = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    rows = parsed.filter(F.col("date").isNotNull()).select(*day, "fetched_at", "fetch_id", "position", *measures).repartition(*day)
    latest_first = Window.partitionBy(*day).orderBy(*(F.desc(name) for name in ("fetched_at", "fetch_id", "position")))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values, reading = F.struct(*measures), F.struct("fetch_id", "position")
    earlier = rows.select(
        F.datediff(fetched, "date").alias("lag_days"), (values == F.first(values).over(so_far)).alias("same"),
        (F.row_number().over(latest_first) > 1).alias("later"), reading.eqNullSafe(F.lag(reading).over(latest_first)).alias("again"))
    found = earlier.filter("later and not again").groupBy("lag_days").agg(
        F.count("*").alias("readings"), F.count_if("same").alias("settled"))
    return found.withColumn("settled_share", F.col("settled") / F.col("readings"))
