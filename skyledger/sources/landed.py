"""Sources over landed responses: JSON files written as received, and feeds.

``read_landed_json`` reads a folder of response files (one JSON document per
file) without parsing them, so the raw text is what lands in the raw layer and
parsing errors stay rows. ``country_source`` and ``weather_source`` turn
payload rows into the shapes the rest of the pipeline consumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file: ``source_file`` and its whole text as ``body``."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("source_file"), F.col("value").alias("body")))


def country_source(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Country-list payloads as landed pages: every payload row becomes a usable
    page when it is a JSON array; the records are parsed by ``flatten_countries``.

    ``payloads`` may carry ``response_id``, ``run_id``, ``page`` and
    ``fetched_at``; missing ones are filled so the result has the feed's shape.
    """
    cols = payloads.columns

    def pick(name, default):
        return F.col(name) if name in cols else default

    return payloads.select(
        pick("response_id", F.monotonically_increasing_id()).alias("response_id"),
        pick("run_id", F.lit(None).cast("long")).alias("run_id"),
        pick("region", F.lit(None).cast("string")).alias("region"),
        pick("page", F.lit(0)).cast("int").alias("page"),
        pick("fetched_at", F.current_timestamp()).alias("fetched_at"),
        pick("http_status", F.lit(200)).cast("int").alias("http_status"),
        F.col(body_col).alias("body"))


def isolate_failed_fetches(attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetch attempts into usable responses and the requests that never got one.

    A usable response has HTTP 200 and a JSON body. A failed request is listed
    once, with its number of attempts and its last attempt's status and time;
    its location is skipped and keeps its earlier rows.
    """
    from skyledger.operators.weather_payloads import attempt_succeeded
    flagged = attempts.withColumn("_ok", attempt_succeeded(F.col("http_status"), F.col("body")))
    usable = flagged.filter("_ok").drop("_ok")
    failures = (flagged.groupBy("request_id")
                .agg(F.bool_or("_ok").alias("_any_ok"), F.count("*").alias("attempts"),
                     F.max(F.struct("attempt", "http_status", "fetched_at")).alias("_last"))
                .filter(~F.col("_any_ok"))
                .select("request_id", "attempts",
                        F.col("_last.http_status").alias("last_status"),
                        F.col("_last.fetched_at").alias("last_fetched_at")))
    return usable, failures
