"""Fetch JSON over HTTP inside Spark tasks and land one row per attempt.

The fetch turns a table of requests into a table of attempts shaped like the
landed feeds (``attempt``, ``fetched_at``, ``http_status``, ``body``), so the
rest of the pipeline reads live fetches and landed files the same way. Requests
are spread over ``partitions`` tasks with ``mapInPandas``; each task retries
with exponential back-off and paces its requests. Failures are returned as
rows, never raised, so Spark's own task retries cannot multiply them, and the
caller writes the result once and reads it back instead of re-fetching on
every action.

The transport and the sleep function are arguments, so tests run without a
network.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Request settings of the two services.
COUNTRY_URL = "https://restcountries.com/v3.1/region/europe"
COUNTRY_FIELDS = "name,capital,capitalInfo,population,area"
WEATHER_URL = "https://archive-api.open-meteo.com/v1/archive"
DAILY_VARIABLES = ("temperature_2m_max,temperature_2m_min,precipitation_sum,"
                   "wind_speed_10m_max,sunshine_duration")
ATTEMPTS = 3
BACKOFF_BASE_SECONDS = 1.0
TIMEOUT_SECONDS = 30
PACE_SECONDS = 0.5

Transport = Callable[[str, dict, float], tuple[int | None, str | None]]

ATTEMPT_COLUMNS = "attempt int, fetched_at timestamp, http_status int, body string"


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` with query ``params``; returns (status, body), (None, None) without a response."""
    full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def _usable(status: int | None, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def fetch_with_retry(url: str, params: dict, transport: Transport, sleep: Callable[[float], None],
                     attempts: int = ATTEMPTS, backoff: float = BACKOFF_BASE_SECONDS,
                     timeout: float = TIMEOUT_SECONDS) -> list[tuple]:
    """Try up to ``attempts`` times; wait ``backoff * 2**(a-1)`` after failed attempt a
    (not after the last). Returns one (attempt, fetched_at, status, body) per try."""
    out = []
    for attempt in range(1, attempts + 1):
        status, body = transport(url, params, timeout)
        out.append((attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body))
        if _usable(status, body):
            break
        if attempt < attempts:
            sleep(backoff * 2 ** (attempt - 1))
    return out


def fetch_json_with_retry(requests: DataFrame, url_col: str, params_col: str,
                          partitions: int, transport: Transport = urllib_transport,
                          sleep: Callable[[float], None] = time.sleep,
                          pace_seconds: float = PACE_SECONDS) -> DataFrame:
    """Fetch every request; one output row per attempt, carrying the request's columns.

    ``params_col`` is a map<string,string> column of query parameters. All tasks
    together start a request every ``pace_seconds`` at most: each of the
    ``partitions`` tasks waits for its turn and then pauses ``partitions`` times
    as long between its requests.
    """
    keep = [c for c in requests.columns if c not in (url_col, params_col)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}"
                        for f in requests.schema.fields if f.name in keep] + [ATTEMPT_COLUMNS])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pause = pace_seconds * TaskContext.get().partitionId()
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                if pause:
                    sleep(pause)
                pause = pace_seconds * partitions
                params = dict(rec[params_col] or {})
                for attempt in fetch_with_retry(rec[url_col], params, transport, sleep):
                    rows.append([rec[c] for c in keep] + list(attempt))
            yield pd.DataFrame(rows, columns=keep + ["attempt", "fetched_at", "http_status",
                                                     "body"])

    return requests.repartition(partitions).mapInPandas(run, schema)


def weather_requests(windows: DataFrame) -> DataFrame:
    """Request rows for the weather archive from (country_name, latitude,
    longitude, start_date, end_date) windows."""
    params = F.create_map(
        F.lit("latitude"), F.col("latitude").cast("string"),
        F.lit("longitude"), F.col("longitude").cast("string"),
        F.lit("start_date"), F.date_format("start_date", "yyyy-MM-dd"),
        F.lit("end_date"), F.date_format("end_date", "yyyy-MM-dd"),
        F.lit("daily"), F.lit(DAILY_VARIABLES),
        F.lit("timezone"), F.lit("auto"))
    return windows.select(
        F.monotonically_increasing_id().alias("request_id"), "country_name", "latitude",
        "longitude", F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.lit(WEATHER_URL).alias("url"), params.alias("params"))


def country_requests(spark, regions: list[str] | None = None) -> DataFrame:
    """One request row per region of the country-list service."""
    regions = regions or ["europe"]
    rows = [(r, f"{COUNTRY_URL.rsplit('/', 1)[0]}/{r}", {"fields": COUNTRY_FIELDS})
            for r in regions]
    return spark.createDataFrame(rows, "region string, url string, params map<string,string>")


def weather_source(windows: DataFrame, partitions: int, transport: Transport = urllib_transport,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Look up the daily weather window of every location: one row per attempt.

    ``windows`` has country_name, latitude, longitude, start_date and end_date
    (from ``lookback_requests``); the result has the landed feed's columns.
    """
    attempts = fetch_json_with_retry(weather_requests(windows), "url", "params", partitions,
                                     transport, sleep)
    return attempts.select(
        F.monotonically_increasing_id().alias("fetch_id"), "request_id", "country_name",
        "latitude", "longitude", "start_date", "end_date", "attempt", "fetched_at",
        "http_status", "body")
