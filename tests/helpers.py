"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from skyledger.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 2, 0, 0)


def weather_feed(spark, bodies, country="Norvale", run_id=1, status=200):
    """A weather_feed frame with one fetch per body (dicts are serialised; text is kept as is)."""
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((i + 1, i + 1, run_id, country, 59.4, 24.7, "2026-01-01", "2026-01-02", 1,
                     T0 + dt.timedelta(minutes=i), status, text))
    return spark.createDataFrame(rows, SCHEMAS["weather_feed"])


def country_feed(spark, records, response_id=1, run_id=1):
    """A country_feed frame with one page holding ``records``."""
    return spark.createDataFrame(
        [(response_id, run_id, "europe", 0, T0, 200, json.dumps(records))], SCHEMAS["country_feed"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])
