"""Landed-file sources, failure isolation, numeric cleaning, batch union and constraints."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.operators.cleaning import (
    clean_numeric_columns,
    constraint_report,
    enforce_constraints,
    union_weather_batches,
)
from skyledger.sources.landed import isolate_failed_fetches
from skyledger.sources.tables import read_table
from tests import helpers


def test_isolate_failed_fetches(spark, small_dir):
    feed = read_table(spark, small_dir, "weather_feed").dropDuplicates(["fetch_id"])
    usable, failures = isolate_failed_fetches(feed)
    assert usable.filter(F.col("http_status") != 200).count() == 0
    failed_ids = {r.request_id for r in failures.collect()}
    ok_ids = {r.request_id for r in usable.select("request_id").distinct().collect()}
    assert not failed_ids & ok_ids
    assert failed_ids | ok_ids == {r.request_id for r in feed.select("request_id").distinct().collect()}


def test_clean_numeric_columns(spark):
    df = spark.createDataFrame([("12.5", 1.0, True), ("abc", float("nan"), False), (None, None, None),
                                ("NaN", 2.0, True)], "a string, b double, c boolean")
    rows = clean_numeric_columns(df, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [(12.5, 1.0, 1.0), (None, None, 0.0), (None, None, None),
                                        (None, 2.0, 1.0)]


def test_union_keeps_order_and_duplicates(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    rows = union_weather_batches([a, b]).orderBy("batch_no", "k").collect()
    assert [(r.k, r.batch_no) for r in rows] == [("x", 0), ("x", 1), ("y", 1)]


def test_constraints(spark):
    countries = helpers.table(spark, "countries", [("A", "a", 0.0, 0.0, 1, 1.0, dt.datetime(2026, 1, 1))])
    batch = spark.createDataFrame(
        [("A", dt.date(2026, 1, 1)), ("A", dt.date(2026, 1, 1)), ("B", None)],
        "country_name string, date date")
    report = {r.rule: r.violations for r in constraint_report(
        batch, ["country_name", "date"], ["country_name", "date"], countries, "country_name").collect()}
    assert report == {"not_null:country_name": 0, "not_null:date": 1, "primary_key": 1,
                      "foreign_key": 1}
    with pytest.raises(ValueError):
        enforce_constraints(batch, ["date"], ["country_name", "date"], countries, "country_name")
    enforce_constraints(batch.limit(1), ["date"], ["country_name", "date"], countries, "country_name")


def test_text_that_only_java_reads_as_a_number_is_null(spark):
    values = ["1d", "0x1p3", "2.5f", " 7 ", "1e3", "-.5", "5.", "inf", "", "nan", None]
    rows = clean_numeric_columns(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"), ["v"])
    assert [r.v for r in rows.orderBy("i").collect()] == [
        None, None, None, 7.0, 1000.0, -0.5, 5.0, float("inf"), None, None, None]
