"""Forecast the next day's maximum temperature from what was stored before it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.analytics import stored_days

#: What the model knows of a day: yesterday's maximum, those of the days before it, and the usual one at that time of year.
FEATURES = ["yesterday", "last_three", "last_week", "usual"]


def next_day_temperature_forecast(history: DataFrame, daily: DataFrame, first: dt.date = dt.date(2024, 1, 1),
                                  last: dt.date = dt.date(2024, 11, 30)) -> DataFrame:
    """A forecast for every day from `first` to `last` whose maximum and that of the day before are stored.

    A linear model is fitted on the days before `first` only, and each forecast is made from earlier days only. The
    usual maximum is that of the country's calendar month before `first`; where there is none, the last week's stands in.
    """
    value = F.col("temperature_max_c")
    days = stored_days(history, daily).where(F.abs(value) < float("inf")).select("country_name", "date", value).where(
        F.col("date") <= last)
    usual = days.where(F.col("date") < first).groupBy("country_name", F.month("date").alias("month")).agg(
        F.avg(value).alias("usual"))
    order = Window.partitionBy("country_name").orderBy(F.unix_date("date"))
    known = days.select("country_name", "date", F.col("temperature_max_c").alias("actual_max_c"),
                        F.month("date").alias("month"), *(F.avg(value).over(order.rangeBetween(-back, -1)).alias(name)
                                                          for name, back in zip(FEATURES, (1, 3, 7), strict=False)))
    known = known.where("yesterday is not null").join(usual, ["country_name", "month"], "left").withColumn(
        "usual", F.coalesce("usual", "last_week"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = known.where(F.col("date") < first)
    weights, level = [1.0, 0.0, 0.0, 0.0], 0.0
    if not past.isEmpty():
        model = LinearRegression(labelCol="actual_max_c", regParam=1e-6).fit(assembler.transform(past))
        weights, level = model.coefficients.tolist(), model.intercept
    forecast = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)), F.lit(level))
    return known.where(F.col("date") >= first).select("country_name", "date", "actual_max_c", forecast.alias("forecast_max_c"))
