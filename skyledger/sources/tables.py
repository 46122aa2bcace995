"""Explicit schemas and readers for the landed feeds and the stored tables.

Nothing is inferred: every read names its schema, so a column that changes
type upstream fails loudly instead of silently turning into strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per scheduled or restarted run.
RUN_LOG = _struct(("run_id", _L), ("started_at", _TS), ("finished_at", _TS), ("as_of", _DT),
                  ("lookback_days", _I), ("status", _S), ("restart_of", _L))

# Landed responses of the country-list service, one row per page fetch.
COUNTRY_FEED = _struct(("response_id", _L), ("run_id", _L), ("region", _S), ("page", _I),
                       ("fetched_at", _TS), ("http_status", _I), ("body", _S))

# One row per attempt to fetch one place's daily window.
WEATHER_FEED = _struct(("fetch_id", _L), ("request_id", _L), ("run_id", _L), ("country_name", _S),
                       ("latitude", _D), ("longitude", _D), ("start_date", _S), ("end_date", _S),
                       ("attempt", _I), ("fetched_at", _TS), ("http_status", _I), ("body", _S))

# Clean dimension, one row per exact country name.
COUNTRIES = _struct(("country_name", _S), ("capital_city", _S), ("latitude", _D), ("longitude", _D),
                    ("population", _L), ("area_km2", _D), ("loaded_at", _TS))

# Clean facts, one row per (country_name, date).
DAILY_WEATHER = _struct(("country_name", _S), ("date", _DT), ("temperature_max_c", _D),
                        ("temperature_min_c", _D), ("precipitation_mm", _D),
                        ("wind_speed_max_kmh", _D), ("sunshine_hours", _D), ("loaded_at", _TS))

# Raw layer: latest weather payload per country name.
RAW_WEATHER = _struct(("country_name", _S), ("payload", _S), ("loaded_at", _TS))

# Raw layer: the newest country-list snapshot, one row per page.
RAW_COUNTRIES = _struct(("run_id", _L), ("response_id", _L), ("page", _I), ("payload", _S),
                        ("loaded_at", _TS))

# Response headers, one row per attempt that got a response.
FETCH_HEADERS = _struct(("fetch_id", _L), ("headers", T.ArrayType(_struct(("name", _S), ("value", _S)))))

SCHEMAS: dict[str, T.StructType] = {
    "run_log": RUN_LOG,
    "country_feed": COUNTRY_FEED,
    "weather_feed": WEATHER_FEED,
    "countries": COUNTRIES,
    "daily_weather": DAILY_WEATHER,
    "weather_history": DAILY_WEATHER,
    "raw_weather": RAW_WEATHER,
    "fetch_headers": FETCH_HEADERS,
    "raw_countries": RAW_COUNTRIES,
}

MEASURES = ["temperature_max_c", "temperature_min_c", "precipitation_mm",
            "wind_speed_max_kmh", "sunshine_hours"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder; a convenience for ``read_table``."""
    return [read_table(spark, base_dir, name) for name in names]
