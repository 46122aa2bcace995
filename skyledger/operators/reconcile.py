"""Reconcile the clean daily table with the days rebuilt from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.weather_payloads import DAILY_COLUMNS, rebuild_daily_from_raw

MEASURES = DAILY_COLUMNS[2:]


def raw_clean_reconciliation(daily: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Stored days that are missing or differ from the days rebuilt from raw payloads.

    Only countries present in raw_weather are compared. issue is
    'missing_in_clean', 'missing_in_raw' or 'values_differ' (NULL equals NULL,
    otherwise exact comparison).
    """
    rebuilt = rebuild_daily_from_raw(raw_weather)
    names = raw_weather.select("country_name").distinct()
    stored = daily.join(names, "country_name", "left_semi").select(*DAILY_COLUMNS)
    r = rebuilt.select("country_name", "date", F.lit(True).alias("_r"),
                       *[F.col(m).alias(f"r_{m}") for m in MEASURES])
    s = stored.select("country_name", "date", F.lit(True).alias("_s"),
                      *[F.col(m).alias(f"s_{m}") for m in MEASURES])
    joined = r.join(s, ["country_name", "date"], "full_outer")
    differ = None
    for m in MEASURES:
        d = ~F.col(f"r_{m}").eqNullSafe(F.col(f"s_{m}"))
        differ = d if differ is None else (differ | d)
    issue = (F.when(F.col("_s").isNull(), F.lit("missing_in_clean"))
             .when(F.col("_r").isNull(), F.lit("missing_in_raw"))
             .when(differ, F.lit("values_differ")))
    return joined.select("country_name", "date", issue.alias("issue")) \
        .filter(F.col("issue").isNotNull())
