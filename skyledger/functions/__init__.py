"""Column expressions shared by the operators. All are native Spark expressions."""

from skyledger.functions.payloads import (
    METRIC_ARRAYS,
    coerce_measure,
    element_date,
    is_json_number_or_numeric_text,
    measure_kind,
    parse_country_page,
    parse_weather_body,
    sunshine_seconds_to_hours,
)
from skyledger.functions.rounding import round_stat
from skyledger.functions.times import utc_hour, utc_timestamp

__all__ = [
    "METRIC_ARRAYS", "coerce_measure", "element_date",
    "is_json_number_or_numeric_text", "measure_kind", "parse_country_page",
    "parse_weather_body", "round_stat", "sunshine_seconds_to_hours", "utc_hour", "utc_timestamp",
]
