"""Tolerant parsing of landed JSON payloads, as native column expressions.

Weather bodies are parsed with ``from_json`` into a ``daily`` variant, so a
body whose fields have unexpected types still parses, and each metric element
keeps its JSON type (number, text, boolean, null, NaN, Infinity, object). That
is what lets the coercion rules below tell a number from numeric text or a
bare ``NaN`` from the text ``"NaN"`` without any Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrays under ``daily`` in a weather body and the stored column each becomes.
METRIC_ARRAYS: list[tuple[str, str]] = [
    ("temperature_2m_max", "temperature_max_c"),
    ("temperature_2m_min", "temperature_min_c"),
    ("precipitation_sum", "precipitation_mm"),
    ("wind_speed_10m_max", "wind_speed_max_kmh"),
    ("sunshine_duration", "sunshine_hours"),
]

# Text that is only a signed decimal number, e.g. "3.14", "-5", "+0.5", ".5".
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

def parse_json(body: Column) -> Column:
    """The single JSON document that ``body`` holds (bare NaN and Infinity allowed), as a variant.

    NULL for a NULL, blank or cut-off body and for one with text after the
    document: the body is parsed as the only element of an array, where such
    text is an error. A JSON ``null`` is a variant too.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>",
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def parse_weather_body(body: Column) -> Column:
    """Parse a weather body into ``struct<ok boolean, daily variant>``.

    ``ok`` is true when the body is one JSON document. A document that is not
    an object (an array, ``null``) is ok with no ``daily``.
    """
    parsed = parse_json(body)
    return F.struct(parsed.isNotNull().alias("ok"),
                    F.try_variant_get(parsed, "$.daily", "variant").alias("daily"))


def daily_array(daily: Column, key: str) -> Column:
    """``daily.<key>`` as ``array<variant>``; NULL when absent, null or not an array."""
    return F.try_variant_get(daily, f"$.{key}", "array<variant>")


def parse_plain_weather_body(body: Column) -> Column:
    """Parse a usual weather body straight into typed arrays: ``struct<documents, broken>``.

    ``broken`` is NULL only if the whole body fits, with nothing but plain numbers and nulls as measures. This takes a
    small part of the time that variants need; bodies that don't fit have to be parsed by ``parse_weather_body``.
    """
    arrays = ", ".join(f"{key}: array<double>" for key, _ in METRIC_ARRAYS)
    return F.from_json(F.concat(F.lit('{"documents":['), body, F.lit("]}")),
                       f"documents array<struct<daily: struct<time: array<string>, {arrays}>>>, broken string",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "allowNonNumericNumbers": "false"})


def _variant_type(e: Column) -> Column:
    return F.schema_of_variant(e)


def _as_text(e: Column) -> Column:
    return F.try_variant_get(e, "$", "string")


def iso_date(text: Column) -> Column:
    """Text of a valid yyyy-MM-dd date as that date, else NULL.

    Usual text is cast, which takes a small part of the time that parsing by a pattern needs.
    """
    usual = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(usual, text.try_cast("date")).otherwise(F.try_to_date(text, "yyyy-MM-dd"))


# A date that iso_date reads, in quotes. 29 February is left out, as it takes a calendar.
_DATE = (r'"(?!0000)[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"')
_OTHER_TIMES = rf"""time["']\s*:\s*\[(?!\s*(?:{_DATE}\s*(?:,\s*{_DATE}\s*)*+)?\])"""


def may_list_invalid_date(body: Column) -> Column:
    """False only for a body whose text shows that no ``time`` array in it holds anything but valid dates.

    This takes a small part of the time that parsing needs, and tells nothing else: the body may be no JSON at all. Text
    with escapes could hide such an array, so it is never ruled out.
    """
    return F.contains(body, F.lit("\\")) | body.rlike(_OTHER_TIMES)


def element_date(e: Column) -> Column:
    """A ``time`` element as a date when it is text of a valid yyyy-MM-dd date, else NULL."""
    return iso_date(element_text(e))


def element_text(e: Column) -> Column:
    """An element that is text, else NULL."""
    return F.when(_variant_type(e) == "STRING", _as_text(e))


def coerce_measure(e: Column) -> Column:
    """Coerce one metric element to a double, or NULL.

    A JSON number gives its value; text that is only a signed decimal number
    gives that number; bare Infinity stays infinite; true/false give 1.0/0.0;
    NaN, null, other text, arrays and objects give NULL.
    """
    text = _as_text(e)
    as_double = F.try_variant_get(e, "$", "double")
    return (F.when(_variant_type(e) == "STRING",
                   F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double")))
            .otherwise(F.nanvl(as_double, F.lit(None).cast("double"))))


def measure_kind(e: Column) -> Column:
    """Classify a metric element: 'number' for a plain finite JSON number, else
    'null', 'nan', 'infinity', 'numeric_text', 'other_text', 'boolean' or 'other'."""
    vtype = _variant_type(e)
    as_double = F.try_variant_get(e, "$", "double")
    return (F.when(e.isNull() | (vtype == "VOID"), F.lit("null"))
            .when(vtype == "STRING",
                  F.when(_as_text(e).rlike(NUMERIC_TEXT), F.lit("numeric_text"))
                  .otherwise(F.lit("other_text")))
            .when(vtype == "BOOLEAN", F.lit("boolean"))
            .when(vtype.startswith("OBJECT") | vtype.startswith("ARRAY"), F.lit("other"))
            .when(F.isnan(as_double), F.lit("nan"))
            .when(F.abs(as_double) == float("inf"), F.lit("infinity"))
            .otherwise(F.lit("number")))


def sunshine_seconds_to_hours(seconds: Column) -> Column:
    """Seconds to hours, rounded to the hundredth nearest the exact double quotient.

    ``format_number`` rounds half-even on the exact binary value of the double,
    so 54 s gives 0.01 h and 450 s gives 0.12 h. Infinities pass through.
    Quotients that are clearly nearer to one hundredth are rounded as numbers,
    without the slow way through text.
    """
    hours = seconds / F.lit(3600.0)
    hundredths = hours * F.lit(100.0)
    clear = (F.abs(hundredths) < 1e8) & (F.abs(hundredths - F.floor(hundredths) - F.lit(0.5)) > 1e-6)
    return (F.when(clear, F.rint(hundredths) / F.lit(100.0))
            .when(F.abs(hours) == float("inf"), hours)
            .otherwise(F.call_function("format_number", hours, F.lit("0.00")).try_cast("double")))


def is_json_number_or_numeric_text(e: Column) -> Column:
    """True for a JSON number or text that is only a signed decimal number."""
    vtype = _variant_type(e)
    return (vtype.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
            | vtype.startswith("DECIMAL")
            | ((vtype == "STRING") & _as_text(e).rlike(NUMERIC_TEXT)))


def parse_country_page(body: Column) -> Column:
    """A country-list page as ``array<variant>`` of records; NULL unless the body
    is one JSON array."""
    return F.try_variant_get(parse_json(body), "$", "array<variant>")
