"""Time helpers that do not depend on the session time zone.

All times in the tables are UTC instants; literals and hour windows are built
here so a job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def utc_timestamp(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal read as UTC wall time unless it names its own zone.

    Accepts ISO dates and date-times (``2025-12-31``, ``2025-12-31 00:00:00``,
    ``2025-12-31T00:00:00+02:00``) and Python dates and datetimes.
    """
    if isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    else:
        moment = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    text = moment.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    return F.to_timestamp(F.lit(text))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)) * _HOUR_MICROS)
