"""Points in time as Spark literals, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(value) -> dt.datetime:
    """Accept a datetime (naive means UTC) or an ISO-like string in UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(value) -> Column:
    """A timestamp literal for ``value``; the current time when None."""
    if value is None:
        return F.current_timestamp()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (to_utc(value) - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def days_before(value, days: int) -> Column:
    """The instant ``days`` days before ``value``."""
    return F.timestamp_micros(F.unix_micros(instant(value)) - F.lit(days * 86_400_000_000))
