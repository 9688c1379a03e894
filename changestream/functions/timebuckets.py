"""UTC time buckets computed from epoch microseconds.

``to_date``, ``hour`` and ``date_trunc`` follow the session time zone.  These
helpers work on the instant itself, so a job gives the same buckets whatever
zone the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_to(ts: Column, unit: int) -> Column:
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(unit))


SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _whole_units(ts: Column, unit_seconds: int) -> Column:
    """Floor of epoch seconds / unit; exact, since whole seconds fit a double."""
    s = F.unix_seconds(ts)
    return ((s - F.pmod(s, F.lit(unit_seconds))) / F.lit(unit_seconds)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_whole_units(ts, SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0-23."""
    s = F.unix_seconds(ts)
    return (F.pmod(s, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def hour_index(ts: Column) -> Column:
    """Whole UTC hours since the epoch."""
    return _whole_units(ts, SECONDS_PER_HOUR)


def utc_hour_start(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_micros(_floor_to(ts, MICROS_PER_HOUR))


def utc_minute_start(ts: Column) -> Column:
    """Timestamp truncated to the minute."""
    return F.timestamp_micros(_floor_to(ts, MICROS_PER_MINUTE))


def iso_weekday(date: Column) -> Column:
    """Day of week of a date, 1 = Monday .. 7 = Sunday."""
    return (F.pmod(F.unix_date(date) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def parse_utc_iso(text: Column) -> Column:
    """ISO 8601 text (``Z`` or offset optional, fraction optional) as a timestamp.

    Text without a zone is read as UTC.  Unreadable text gives null.
    """
    pattern = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
    has_zone = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), zoned.try_cast("timestamp"))
