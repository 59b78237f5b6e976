"""Calendar and epoch conversions.

Every conversion here is independent of the session time zone: instants are
turned into UTC dates and hours by integer arithmetic on epoch microseconds,
so a job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_code(d: Column | str) -> Column:
    """Weekday code of a date, 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(d))


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0.  This is not the ISO
    week: 2019-09-08 is week 36 here and ISO week 36 only from the 9th.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(d), "month")


def date_from_epoch_days(days: Column | str) -> Column:
    """DATE from a count of days since 1970-01-01 (18288 is 2020-01-27)."""
    return F.date_from_unix_date(_col(days).cast("int"))


def epoch_days(d: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE."""
    return F.unix_date(_col(d))


def timestamp_from_epoch_millis(ms: Column | str) -> Column:
    """TIMESTAMP from epoch milliseconds (1744481523700 is 2025-04-12 18:12:03.700 UTC)."""
    return F.timestamp_millis(_col(ms).cast("long"))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP."""
    return F.unix_millis(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_timestamp(value: str | datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time such as '2024-01-01 00:00:00'."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_datetime(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from text or a naive datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)
