"""Time expressions: strict ISO-8601 parsing and UTC calendar buckets.

All bucket helpers work on epoch microseconds, so a day, hour or minute is the
UTC one whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' or a space, time with seconds, optional
# fraction, optional offset ('Z' or +hh:mm / -hh:mm).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; anything else gives NULL, never an error.

    Text without an offset is read as UTC.  Bare dates, years, epoch numbers
    and day-first dates are rejected even though a plain cast would accept some.
    """
    s = F.trim(text)
    with_zone = F.when(s.rlike(HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone)).otherwise(F.lit(None).cast("timestamp"))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_micros(ts: Column, unit_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_micros`` that holds ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit_micros)) * F.lit(unit_micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    return floor_micros(ts, MICROS_PER_MINUTE)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference ``later - earlier`` in seconds, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(ts: Column) -> Column:
    """UTC instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` (six fraction digits)."""
    return F.concat(
        F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        F.lit("+00:00"),
    )


def utc_instant(text: str) -> Column:
    """Literal timestamp for ``YYYY-MM-DD HH:MM:SS`` text read as UTC."""
    from datetime import datetime, timezone

    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond))
