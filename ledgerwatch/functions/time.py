"""Epoch-millisecond arithmetic that does not depend on the session time zone.

The ledger stores times as epoch milliseconds (UTC).  Days and hours are computed with integer
arithmetic so that a session in any time zone gets the same UTC calendar buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def utc_day(ms: Column) -> Column:
    """UTC calendar date (DATE) of an epoch-millisecond column."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """Start of the UTC hour (TIMESTAMP) holding an epoch-millisecond column."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on a DATE column."""
    return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY)


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> Column:
    """Format a TIMESTAMP as UTC wall-clock text whatever the session time zone is."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)
