"""Date-range expressions over zone-less event times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Parse ``YYYY-MM-DD`` (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ntz_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal (no session time zone involved)."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_whole_days(ts: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= ts < end + 1 day``: both end days whole, no gap after 23:59:59.

    Both bounds are constants, so the test reaches the Parquet scan as pushed
    range filters and prunes row groups (and date partitions, when the table is
    partitioned by day).
    """
    first, last = as_date(start), as_date(end)
    if last < first:
        raise ValueError(f"empty date range {first} .. {last}")
    return (ts >= ntz_literal(first)) & (ts < ntz_literal(last + dt.timedelta(days=1)))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a ``timestamp`` instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a ``timestamp`` instant."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def day_sequence(start, end) -> Column:
    """Array of every date from ``start`` to ``end`` inclusive."""
    first, last = as_date(start), as_date(end)
    return F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))


def parse_day(c: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; malformed text gives NULL."""
    return F.try_to_date(c, "yyyy-MM-dd") if hasattr(F, "try_to_date") else F.to_date(c, "yyyy-MM-dd")


def format_day(c: Column) -> Column:
    """A date or timestamp as ``YYYY-MM-DD`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def next_day(c: Column) -> Column:
    """The day after."""
    return F.date_add(c, 1)
