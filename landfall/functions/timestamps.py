"""UTC renderings of timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the three renderings of a load time.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SPACED_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
COMPACT_PATTERN = "yyyyMMdd_HHmmss"
# Python equivalent of COMPACT_PATTERN, for names built on the driver.
COMPACT_STRFTIME = "%Y%m%d_%H%M%S"


def _as_utc_wall_clock(ts: Column) -> Column:
    # Shift the instant so that rendering it in the session zone shows UTC.
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_text(ts: Column, pattern: str) -> Column:
    """Render a timestamp as UTC text with a datetime pattern."""
    return F.date_format(_as_utc_wall_clock(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_as_utc_wall_clock(ts))


def iso_text(ts: Column) -> Column:
    return utc_text(ts, ISO_PATTERN)


def spaced_text(ts: Column) -> Column:
    return utc_text(ts, SPACED_PATTERN)


def compact_stamp(ts: Column) -> Column:
    """yyyyMMdd_HHmmss in UTC; the fraction is dropped, never rounded."""
    return utc_text(ts, COMPACT_PATTERN)


def utc_run_ts(run_ts: dt.datetime | None = None) -> dt.datetime:
    """One run timestamp in UTC: the given one, or the current time."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc)


def run_ts_literal(run_ts: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime."""
    return F.lit(utc_run_ts(run_ts))


def compact_name(run_ts: dt.datetime) -> str:
    """The compact UTC stamp of a run timestamp, for folder names."""
    return utc_run_ts(run_ts).strftime(COMPACT_STRFTIME)
