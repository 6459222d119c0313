"""Publication-time helpers for epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible publication times, as epoch milliseconds: 2000-01-01 to 2030-01-01 UTC.
MIN_EPOCH_MS = 946684800000
MAX_EPOCH_MS = 1893456000000


def epoch_ms_in_range(ms: str | Column) -> Column:
    """True for timestamps between 2000-01-01 and 2030-01-01 (values in seconds fail)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c.isNotNull() & (c >= F.lit(MIN_EPOCH_MS)) & (c <= F.lit(MAX_EPOCH_MS))


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """The timestamp; null for values outside the years 1 to 9999, which no date can show."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.when(c.between(-62135596800000, 253402300799999), F.timestamp_millis(c))


def utc_day(ms: str | Column) -> Column:
    """The UTC date, whatever the session's time zone; null for values outside the years 1 to 9999."""
    c = F.col(ms) if isinstance(ms, str) else ms
    days = F.floor(c / F.lit(86_400_000)).cast("int")
    return F.when(c.between(-62135596800000, 253402300799999), F.date_add(F.lit("1970-01-01").cast("date"), days))


def utc_month(ms: str | Column) -> Column:
    """First day of the UTC month."""
    return F.trunc(utc_day(ms), "month")
