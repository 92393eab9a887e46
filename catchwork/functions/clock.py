"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Run timestamp for the built-in queries. Jobs take theirs as an argument and never read the system clock.
DEFAULT_RUN_AT = datetime(2025, 5, 19, 8, 30, tzinfo=timezone.utc)


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))


def is_within_seconds_after(
    start: Column | str, end: Column | str, seconds: int
) -> Column:
    """Return true if `end` is 0 to `seconds` (inclusive) after `start`; false if either is null."""
    return F.coalesce(
        micros_between(start, end).between(0, seconds * MICROS_PER_SECOND), F.lit(False)
    )


def format_run_timestamp(run_at: datetime) -> str:
    """Format a run timestamp to the minute for use in report names."""
    return f"{run_at:%Y%m%d_%H%M}"
