"""Date and time helpers and strict timestamp parsing. All times are UTC."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_HOUR = 3600


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, timezone.utc)


def as_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. Naive values are treated as UTC; Spark would assume local time."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def day_of(timestamp: Column | str = "datetime") -> Column:
    """Return the date of a timestamp."""
    return F.to_date(timestamp)


def truncate_to_week(timestamp: Column | str = "datetime") -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def truncate_to_hour(timestamp: Column | str = "datetime") -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.date_trunc("hour", timestamp)


def to_epoch_hour(timestamp: Column | str = "datetime") -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, for arithmetic on hourly buckets."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the timestamp at the start of that hour."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the difference between two timestamps in fractional minutes."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_MINUTE


def further_apart(
    earlier: Column | str, later: Column | str, limit: timedelta
) -> Column:
    """Return whether `later` is more than `limit` after `earlier`, or null if either is null."""
    return minutes_between(earlier, later) > limit / timedelta(minutes=1)


def parse_poll_stamp(text: Column) -> Column:
    """Parse a collector's `dd-MM-yyyy HH:mm` timestamp, returning null if invalid."""
    return _parse_strict_timestamp(
        text, "dd-MM-yyyy HH:mm", r"\d\d-\d\d-(?!0000)\d{4} (?!24)\d\d:\d\d"
    )


def parse_export_date(text: Column) -> Column:
    """Parse a member export's `yyyy-MM-dd` date as a midnight timestamp, or null if invalid."""
    return _parse_strict_timestamp(text, "yyyy-MM-dd", r"(?!0000)\d{4}-\d\d-\d\d")


def _parse_strict_timestamp(text: Column, time_format: str, regex: str) -> Column:
    # Check the regex first: Spark's parser accepts signed and longer years, and incurs the cost
    # of an exception for each invalid value.
    return F.when(
        text.rlike(rf"\A{regex}\z"), F.try_to_timestamp(text, F.lit(time_format))
    )
