"""Date and timestamp parsing for untrusted text, plus time arithmetic. All times are UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from a year, month, day and optional time of day."""
    return datetime(*fields, tzinfo=UTC)


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null for anything else."""
    # This runs on every Bronze row and costs half as much as a regex. The cast validates the digits;
    # the format check rejects what the cast would accept, such as padding or a single-digit day.
    matches_format = (
        (F.octet_length(text) == 10)
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
        & (text >= "0001")
    )
    return F.when(matches_format, text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse a yyyy, yyyy-M or yyyy-M-d date, ignoring padding and any time after the day."""
    pattern = rf"(?s)\A\s*{_YEAR_PATTERN}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"
    return F.when(text.rlike(pattern), text.try_cast("date"))


def zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone, returning null for anything else."""
    minute_pattern = rf"{_DATE_PATTERN}T\d\d:\d\d"
    no_seconds_pattern = rf"\A({minute_pattern})({_TIMEZONE_PATTERN})\z"
    return (
        F.when(
            text.rlike(rf"\A{minute_pattern}:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{minute_pattern}:\d\d,\d+{_TIMEZONE_PATTERN}\z"),
            F.translate(text, ",", "."),
        )
        .when(
            text.rlike(no_seconds_pattern),
            F.regexp_replace(text, no_seconds_pattern, "$1:00$2"),
        )
        .try_cast("timestamp")
    )


def ceil_to_day(timestamp: Column) -> Column:
    """Return the first date that starts at or after `timestamp`."""
    day = timestamp.cast("date")
    return F.when(day.cast("timestamp") == timestamp, day).otherwise(F.date_add(day, 1))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / 60e6


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start`, each truncated to whole seconds. Dates are treated as midnight."""
    return F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(
        start.cast("timestamp")
    )
