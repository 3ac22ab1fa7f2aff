"""Time arithmetic in UTC. Nothing here depends on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# The only accepted sender timestamp format: ISO 8601 with no time zone and optional fractional seconds.
_SENDER_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def epoch_micros(instant: datetime) -> int:
    """Convert a timezone-aware Python datetime to microseconds since the epoch."""
    return (instant - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def event_time(text: Column) -> Column:
    """Parse a sender timestamp as UTC; return null if it is malformed or not a valid date and time."""
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    micros = call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))
    return when(text.rlike(_SENDER_TIMESTAMP_PATTERN), timestamp_micros(micros))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def window_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing `timestamp`."""
    return floor(unix_seconds(timestamp) / window_seconds)


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    return timestamp_seconds(window_index(timestamp, window_seconds) * window_seconds)


def window_end(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing `timestamp`."""
    return timestamp_seconds(
        (window_index(timestamp, window_seconds) + 1) * window_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return trunc(date, "week")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` in the senders' ISO 8601 format, always with six fractional digits."""
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    return format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(timestamp).cast("string"),
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
        pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)),
    )
