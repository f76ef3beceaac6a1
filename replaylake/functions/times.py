"""Column expressions for timezone-naive timestamps. All are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    col,
    date_add,
    floor,
    lit,
    transform,
    unix_date,
)

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal. A date is converted to the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_date(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def start_of_day(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("timestamp_ntz")


def within(
    timestamp: Column | str, start: datetime | date, end: datetime | date
) -> Column:
    """Return true if the timestamp is between `start` (inclusive) and `end` (exclusive)."""
    return (_to_column(timestamp) >= timestamp_literal(start)) & (
        _to_column(timestamp) < timestamp_literal(end)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("long")


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains the timestamp."""
    return floor(
        seconds_between(timestamp_literal(date.min), timestamp)
        / duration.total_seconds()
    )


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    since_midnight = (
        (_to_column(timestamp) - start_of_day(timestamp)) * 1_000_000
    ).cast("long")
    return (
        unix_date(to_date(timestamp)).cast("long") * (DAY // MICROSECOND)
        + since_midnight
    )


def date_range(start: date, end: date) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or an empty array if `end` is earlier."""
    n_days = max((end - start).days + 1, 0)
    return following_days(to_date(timestamp_literal(start - DAY)), n_days)


def following_days(day: Column | str, n_days: int) -> Column:
    """Return an array of the `n_days` dates after `day`."""
    return transform(
        array_repeat(_to_column(day), n_days),
        lambda start, index: date_add(start, index + 1),
    )


def midnights_between(after: datetime, until: datetime) -> list[datetime]:
    """Return every midnight between `after` (exclusive) and `until` (inclusive)."""
    start = datetime.combine(after.date(), time())
    return [start + DAY * (n + 1) for n in range((until - start).days)]
