"""UTC date, timestamp and duration helpers.

All functions use epoch-second arithmetic, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_day_start(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on ``day``."""
    return lit(datetime.combine(day, time(), UTC))


def in_date_range(column: str, start: date, end: date) -> Column:
    """Test whether a timestamp is in ``[start, end)``. Comparing the column directly allows Parquet predicate pushdown."""
    return (col(column) >= utc_day_start(start)) & (col(column) < utc_day_start(end))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period of ``period_seconds`` that contains a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def truncate_to_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``period_seconds``."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month, as a date."""
    return trunc(utc_date(timestamp), "month")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return timestamp_seconds(
        unix_date(utc_month(timestamp)).cast("bigint") * SECONDS_PER_DAY
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to whole seconds."""
    return timestamp_add("SECOND", unix_seconds(timestamp), expr(EPOCH_NTZ)).cast(
        "string"
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(EPOCH_NTZ)).cast("decimal(19,6)"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps, after truncating each to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed between two timestamps: 00:00:59 to 00:01:01 is one minute."""
    return period_index(end, SECONDS_PER_MINUTE) - period_index(
        start, SECONDS_PER_MINUTE
    )
