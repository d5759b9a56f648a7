"""Calendar arithmetic on epoch seconds. Always uses UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rateloom.functions.columns import ColumnOrName, as_column

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The first second of year 1 and the last of year 9999. Timestamps reported in milliseconds exceed this range.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds fall within years 1 to 9999."""
    return as_column(seconds).between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null outside years 1 to 9999."""
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def floor_to_period(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``, including for times before 1970."""
    return as_column(seconds) - pmod(seconds, lit(period_seconds))


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null outside years 1 to 9999."""
    return when(
        is_valid_epoch(seconds),
        date_from_unix_date(floor(as_column(seconds) / DAY).cast("int")),
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_day(unix_seconds(timestamp))
