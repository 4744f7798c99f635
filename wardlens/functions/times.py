"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``timestamp_diff`` and ``date_trunc`` first convert to the session time zone, which distorts
durations across daylight saving transitions. These helpers avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def count_full_periods(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count the complete periods from start to end, truncating toward zero."""
    return integer_divide(as_column(end) - as_column(start), F.lit(period))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the unrounded duration from start to end in the given unit."""
    return count_full_periods(start, end, MICROSECOND) / (unit / MICROSECOND)


def hundredths_of_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed hundredths of an hour, rounded half up. Integer math keeps ties exact."""
    hundredth = HOUR / 100
    return count_full_periods(start, as_column(end) + F.lit(hundredth / 2), hundredth)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    if width < SECOND or width % SECOND:
        raise ValueError(
            f"a slice must last a positive whole number of seconds, not {width}"
        )
    timestamp = as_column(timestamp)
    # unix_timestamp is very cheap, but it rounds up before 1970.
    epoch_seconds = F.when(timestamp >= epoch(), F.unix_timestamp(timestamp)).otherwise(
        count_full_periods(epoch(), timestamp - F.lit(SECOND - MICROSECOND), SECOND)
    )
    return F.floor(epoch_seconds / (width // SECOND))


def time_bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the start time of the bucket containing the timestamp."""
    return epoch() + F.lit(width) * time_bucket(timestamp, width)
