"""Epoch, date and string conversions for timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `timestamp_seconds` depend on the session time zone, so these
helpers use arithmetic on a TIMESTAMP_NTZ epoch instead.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    floor,
    lit,
    make_dt_interval,
    rint,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and of 10000-01-01 00:00:00.
FIRST_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def in_calendar(seconds: Column) -> Column:
    """Check whether epoch seconds fall within years 1 to 9999."""
    return (seconds >= FIRST_EPOCH_SECOND) & (seconds < END_EPOCH_SECOND)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp floored to the second; null outside years 1 to 9999."""
    return when(
        in_calendar(seconds), from_epoch_micros(floor(seconds) * MICROS_PER_SECOND)
    )


def from_fractional_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp (nearest microsecond); null outside years 1 to 9999."""
    fraction = seconds % 1
    whole_second_micros = (seconds - fraction).cast("long") * MICROS_PER_SECOND
    micros = whole_second_micros + rint(fraction * MICROS_PER_SECOND).cast("long")
    return when(in_calendar(seconds), from_epoch_micros(micros))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as YYYY-MM-DD HH:MM:SS; null for anything else."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def utc_now() -> Column:
    """Return the start time of the current query in UTC."""
    return from_epoch_micros(unix_micros(current_timestamp()))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight at the start of `day`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Build an interval of `seconds` for timestamp arithmetic."""
    return make_dt_interval(secs=lit(seconds))


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the start of its week (Monday)."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(timestamp), "month")
