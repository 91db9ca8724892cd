"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    weekday,
    when,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return timestamp_micros(period_index(timestamp, period_micros) * period_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(period_index(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def parse_quote_time(text: Column) -> Column:
    """Parse an ISO instant such as `2024-04-08T09:30:00.123456789Z`, truncated to milliseconds.

    Invalid input returns null.
    """
    instant = when(text.rlike(_ISO_INSTANT), text).try_cast("timestamp_ltz")
    return timestamp_millis(unix_millis(instant))
