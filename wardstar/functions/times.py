"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` apply the session time zone even to
``timestamp_ntz`` values, giving wrong results around DST transitions. Interval arithmetic is
unaffected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    minute,
    month,
    quarter,
    when,
)

from wardstar.config import Rebasing
from wardstar.functions import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Sentinel end for open-ended intervals, greater than any value returned by to_seconds.
END_OF_TIME = 2**39

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_timestamp_ntz(time: Column | str) -> Column:
    """Cast a date or timestamp to ``timestamp_ntz``. Dates map to midnight."""
    return as_column(time).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``."""
    return (as_timestamp_ntz(end) - as_timestamp_ntz(start)).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of minutes from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / MINUTE).cast("bigint")


def total_hours(minutes: Column | str) -> Column:
    """Sum whole minutes, then convert the total to hours and round once to four decimal places."""
    return F.round(F.sum(minutes) / 60, 4)


def interval_since_origin(time: Column | str) -> Column:
    """Return the interval since 0001-01-01 00:00:00."""
    return as_timestamp_ntz(time) - expr(_ORIGIN)


def to_seconds(time: Column | str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01 00:00:00."""
    return interval_since_origin(time).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    """Convert the result of :func:`to_seconds` back to a timestamp."""
    return expr(_ORIGIN) + as_column(seconds).cast("interval second")


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains a timestamp."""
    return floor(to_seconds(time) / bucket_seconds)


def date_key(time: Column | str) -> Column:
    """Compute the date dimension's surrogate key for a timestamp.

    The key depends only on the timestamp. It is stable across loads, batch and streaming writers
    need no shared sequence, and fact loads can derive it without joining to the largest
    dimension.
    """
    return to_seconds(time) + 1


def date_key_to_timestamp(key: Column | str) -> Column:
    """Convert a :func:`date_key` back to its source timestamp."""
    return from_seconds(as_column(key) - 1)


def is_leap_day(time: Column | str) -> Column:
    return (month(time) == 2) & (dayofmonth(time) == 29)


def clamp_leap_day(time: Column | str) -> Column:
    """Move 29 February to 28 February, keeping the time of day."""
    time = as_column(time)
    return when(is_leap_day(time), time - expr("INTERVAL 1 DAY")).otherwise(time)


def rebased_year(time: Column | str, rebasing: Rebasing = Rebasing()) -> Column:
    return (floor(F.year(time) / rebasing.divisor) + rebasing.offset).cast("int")


def rebase_sql(column: str, rebasing: Rebasing = Rebasing()) -> str:
    """Return the :func:`rebase` expression as a SQL string, for use in catalog views."""
    year = f"CAST(year({column}) DIV {rebasing.divisor:d} + {rebasing.offset:d} AS INT)"
    day = f"least(day({column}), IF(month({column}) = 2, 28, 31))"
    return f"{column} + (make_date({year}, month({column}), {day}) - CAST({column} AS DATE))"


def rebase(column: str, rebasing: Rebasing = Rebasing()) -> Column:
    """Map a privacy-shifted timestamp to the real calendar, clamping leap days to 28 February.

    Many source years map to one real year, so neither uniqueness nor ordering is preserved.
    """
    return expr(rebase_sql(column, rebasing))


def calendar_attributes(time: Column | str) -> dict[str, Column]:
    """Extract year, month, day, hour, minute, weekday (Sunday is 1), quarter and half-year.

    The expressions are keyed by the date dimension's column names.
    """
    return {
        "shana": F.year(time),
        "chodesh": month(time),
        "yom": dayofmonth(time),
        "shaa": hour(time),
        "daka": minute(time),
        "yom_shavua": dayofweek(time),
        "quarter": quarter(time),
        "semester": ceil(month(time) / 6).cast("int"),
    }


def first_day_of_lookback(time: Column | str, years: int) -> Column:
    """Return the first date whose midnight is at most ``years`` calendar years before ``time``."""
    earliest = as_column(time) - expr(f"INTERVAL {int(years)} YEARS")
    return (earliest + expr(f"INTERVAL {DAY - 1} SECONDS")).cast("date")
