"""Date and time arithmetic in timezone-naive market time, where every day has 24 hours.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and
shift timestamps in the daylight saving gap, so these helpers use the date and hour instead.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    hour,
    lit,
    month,
    sequence,
    timestamp_add,
    to_date,
    transform,
    trunc,
    unix_date,
    year,
)

from gridpanel.market import PEAK_HOURS


def market_time(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_hours(time_col: Column, hours: Column | int) -> Column:
    """Add whole hours to a timestamp or date. Dates are treated as midnight."""
    return timestamp_add("HOUR", lit(hours), time_col.cast("timestamp_ntz"))


def hour_start(day: Column, hour_ending: Column) -> Column:
    """Convert an hour ending to its start timestamp: 1 is 00:00 and 24 is 23:00 on the same day."""
    return add_hours(day, hour_ending - 1)


def month_start(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time_col), "month")


def month_number(time_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(time_col) * 12 + month(time_col)


def month_partition_key(time_col: Column | str) -> Column:
    """Return the ``yyyyMM`` integer partition key of a date or timestamp, e.g. 201606."""
    return year(time_col) * 100 + month(time_col)


def is_whole_hour(timestamp: Column) -> Column:
    """Return whether a timestamp falls exactly on the hour."""
    return timestamp == add_hours(to_date(timestamp), hour(timestamp))


def hour_number(timestamp: Column | str) -> Column:
    """Return whole hours since 1970-01-01, so consecutive wall-clock hours differ by one."""
    return unix_date(to_date(timestamp)) * 24 + hour(timestamp)


def from_hour_number(number: Column) -> Column:
    """Convert an `hour_number` back to a timestamp."""
    return add_hours(market_time(date(1970, 1, 1)), number)


def days_between(start: Column, end: Column) -> Column:
    """Return the array of dates from ``start`` to ``end``, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def peak_flag(
    timestamp: Column | str, peak_hours: tuple[int, int] = PEAK_HOURS
) -> Column:
    """Return 1 if the hour starts within the peak period, else 0."""
    return hour(timestamp).between(*peak_hours).cast("int")


def _between(
    value: Column, low: Column | int | None, high: Column | int | None
) -> Column:
    meets_lower_bound = lit(True) if low is None else value >= low
    return meets_lower_bound if high is None else meets_lower_bound & (value <= high)


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    def covers(self, time_col: Column | str) -> Column:
        """Return whether a date or timestamp falls on a day within the period."""
        bounds = (day and lit(day.isoformat()[:10]).cast("date") for day in self)
        return _between(to_date(time_col), *bounds)

    def touches(self, month_col: str) -> Column:
        """Return whether a month in `month_partition_key` format overlaps the period."""
        return _between(
            col(month_col), *(day and day.year * 100 + day.month for day in self)
        )

    def select(self, df: DataFrame, time_col: Column | str) -> DataFrame:
        """Filter to rows within the period. Rows with a null date are kept only for `ALL_TIME`."""
        return df.where(self.covers(time_col)) if any(self) else df


ALL_TIME = Period()
