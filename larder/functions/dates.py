"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    month,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    when,
    year,
)

from larder.functions import ColumnOrName, as_column
from larder.schema import BIGINT, DATE, INT


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching ``unix_date``."""
    return (day - date(1970, 1, 1)).days


def date_literal(day: date) -> Column:
    return date_from_unix_date(lit(epoch_day(day)))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a ``yyyyMMdd`` integer key to a date, or null if it is not a valid date."""
    key, midnight = as_column(key), [lit(0)] * 3
    date_parts = (key / 10000).cast(INT), (key / 100).cast(INT) % 100, key % 100
    return try_make_timestamp_ntz(*date_parts, *midnight).cast(DATE)


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def is_weekend(date_col: ColumnOrName) -> Column:
    return weekday(date_col) >= 5


def week_in_year(date_col: ColumnOrName) -> Column:
    """Return the week number (0-53), where week 1 is the first with at least four days in the year.

    Weeks start on Monday. Unlike ISO weeks, they never roll over into an adjacent year.
    """
    thursday_of_week = dayofyear(date_col) - weekday(date_col) + 3
    return floor((thursday_of_week + 6) / 7).cast(INT)


def try_add_days(date_col: ColumnOrName, days: Column) -> Column:
    """Add ``days`` to a date, returning null if the result is outside the years 1 to 9999."""
    epoch_days = unix_date(date_col).cast(BIGINT) + days
    in_range = epoch_days.between(epoch_day(date.min), epoch_day(date.max))
    return when(in_range, date_from_unix_date(epoch_days.cast(INT)))
