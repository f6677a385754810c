"""Monthly partition keys for fact tables, and date range filtering with partition pruning."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, month, when, year

from larder.functions.dates import date_key, date_literal, date_from_key
from larder.rules import CALENDAR_END, CALENDAR_START
from larder.schema import DATE, Feed

# Partition column: the month as a yyyyMM integer, or 0 for rows without a date.
MONTH_COLUMN = "month_id"


def fact_day(feed: Feed) -> Column:
    """Return the date of a fact row. Date keys outside the calendar range yield null."""
    if feed.columns[feed.day_column] == DATE:
        return col(feed.day_column)
    min_key, max_key = (
        date_key(date_literal(day)) for day in (CALENDAR_START, CALENDAR_END)
    )
    return when(
        col(feed.day_column).between(min_key, max_key), date_from_key(feed.day_column)
    )


def month_key(date_col: Column) -> Column:
    return coalesce(year(date_col) * 100 + month(date_col), lit(0))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``since`` to ``until``. Both bounds are optional.

    Rows without a date are included only when neither bound is set.
    """

    since: date | None = None
    until: date | None = None

    def of(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Filter a fact table to this period, pruning month partitions if it has them."""
        if self.since or self.until:
            start = date_literal(self.since or date.min)
            end = date_literal(self.until or date.max)
            df = df.filter(fact_day(feed).between(start, end))
            if MONTH_COLUMN in df.columns:
                df = df.filter(
                    col(MONTH_COLUMN).between(month_key(start), month_key(end))
                )
        return df.drop(MONTH_COLUMN)
