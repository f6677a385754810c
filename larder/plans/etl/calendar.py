"""The date dimension of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    year,
)

from larder.functions.dates import date_key, epoch_day, week_in_year
from larder.functions.numbers import sum_money, total
from larder.plans.etl.star_schema import CALENDAR
from larder.rules import CALENDAR_END, CALENDAR_START
from larder.runtime import map_concurrently
from larder.schema import INVENTORY, ORDERS, SALES, TOTAL, Feed
from larder.sources import Dataset, Output


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive. ``day_of_week`` 1 is Sunday."""
    days = spark.range(epoch_day(start), epoch_day(end) + 1, numPartitions=1)
    return days.selectExpr("date_from_unix_date(int(id)) AS date").select(
        date_key("date").alias("date_id"),
        "date",
        dayofmonth("date").alias("day"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        quarter("date").alias("quarter"),
        year("date").alias("year"),
        week_in_year("date").alias("week"),
        dayofweek("date").alias("day_of_week"),
        date_format("date", "EEEE").alias("day_name"),
    )


def sales_by_calendar_day(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``sales_lines``, ``units_sold`` and ``revenue`` to each calendar day, defaulting to 0."""
    daily_sales = sales.groupBy("date_id").agg(
        count("*").alias("sales_lines"),
        total("quantity_sold").alias("units_sold"),
        sum_money("revenue").alias("revenue"),
    )
    return (
        calendar.join(daily_sales, "date_id", "left")
        .fillna(0, ["sales_lines", "units_sold"])
        .withColumn("revenue", coalesce("revenue", lit(0).cast(TOTAL)))
    )


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Write ``dim_date`` and report the number of rows per feed dated outside its range."""
    dataset = Dataset(spark, data_dir)
    feeds = (SALES, INVENTORY, ORDERS)
    dataset.require(*feeds)
    output = Output(spark, "date_dimension", output_dir)
    calendar = output.overwrite(CALENDAR, build_date_dimension(spark, start, end))

    def count_unmatched_rows(feed: Feed) -> int:
        daily_counts = dataset.typed(feed).groupBy("date_id").count().dropna()
        return (
            daily_counts.join(calendar, "date_id", "left_anti")
            .agg(total("count"))
            .first()[0]
        )

    output.report(
        **{
            feed.name: n
            for feed, n in map_concurrently(spark, count_unmatched_rows, feeds).items()
        }
    )
    return calendar


def trading_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Return the date dimension with daily sales totals, showing gaps in the point-of-sale feed."""
    return sales_by_calendar_day(
        Dataset(spark, data_dir).sales, build_date_dimension(spark, start, end)
    )
