"""Write cleaned fact tables partitioned by month and read them back by date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from larder.errors import MissingInputError
from larder.functions.numbers import total
from larder.operators.cleaning import derive_metrics
from larder.operators.frames import (
    first_row_per_key_range_partitioned,
    parse_columns,
    union_all,
)
from larder.runtime import map_concurrently
from larder.schema import (
    FEEDS,
    FEEDS_BY_NAME,
    INVENTORY,
    LINE_NO,
    LOT_COUNTS,
    ORDERS,
    SALES,
    SHIPMENTS,
    Feed,
)
from larder.sources import Dataset, Output, Period
from larder.sources.periods import MONTH_COLUMN, fact_day, month_key

REPORTED_PERIODS = {
    "all": Period(),
    "quarter": Period(date(2026, 4, 1), date(2026, 6, 30)),
    "year_turn": Period(date(2025, 12, 20), date(2026, 1, 10)),
    "since": Period(since=date(2026, 10, 15)),
}

UNIT_COLUMNS = {
    SALES: "quantity_sold",
    INVENTORY: "sold_units",
    ORDERS: "ordered_quantity",
    SHIPMENTS: "quantity_delivered",
    LOT_COUNTS: "remaining_units",
}


def clean_by_month(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the same rows as ``clean_feed``, with a month column.

    A single shuffle both deduplicates the rows and clusters them by month.
    """
    key_cols = {name: feed.columns[name] for name in (feed.key, feed.day_column)}
    remaining_cols = {
        name: dtype for name, dtype in feed.columns.items() if name not in key_cols
    }
    with_day = parse_columns(raw_df, key_cols).withColumn("_day", fact_day(feed))
    with_month = with_day.withColumn(MONTH_COLUMN, month_key(col("_day"))).drop("_day")
    deduplicated = first_row_per_key_range_partitioned(
        with_month, feed.key, LINE_NO, MONTH_COLUMN
    )
    return derive_metrics(parse_columns(deduplicated, remaining_cols), feed)


def stored_fact(
    spark: SparkSession,
    processed_dir: str,
    table_name: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read a stored fact table, such as ``fact_sales``, optionally filtered to a date range."""
    if table_name not in FEEDS_BY_NAME:
        raise MissingInputError(f"{table_name} is none of: {', '.join(FEEDS_BY_NAME)}")
    dataset = Dataset(spark, processed_dir, processed_dir, period=Period(since, until))
    return dataset.processed(FEEDS_BY_NAME[table_name])


def fact_period_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned fact tables by month, then read back and aggregate each reported period."""
    dataset = Dataset(spark, data_dir)
    dataset.require(*FEEDS)
    output = Output(spark, "fact_period_read", output_dir)

    def write_fact_table(feed: Feed) -> DataFrame:
        return output.overwrite_months(
            feed, clean_by_month(dataset.table(feed.raw), feed)
        )

    fact_tables = map_concurrently(spark, write_fact_table, FEEDS)
    return union_all(
        period.of(fact_tables[feed], feed).agg(
            lit(feed.name).alias("table_name"),
            lit(name).alias("period"),
            count("*").alias("row_count"),
            F.min(fact_day(feed)).alias("first_day"),
            F.max(fact_day(feed)).alias("last_day"),
            total(UNIT_COLUMNS[feed]).alias("units"),
        )
        for feed in FEEDS
        for name, period in REPORTED_PERIODS.items()
    )
