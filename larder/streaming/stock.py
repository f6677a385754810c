"""Streaming job that tracks current stock levels in each warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct, when

from larder.functions.numbers import to_wide_decimal
from larder.rules import ReorderPolicy
from larder.schema import INVENTORY, LINE_NO, PAIR_KEY
from larder.sources import Output
from larder.streaming.arrivals import Arrivals
from larder.streaming.upserts import CHANGE, UpsertTable, merge_by_key


def stock_positions(
    inventory_df: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Return the latest stock count for each product-warehouse pair.

    ``alert`` flags stock that has run out or will not cover demand until the next review. A later
    record for the same date corrects the count; a late-arriving record for an older date does not.
    """
    stock_record = struct(LINE_NO, "date", "closing_stock", "demand_units")
    positions_df = merge_by_key(
        inventory_df.dropna(subset=["date", *PAIR_KEY, "closing_stock"]),
        PAIR_KEY,
        max_by(stock_record, struct("date", LINE_NO)).alias("latest"),
        expr("max(if(stockout_units > 0, date, NULL)) AS last_stockout_date"),
    )
    stock = col("latest.closing_stock")
    review_period_demand = to_wide_decimal("latest.demand_units") * policy.review_days
    alert = (
        when(stock <= 0, "out")
        .when(stock < review_period_demand, "low")
        .otherwise("ok")
    )
    return positions_df.select(
        *PAIR_KEY, "latest.*", "last_stockout_date", alert.alias("alert"), CHANGE
    )


def track_stock_positions(
    spark: SparkSession, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Upsert the latest stock per product and warehouse, with out-of-stock and low-stock alerts."""
    output = Output(spark, "live_stock_positions", output_dir)
    table = UpsertTable(spark, output.path(output.job), PAIR_KEY)
    arrivals.follow(
        stock_positions(arrivals.read(spark, INVENTORY)), output, table.apply
    )
    return table.read()
