"""Projected waste from stock that will expire unsold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lag, when

from larder.functions.numbers import non_negative, integer_divide, to_wide_decimal
from larder.plans.inventory.records import read_stock_days
from larder.plans.lots.aging import age_lots
from larder.plans.lots.receipts import build_received_lots
from larder.schema import PAIR_KEY, TOTAL
from larder.sources import Dataset


def project_waste(aged_lots: DataFrame, stock_days: DataFrame) -> DataFrame:
    """Project waste per product, warehouse and future expiry date, assuming FIFO at mean demand.

    Cumulative waste is the running maximum of cumulative expiring stock in excess of cumulative
    demand. Each date's waste is the increase in that maximum. Demand for a pair with no stock
    records is unknown rather than zero, so its waste is null and ``has_stock_record`` is false.
    """
    expiring = (
        aged_lots.filter("remaining_units > 0 AND remaining_shelf_life_days > 0")
        .groupBy(*PAIR_KEY, "expiry_date", "unit_cost")
        .agg(
            F.max("remaining_shelf_life_days").alias("days_left"),
            F.sum("remaining_units").alias("remaining_units"),
        )
    )
    demand = stock_days.groupBy(*PAIR_KEY).agg(
        F.sum("demand_units").alias("demand_units"), count("*").alias("days")
    )
    expiry_window = Window.partitionBy(*PAIR_KEY).orderBy("expiry_date")
    cumulative_demand = integer_divide(
        to_wide_decimal("demand_units") * col("days_left"), "days"
    )
    excess = non_negative(
        F.sum("remaining_units").over(expiry_window) - non_negative(cumulative_demand)
    )
    waste = col("wasted_so_far") - lag("wasted_so_far", default=0).over(expiry_window)
    return (
        expiring.filter("warehouse_id IS NOT NULL")
        .join(demand, PAIR_KEY, "left")
        .withColumn("excess", excess)
        .withColumn("wasted_so_far", F.max("excess").over(expiry_window))
        .withColumn("has_stock_record", isnotnull("days"))
        .withColumn("waste_units", when(col("has_stock_record"), waste))
        .withColumn("waste_value", expr("waste_units * unit_cost").cast(TOTAL))
        .select(
            *PAIR_KEY,
            "expiry_date",
            "days_left",
            "remaining_units",
            "waste_units",
            "waste_value",
            "has_stock_record",
        )
    )


def expiry_waste_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the quantity and cost of stock that will expire unsold at mean demand."""
    data = Dataset(spark, data_dir)
    aged_lots = age_lots(
        build_received_lots(data.shipments, data.products), data.inventory
    )
    return project_waste(aged_lots, read_stock_days(data))
