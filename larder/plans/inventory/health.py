"""Inventory health metrics: warehouse utilization, turnover and overstock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from larder.functions.dates import month_start
from larder.functions.numbers import (
    exact_mean,
    safe_divide,
    sum_money,
    integer_divide,
    to_wide_decimal,
)
from larder.plans.inventory.records import read_stock_days
from larder.schema import PAIR_KEY, TOTAL
from larder.sources import Dataset

OVERSTOCK_DAYS = 60


def daily_utilization(stock_days: DataFrame) -> DataFrame:
    """Compute product counts, stock units, value and utilization per warehouse and reported day."""
    return stock_days.groupBy("warehouse_id", "date").agg(
        count("*").alias("products"),
        expr("count_if(closing_stock > 0) AS products_in_stock"),
        F.sum("closing_stock").alias("stock_units"),
        sum_money(expr("closing_stock * unit_cost")).alias("stock_value"),
        safe_divide(F.sum("closing_stock"), F.max("capacity_units")).alias(
            "utilization"
        ),
    )


def monthly_turnover(stock_days: DataFrame) -> DataFrame:
    """Compute monthly sales, losses, mean and ending stock, and turnover per product and warehouse."""
    mean_stock = exact_mean("closing_stock")
    return stock_days.groupBy(*PAIR_KEY, month_start("date").alias("month")).agg(
        count("*").alias("stock_days"),
        *(
            F.sum(name).alias(name)
            for name in ("sold_units", "damaged_units", "expired_units")
        ),
        mean_stock.alias("mean_stock"),
        safe_divide(F.sum("sold_units"), mean_stock).alias("turnover"),
        max_by("closing_stock", "date").alias("end_stock"),
    )


def find_overstocked_pairs(
    stock_days: DataFrame, cover_days: int = OVERSTOCK_DAYS
) -> DataFrame:
    """Return product-warehouse pairs whose latest stock exceeds ``cover_days`` of mean demand."""
    pairs_df = stock_days.groupBy(*PAIR_KEY, "unit_cost").agg(
        F.max("date").alias("date"),
        max_by("closing_stock", "date").alias("closing_stock"),
        F.sum("demand_units").alias("demand_units"),
        count("*").alias("days"),
    )
    # Stock is an integer, so flooring the threshold does not change which pairs exceed it.
    excess = col("closing_stock") - integer_divide(
        to_wide_decimal("demand_units") * cover_days, "days"
    )
    daily_demand = safe_divide("demand_units", "days")
    return pairs_df.filter(excess > 0).select(
        *PAIR_KEY,
        "date",
        "closing_stock",
        daily_demand.alias("daily_demand"),
        safe_divide("closing_stock", daily_demand).alias("coverage_days"),
        excess.alias("excess_units"),
        (excess * col("unit_cost")).cast(TOTAL).alias("excess_value"),
    )


def warehouse_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily stock units, value at cost, availability and utilization per warehouse."""
    return daily_utilization(read_stock_days(Dataset(spark, data_dir)))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly turnover, losses and month-end stock per product and warehouse."""
    return monthly_turnover(read_stock_days(Dataset(spark, data_dir)))


def overstock_detection(
    spark: SparkSession, data_dir: str, cover_days: int = OVERSTOCK_DAYS
) -> DataFrame:
    """Report currently overstocked products per warehouse, with the cost of the excess stock."""
    return find_overstocked_pairs(read_stock_days(Dataset(spark, data_dir)), cover_days)
