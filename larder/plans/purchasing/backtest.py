"""Backtest the reorder policy against historical demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larder.operators.stock_flow import replay_reorders
from larder.plans.inventory.ledger import opening_stock
from larder.plans.inventory.records import read_stock_days
from larder.plans.purchasing.reorder import stock_levels
from larder.plans.purchasing.suppliers import select_best_suppliers
from larder.rules import ReorderPolicy, StockPolicy
from larder.schema import PAIR_KEY
from larder.sources import Dataset


def backtest_policy(
    stock_days: DataFrame,
    selected_suppliers: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
    stock_policy: StockPolicy = StockPolicy(),
) -> DataFrame:
    """Simulate each product-warehouse pair over its date range, replenished by the policy's orders.

    Missing days count as zero demand. Pairs with no demand or no supplier are excluded.
    """
    demand_history = stock_days.groupBy(*PAIR_KEY).agg(
        expr("unix_date(min(date)) AS first_day"),
        expr("datediff(max(date), min(date)) + 1L AS days"),
        expr(
            "collect_list(struct(unix_date(date) AS day, demand_units AS units))"
            " FILTER (WHERE demand_units > 0) AS demand"
        ),
        F.sum("demand_units").alias("demand_units"),
    )
    simulation_inputs = (
        demand_history.filter("demand_units > 0")
        .join(
            selected_suppliers.select("warehouse_id", "lead_time_days"), "warehouse_id"
        )
        .withColumns(stock_levels(policy))
        .withColumn(
            "opening_stock", opening_stock("demand_units", "days", stock_policy)
        )
        .drop("safety_stock", "reorder_point")
    )
    return replay_reorders(
        simulation_inputs,
        [*PAIR_KEY, "days", "demand_units"],
        policy.review_days,
        policy.min_order_units,
        stock_policy.daily_damage,
    )


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly reorder policy on historical demand to measure service and stock levels."""
    data = Dataset(spark, data_dir)
    return backtest_policy(
        read_stock_days(data), select_best_suppliers(data.suppliers, data.warehouses)
    )
