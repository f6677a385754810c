"""Supply chain cost breakdown by warehouse and cost type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank, when

from larder.functions import ColumnOrName, as_column
from larder.functions.numbers import safe_divide, sum_money
from larder.operators.frames import union_all
from larder.plans.inventory.records import read_stock_days
from larder.plans.logistics.performance import read_shipment_metrics
from larder.sources import Dataset

COST_TYPES = ["freight", "transit_damage", "storage_damage", "expiry", "lost_margin"]


def _sum_loss_value(units_column: str, value_per_unit: ColumnOrName) -> Column:
    units = col(units_column)
    unit_value = as_column(value_per_unit)
    return F.sum(when((units > 0) & (unit_value > 0), units * unit_value))


def break_down_costs(
    shipments: DataFrame,
    stock_days: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Return ``amount``, ``share`` and ``cost_rank`` for all five cost types in each warehouse."""
    transit_costs = (
        shipments.join(products.select("product_id", "unit_cost"), "product_id", "left")
        .groupBy("warehouse_id")
        .agg(
            F.sum("shipping_cost").alias("freight"),
            _sum_loss_value("damage_units", "unit_cost").alias("transit_damage"),
        )
    )
    inventory_costs = stock_days.groupBy("warehouse_id").agg(
        _sum_loss_value("damaged_units", "unit_cost").alias("storage_damage"),
        _sum_loss_value("expired_units", "unit_cost").alias("expiry"),
        _sum_loss_value("stockout_units", expr("selling_price - unit_cost")).alias(
            "lost_margin"
        ),
    )
    warehouse_window = Window.partitionBy("warehouse_id")
    return (
        union_all([warehouses.select("warehouse_id"), transit_costs, inventory_costs])
        .groupBy("warehouse_id")
        .agg(*(sum_money(name).alias(name) for name in COST_TYPES))
        .unpivot("warehouse_id", COST_TYPES, "cost_type", "amount")
        .withColumns(
            {
                "share": safe_divide("amount", F.sum("amount").over(warehouse_window)),
                "cost_rank": rank().over(warehouse_window.orderBy(desc("amount"))),
            }
        )
    )


def supply_chain_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each warehouse's cost into freight, damage, expiry and lost margin, and rank them."""
    data = Dataset(spark, data_dir)
    return break_down_costs(
        read_shipment_metrics(data),
        read_stock_days(data),
        data.products,
        data.warehouses,
    )
