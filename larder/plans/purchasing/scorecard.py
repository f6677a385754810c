"""Order and delivery performance metrics per supplier."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lit

from larder.functions.choices import case_when
from larder.functions.numbers import exact_mean, safe_divide
from larder.plans.logistics.performance import read_shipment_metrics
from larder.plans.purchasing.orders import read_repaired_orders
from larder.rules import BELOW_ALL_TIERS, DELIVERY_STANDARDS
from larder.runtime import checkpoint, run_concurrently
from larder.schema import TOTAL
from larder.sources import Dataset

_ORDER_COLUMNS = ("supplier_id", "po_id", "order_date", "ordered_quantity", "unit_cost")
_SHIPMENT_COLUMNS = (
    "supplier_id",
    "po_id",
    "actual_delivery_date",
    "ordered_quantity",
    "quantity_shipped",
    "quantity_delivered",
    "damage_units",
    "on_time_flag",
    "otif_flag",
    "shipping_cost",
)


def lead_times(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the mean and exact p90 of days from order to delivery per supplier with shipments.

    Both use a lead time histogram to avoid sorting all shipments of a high-volume supplier.
    Shipments are pre-aggregated by order and day to avoid hot keys in the join.
    """
    histogram = (
        shipments.groupBy("supplier_id", "po_id", "actual_delivery_date")
        .count()
        .join(orders.select("po_id", "order_date"), "po_id")
        .withColumn("lead_days", datediff("actual_delivery_date", "order_date"))
        .filter("lead_days >= 0")
        .groupBy("supplier_id", "lead_days")
        .agg(F.sum("count").alias("loads"))
    )
    supplier_window = Window.partitionBy("supplier_id")
    running_count = F.sum("loads").over(supplier_window.orderBy("lead_days"))
    return (
        histogram.withColumn(
            "covers_90", running_count * 10 >= F.sum("loads").over(supplier_window) * 9
        )
        .groupBy("supplier_id")
        .agg(
            expr("sum(lead_days * loads) / sum(loads) AS mean_lead_days"),
            expr("min(lead_days) FILTER (WHERE covers_90) AS p90_lead_days"),
        )
    )


def score_suppliers(
    suppliers: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Build one scorecard row per supplier from repaired orders and shipment metrics."""
    orders, shipments = run_concurrently(
        orders.sparkSession,
        partial(checkpoint, orders.select(*_ORDER_COLUMNS)),
        partial(checkpoint, shipments.select(*_SHIPMENT_COLUMNS)),
    )
    order_stats = orders.groupBy("supplier_id").agg(
        count("*").alias("orders"),
        expr("sum(ordered_quantity * unit_cost) AS order_value"),
    )
    shipment_stats = shipments.groupBy("supplier_id").agg(
        count("*").alias("shipments"),
        F.sum("shipping_cost").alias("shipping_cost"),
        exact_mean("on_time_flag").alias("on_time_rate"),
        exact_mean("otif_flag").alias("otif_rate"),
        safe_divide(F.sum("quantity_delivered"), F.sum("ordered_quantity")).alias(
            "fill_rate"
        ),
        safe_divide(F.sum("damage_units"), F.sum("quantity_shipped")).alias(
            "damage_rate"
        ),
    )
    amount_columns = ("order_value", "shipping_cost")
    return (
        suppliers.select("supplier_id")
        .join(order_stats, "supplier_id", "left")
        .join(shipment_stats, "supplier_id", "left")
        .join(lead_times(orders, shipments), "supplier_id", "left")
        .fillna(0, ["orders", "shipments"])
        .withColumns(
            {name: coalesce(name, lit(0)).cast(TOTAL) for name in amount_columns}
        )
    )


def audit_tiers(suppliers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the assigned and highest qualifying tier (or Below Poor) per supplier with shipments."""
    shipment_totals = shipments.groupBy("supplier_id").agg(
        count("*").alias("shipments"),
        F.sum("ordered_quantity").alias("ordered"),
        F.sum("quantity_shipped").alias("shipped"),
        F.sum("damage_units").alias("damaged"),
        F.sum("late_shipment_flag").alias("late"),
    )
    tier_conditions = (
        (
            (col("shipped") >= col("ordered") * min_shipped_rate)
            & (col("damaged") <= col("shipped") * max_damage_rate)
            & (col("late") <= col("shipments") * max_late_rate),
            tier,
        )
        for tier, (
            min_shipped_rate,
            max_damage_rate,
            max_late_rate,
        ) in DELIVERY_STANDARDS.items()
    )
    return shipment_totals.join(suppliers, "supplier_id").select(
        "supplier_id",
        "shipments",
        safe_divide("shipped", "ordered").alias("shipped_rate"),
        safe_divide("damaged", "shipped").alias("damage_rate"),
        safe_divide("late", "shipments").alias("late_rate"),
        "performance_tier",
        case_when(tier_conditions, BELOW_ALL_TIERS).alias("earned_tier"),
    )


def supplier_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's assigned tier with the tier its delivery performance qualifies for."""
    data = Dataset(spark, data_dir)
    return audit_tiers(data.suppliers, read_shipment_metrics(data))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, lead time, fill rate, on-time rate, damage rate and freight per supplier."""
    data = Dataset(spark, data_dir)
    orders = read_repaired_orders(data)
    shipments = read_shipment_metrics(data)
    return score_suppliers(data.suppliers, orders, shipments)
