"""Repair purchase orders and reconcile their receipts with expected and delivered quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
)

from larder.functions.numbers import clamp, sum_money, total
from larder.operators.cleaning import deduplicate_feed
from larder.operators.frames import collect_date_literal
from larder.plans.purchasing.suppliers import lookup_tier_value
from larder.rules import ASSUMED_FILL, OPEN_ORDER_STATUSES
from larder.schema import BIGINT, LINE_NO, ORDERS
from larder.sources import Dataset, Output

# Per-column conditions that a valid order line must satisfy.
VALID_ORDER_CONDITIONS = {
    "ordered_quantity": "> 0",
    "unit_cost": "> 0",
    "reorder_point": ">= 0",
    "safety_stock": ">= 0",
}


def repair_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep each order's first valid line and correct its received quantity for size and status."""
    status = col("order_status")
    clamped_quantity = clamp("received_quantity", "ordered_quantity")
    imputed_quantity = bround(col("ordered_quantity") * ASSUMED_FILL).cast(BIGINT)
    received = (
        when(status.isin(*OPEN_ORDER_STATUSES), 0)
        .when((status == "Received") & (clamped_quantity == 0), imputed_quantity)
        .otherwise(clamped_quantity)
    )
    return deduplicate_feed(raw_orders, ORDERS, VALID_ORDER_CONDITIONS).withColumn(
        "received_quantity", received
    )


def read_repaired_orders(data: Dataset) -> DataFrame:
    return repair_orders(data.table(ORDERS.raw))


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Return one row of order totals and distinct supplier, product and warehouse counts."""
    return orders.agg(
        count("*").alias("orders"),
        total("ordered_quantity").alias("ordered_units"),
        total("received_quantity").alias("received_units"),
        sum_money(expr("ordered_quantity * unit_cost")).alias("order_value"),
        count_distinct("supplier_id").alias("suppliers"),
        count_distinct("product_id").alias("products"),
        count_distinct("warehouse_id").alias("warehouses"),
    )


def receipt_shortfalls(
    orders: DataFrame, inventory: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute each order's expected quantity and shortfall as of the latest inventory date.

    Uses the order's dates and its supplier tier's fill rate, ignoring the reported status.
    """
    as_of_date = collect_date_literal(inventory, F.max("date"))
    is_due = col("expected_delivery_date") <= as_of_date
    is_placed = col("order_date") <= as_of_date
    status = when(is_due, "Received").when(is_placed, "In Transit").otherwise("Pending")
    fill_quantity = bround(
        col("ordered_quantity") * lookup_tier_value(lambda tier: tier.fill)
    ).cast(BIGINT)
    expected = when(is_due, fill_quantity).otherwise(0)
    return (
        orders.filter(as_of_date.isNotNull())
        .filter("ordered_quantity > 0")
        .dropna(subset=["order_date", "expected_delivery_date"])
        .join(
            suppliers.select("supplier_id", "performance_tier"), "supplier_id", "left"
        )
        .select(
            LINE_NO,
            "po_id",
            "supplier_id",
            status.alias("due_status"),
            expected.alias("expected_quantity"),
            (expected - coalesce("received_quantity", lit(0))).alias("shortfall"),
        )
    )


def match_deliveries(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compare recorded receipts with delivered units using a full outer join on ``po_id``."""
    order_receipts = orders.filter("po_id IS NOT NULL").selectExpr(
        "po_id", "ordered_quantity", "received_quantity", "true AS is_ordered"
    )
    delivery_totals = (
        shipments.filter("po_id IS NOT NULL")
        .groupBy("po_id")
        .agg(
            count("*").alias("shipments"),
            F.sum("quantity_delivered").alias("delivered_units"),
            F.max("actual_delivery_date").alias("last_delivery_date"),
        )
    )
    received = coalesce("received_quantity", lit(0))
    status = (
        when(isnull("is_ordered"), "no_order")
        .when(col("shipments") == 0, "no_shipment")
        .when(received == col("delivered_units"), "matched")
        .when(received > col("delivered_units"), "booked_more")
        .otherwise("booked_less")
    )
    return (
        order_receipts.join(delivery_totals, "po_id", "full")
        .fillna(0, ["shipments", "delivered_units"])
        .withColumn("match_status", status)
        .drop("is_ordered")
    )


def purchase_order_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid orders, repair received quantities and write the result sorted by date and id."""
    repaired = read_repaired_orders(Dataset(spark, data_dir)).orderBy(
        "order_date", "po_id"
    )
    output = Output(spark, "purchase_order_repair", output_dir)
    return output.overwrite("repaired_purchase_orders", repaired)


def purchase_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valid orders: units, value and distinct suppliers, products and warehouses."""
    return summarise_orders(read_repaired_orders(Dataset(spark, data_dir)))


def expected_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's receipts with the quantity expected from its dates and supplier tier."""
    data = Dataset(spark, data_dir)
    return receipt_shortfalls(data.orders, data.inventory, data.suppliers)


def order_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's received quantity with the units delivered by its shipments."""
    data = Dataset(spark, data_dir)
    return match_deliveries(data.orders, data.shipments)
