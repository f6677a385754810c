"""Delivery performance and freight costs, derived from quantities and dates, not reported metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    when,
)

from larder.functions.dates import month_start
from larder.functions.freight import classify_lane, freight_cost
from larder.functions.numbers import (
    clamp,
    exact_mean,
    flag,
    sum_money,
    non_negative,
    rounded_ratio,
    total,
)
from larder.operators.frames import count_by
from larder.plans.logistics.validation import validate_shipments
from larder.runtime import run_concurrently
from larder.schema import LINE_NO, PAIR_KEY, SHIPMENTS, SUPPLIERS, WAREHOUSES
from larder.sources import Dataset, Output

ROUTE_PROBLEMS = ("unknown_supplier", "unknown_warehouse")

_PASSTHROUGH_COLUMNS = [
    LINE_NO,
    "shipment_id",
    "po_id",
    "supplier_id",
    *PAIR_KEY,
    "actual_delivery_date",
    "ordered_quantity",
]


def assign_lanes(
    df: DataFrame, suppliers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add the lane as ``shipping_region``, and ``route_problem`` for unknown suppliers or warehouses."""
    origins_df = suppliers.selectExpr(
        "supplier_id", "struct(supplier_region AS region) AS origin"
    )
    destinations_df = warehouses.selectExpr(
        "warehouse_id", "struct(region) AS destination"
    )
    unknown_supplier, unknown_warehouse = ROUTE_PROBLEMS
    problem = when(isnull("origin"), unknown_supplier).when(
        isnull("destination"), unknown_warehouse
    )
    return (
        df.join(origins_df, "supplier_id", "left")
        .join(destinations_df, "warehouse_id", "left")
        .select(
            *df.columns,
            classify_lane("origin.region", "destination.region").alias(
                "shipping_region"
            ),
            problem.alias("route_problem"),
        )
    )


def compute_shipment_metrics(
    shipments: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute delivered units, delay, fill rate, on-time-in-full, lane and tariff per delivery.

    Shipped units are capped at the ordered quantity, and damaged units at the shipped quantity.
    Shipments with an unknown supplier or warehouse are excluded. ``keep`` lists additional columns
    to pass through.
    """
    valid_df = (
        assign_lanes(shipments, suppliers, warehouses)
        .filter("route_problem IS NULL AND ordered_quantity > 0")
        .dropna(
            subset=[
                "expected_delivery_date",
                "actual_delivery_date",
                "quantity_shipped",
            ]
        )
        .withColumn("quantity_shipped", clamp("quantity_shipped", "ordered_quantity"))
        .withColumn("damage_units", clamp("damage_units", "quantity_shipped"))
    )
    delivered_units = col("quantity_shipped") - col("damage_units")
    delay_days = non_negative(
        datediff("actual_delivery_date", "expected_delivery_date")
    )
    on_time = delay_days == 0
    in_full = delivered_units >= col("ordered_quantity")
    damage_denominator = greatest("quantity_shipped", lit(1))
    return valid_df.select(
        *_PASSTHROUGH_COLUMNS,
        "quantity_shipped",
        "damage_units",
        delivered_units.alias("quantity_delivered"),
        delay_days.alias("delivery_delay_days"),
        rounded_ratio(delivered_units, "ordered_quantity", 12, 4).alias("fill_rate"),
        rounded_ratio("damage_units", damage_denominator, 12, 4).alias("damage_rate"),
        flag(on_time).alias("on_time_flag"),
        flag(in_full).alias("in_full_flag"),
        flag(on_time & in_full).alias("otif_flag"),
        flag(~on_time).alias("late_shipment_flag"),
        "shipping_region",
        freight_cost("quantity_shipped", "shipping_region").alias("shipping_cost"),
        *keep,
    )


def read_shipment_metrics(data: Dataset) -> DataFrame:
    return compute_shipment_metrics(data.shipments, data.suppliers, data.warehouses)


def summarise_shipments(metrics_df: DataFrame) -> DataFrame:
    """Return one row of totals and percentages, weighting every shipment equally."""
    unit_columns = {
        "ordered_units": "ordered_quantity",
        "shipped_units": "quantity_shipped",
        "delivered_units": "quantity_delivered",
        "damaged_units": "damage_units",
    }
    rate_columns = {
        "fill_pct": "fill_rate",
        "otif_pct": "otif_flag",
        "late_pct": "late_shipment_flag",
        "damage_pct": "damage_rate",
    }
    return metrics_df.agg(
        count("*").alias("shipments"),
        *(total(column).alias(name) for name, column in unit_columns.items()),
        sum_money("shipping_cost").alias("shipping_cost"),
        *(
            (100 * exact_mean(column)).alias(name)
            for name, column in rate_columns.items()
        ),
    )


def audit_freight(
    shipments: DataFrame, suppliers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compare tariff and invoiced costs per month, warehouse and lane, and total the overcharges."""
    invoiced_df = shipments.withColumn("invoice", col("shipping_cost"))
    overcharge = non_negative(col("invoice") - col("shipping_cost"))
    return (
        compute_shipment_metrics(invoiced_df, suppliers, warehouses, keep=["invoice"])
        .withColumn("month", month_start("actual_delivery_date"))
        .groupBy("month", "warehouse_id", "shipping_region")
        .agg(
            count("*").alias("shipments"),
            total("quantity_shipped").alias("shipped_units"),
            sum_money("shipping_cost").alias("tariff_cost"),
            sum_money("invoice").alias("invoiced_cost"),
            count_if(overcharge > 0).alias("overcharged"),
            sum_money(overcharge).alias("overcharge"),
        )
    )


def build_validated_performance(data: Dataset, output: Output) -> DataFrame:
    """Compute and validate shipment metrics, and report counts of unroutable shipments."""
    data.require(SHIPMENTS, SUPPLIERS, WAREHOUSES)
    columns = [
        *_PASSTHROUGH_COLUMNS,
        "expected_delivery_date",
        "quantity_shipped",
        "damage_units",
    ]
    shipments = data.fact(SHIPMENTS, reread=columns)
    routed_df = assign_lanes(shipments, data.suppliers, data.warehouses)
    metrics_df = compute_shipment_metrics(shipments, data.suppliers, data.warehouses)
    skipped_counts, _ = run_concurrently(
        data.spark,
        lambda: count_by(routed_df, "route_problem", ROUTE_PROBLEMS),
        lambda: validate_shipments(metrics_df),
    )
    output.report(**skipped_counts)
    return metrics_df


def shipment_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metrics for every delivered shipment to CSV, with dates as ``yyyy-MM-dd``.

    Fails before writing anything if the result is empty or violates a blocking rule.
    """
    output = Output(spark, "shipment_performance", output_dir)
    return output.overwrite_csv(
        output.job, build_validated_performance(Dataset(spark, data_dir), output)
    )


def shipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit and freight totals, with mean fill, on-time-in-full, late and damage percentages."""
    return summarise_shipments(read_shipment_metrics(Dataset(spark, data_dir)))


def freight_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly freight costs and invoice overcharges per warehouse and lane."""
    data = Dataset(spark, data_dir)
    return audit_freight(data.shipments, data.suppliers, data.warehouses)
