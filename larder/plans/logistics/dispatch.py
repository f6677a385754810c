"""Assign warehouses to stores and plan shipments for purchase orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.text import format_serial_id
from larder.operators.frames import count_by, union_all
from larder.operators.ordering import with_row_number
from larder.operators.pools import sample_candidate
from larder.plans.logistics.performance import ROUTE_PROBLEMS, assign_lanes
from larder.rules import DEFAULT_SEED
from larder.runtime import checkpoint
from larder.schema import (
    LINE_NO,
    ORDERS,
    PAIR_KEY,
    STORE_WAREHOUSES,
    STORES,
    SUPPLIERS,
    WAREHOUSES,
)
from larder.sources import Dataset, Output

_REQUIRED_DISPATCH_COLUMNS = [
    "po_id",
    "supplier_id",
    *PAIR_KEY,
    "order_date",
    "expected_delivery_date",
]


def assign_warehouses(
    stores: DataFrame, warehouses: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each store a random warehouse in its region, falling back to any warehouse."""
    store_regions_df = stores.select("store_id", "region")
    return sample_candidate(
        store_regions_df, "store_id", warehouses, "warehouse_id", seed
    ).drop("region")


def dispatch_orders(
    orders: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    stores: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each order's ``outcome`` and, if dispatched, its shipment ID, lane and store.

    The store is sampled from the warehouse's region, or from all stores if the region has none.
    """
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in _REQUIRED_DISPATCH_COLUMNS
    )
    outcomes_df = assign_lanes(orders, suppliers, warehouses).selectExpr(
        LINE_NO,
        "po_id",
        f"if(ordered_quantity > 0 AND {not_null_sql}, nvl(route_problem, 'dispatched'), 'invalid')"
        " AS outcome",
        "shipping_region",
        "warehouse_id",
    )
    is_skipped = col("outcome") != "dispatched"
    numbered_df = with_row_number(outcomes_df, [is_skipped, LINE_NO], "shipment_no")

    base_columns = [LINE_NO, "po_id", "outcome"]
    regions_df = warehouses.select("warehouse_id", "region")
    valid_df = numbered_df.filter(~is_skipped).join(regions_df, "warehouse_id")
    dispatched_df = sample_candidate(
        valid_df, LINE_NO, stores, "store_id", seed
    ).select(
        *base_columns,
        format_serial_id("SH", "shipment_no", 9).alias("shipment_id"),
        "shipping_region",
        "store_id",
        col("candidates").alias("candidate_stores"),
    )
    return union_all(
        [dispatched_df, numbered_df.filter(is_skipped).select(*base_columns)]
    )


def store_warehouse_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each store to a random warehouse in its region and write the mapping."""
    data = Dataset(spark, data_dir)
    assignments_df = checkpoint(assign_warehouses(data.stores, data.warehouses, seed))
    output = Output(spark, "store_warehouse_assignment", output_dir)
    output.overwrite(
        STORE_WAREHOUSES.name, assignments_df.select(*STORE_WAREHOUSES.columns)
    )
    return assignments_df


def order_dispatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Plan numbered shipments for valid orders and record why the other orders were skipped."""
    data = Dataset(spark, data_dir)
    data.require(ORDERS, SUPPLIERS, WAREHOUSES, STORES)
    plan_df = dispatch_orders(
        data.orders, data.suppliers, data.warehouses, data.stores, seed
    )

    output = Output(spark, "order_dispatch", output_dir)
    written_df = output.overwrite("order_dispatch", plan_df)
    output.report(
        **count_by(written_df, "outcome", ["dispatched", "invalid", *ROUTE_PROBLEMS])
    )
    return written_df
