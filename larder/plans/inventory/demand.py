"""Reconcile point-of-sale (POS) demand with inventory records and classify demand patterns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lag, when

from larder.functions.choices import case_when
from larder.functions.dates import date_literal, month_start
from larder.functions.numbers import safe_divide, to_wide_decimal
from larder.operators.frames import first_row_per_key
from larder.plans.inventory.ledger import daily_flows
from larder.rules import (
    CALENDAR_END,
    CALENDAR_START,
    ERRATIC_VARIATION,
    INTERMITTENT_INTERVAL,
)
from larder.schema import LINE_NO, PAIR_KEY, SHIPMENTS, to_ddl
from larder.sources import Dataset


def _filter_known_pairs(
    df: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Filter aggregated rows to known products and warehouses.

    Uses inner joins because semi joins would be pushed below the aggregation and look up every
    daily row.
    """
    matched_df = df.join(warehouses.select("warehouse_id").distinct(), "warehouse_id")
    return matched_df.join(
        products.select("product_id").distinct(), "product_id"
    ).select(df.columns)


def compare_with_flows(
    inventory: DataFrame, flows: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compare recorded demand and receipts with POS sales and carrier deliveries.

    Returns one row per known product-warehouse pair and month, using each day's latest record. Gaps
    are sums of absolute daily differences, so errors in opposite directions do not cancel. A day
    missing from one side counts as 0 on that side. ``flows`` must have one row per day and pair, as
    returned by ``daily_flows``.
    """
    in_calendar = col("date").between(
        date_literal(CALENDAR_START), date_literal(CALENDAR_END)
    )
    # Use the grouping keys of daily_flows, in the same order, so the join needs no extra shuffle.
    join_keys = ["date", *PAIR_KEY]
    recorded_df = first_row_per_key(
        inventory.filter(in_calendar), join_keys, desc(LINE_NO)
    ).selectExpr(
        *join_keys,
        "1L AS stock_days",
        "demand_units AS recorded_demand",
        "received_units AS recorded_receipts",
    )
    observed_df = flows.selectExpr(
        *join_keys, "demand_units AS till_demand", "received_units AS carrier_receipts"
    )
    daily_df = recorded_df.join(observed_df, join_keys, "full").fillna(0)
    metric_exprs = {
        "stock_days": "stock_days",
        "unrecorded_days": "1 - stock_days",
        "recorded_demand": "recorded_demand",
        "till_demand": "till_demand",
        "demand_gap": "abs(recorded_demand - till_demand)",
        "recorded_receipts": "recorded_receipts",
        "carrier_receipts": "carrier_receipts",
        "receipt_gap": "abs(recorded_receipts - carrier_receipts)",
    }
    monthly_df = daily_df.groupBy(*PAIR_KEY, month_start("date").alias("month")).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items())
    )
    return _filter_known_pairs(monthly_df, products, warehouses)


def classify_demand(
    flows: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Classify each known product-warehouse pair by average demand interval and size variation.

    ``size_variation`` is the squared coefficient of variation. Both thresholds are compared using
    integer arithmetic, so rounding never misclassifies a pair that is exactly on a threshold.
    """
    previous_date = lag("date").over(Window.partitionBy(*PAIR_KEY).orderBy("date"))
    stats_df = (
        flows.filter("demand_units > 0")
        .withColumn("interval", datediff("date", previous_date))
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("demand_days"),
            F.sum("demand_units").alias("units"),
            F.sum(
                to_wide_decimal("demand_units") * to_wide_decimal("demand_units")
            ).alias("squares"),
            F.sum("interval").alias("span"),
            F.max("interval").alias("longest_interval"),
        )
    )
    interval_count = col("demand_days") - 1
    squared_total = to_wide_decimal("units") * to_wide_decimal("units")
    scaled_variance = col("squares") * col("demand_days") - squared_total
    is_intermittent = col("span") * 100 >= interval_count * INTERMITTENT_INTERVAL
    is_erratic = scaled_variance * 100 >= squared_total * ERRATIC_VARIATION
    patterns = [
        (interval_count == 0, "single"),
        (is_intermittent & is_erratic, "lumpy"),
        (is_intermittent, "intermittent"),
        (is_erratic, "erratic"),
    ]
    return _filter_known_pairs(stats_df, products, warehouses).select(
        *PAIR_KEY,
        "demand_days",
        "units",
        safe_divide("span", interval_count).alias("mean_interval"),
        "longest_interval",
        when(interval_count > 0, safe_divide(scaled_variance, squared_total)).alias(
            "size_variation"
        ),
        case_when(patterns, "smooth").alias("pattern"),
    )


def stock_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inventory records with POS sales and carrier deliveries by month."""
    data = Dataset(spark, data_dir)
    flows = daily_flows(data.sales, data.shipments, data.store_warehouses)
    return compare_with_flows(data.inventory, flows, data.products, data.warehouses)


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand per product and warehouse as smooth, erratic, intermittent or lumpy.

    Mean demand alone does not distinguish these patterns.
    """
    data = Dataset(spark, data_dir)
    empty_shipments = spark.createDataFrame([], to_ddl(SHIPMENTS.columns)).limit(0)
    flows = daily_flows(data.sales, empty_shipments, data.store_warehouses)
    return classify_demand(flows, data.products, data.warehouses)
