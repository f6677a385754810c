"""Stockout analysis: episodes, hotspots and unmet demand during delivery delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    row_number,
    struct,
    unix_date,
)

from larder.functions.dates import month_start
from larder.functions.numbers import safe_divide, to_wide_decimal
from larder.operators.frames import union_all
from larder.plans.inventory.records import read_stock_days
from larder.runtime import checkpoint
from larder.schema import INT, LINE_NO, PAIR_KEY, TOTAL
from larder.sources import Dataset


def find_stockout_episodes(stock_days: DataFrame) -> DataFrame:
    """Group consecutive stockout days into episodes per product and warehouse, with lost revenue.

    Uses the gaps-and-islands technique: within an episode, the date and the row number both
    increase by one, so their difference identifies the episode.
    """
    episode_id = unix_date("date") - row_number().over(
        Window.partitionBy(*PAIR_KEY).orderBy("date")
    )
    return (
        stock_days.filter("stockout_units > 0")
        .withColumn("run", episode_id)
        .groupBy(*PAIR_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast(INT).alias("days"),
            F.sum("stockout_units").alias("stockout_units"),
            (F.sum("stockout_units") * F.max("selling_price"))
            .cast(TOTAL)
            .alias("lost_revenue"),
        )
        .drop("run")
    )


def find_hotspots(stock_days: DataFrame) -> DataFrame:
    """Return the warehouses whose stockout frequency exceeds the network-wide rate, by month."""
    product_stats_df = stock_days.groupBy(
        *PAIR_KEY, month_start("date").alias("month")
    ).agg(
        count("*").alias("days"),
        expr("count_if(stockout_units > 0) AS short_days"),
        F.sum("stockout_units").alias("units"),
    )
    warehouse_stats_df = product_stats_df.groupBy("warehouse_id", "month").agg(
        F.sum("days").alias("stock_days"),
        F.sum("short_days").alias("stockout_days"),
        F.sum("units").alias("stockout_units"),
        expr("min_by(product_id, struct(-short_days, product_id)) AS worst_product_id"),
    )
    month_window = Window.partitionBy("month")
    return (
        warehouse_stats_df.withColumns(
            {
                "network_days": F.sum("stock_days").over(month_window),
                "network_stockouts": F.sum("stockout_days").over(month_window),
            }
        )
        .filter(
            to_wide_decimal("stockout_days") * col("network_days")
            > to_wide_decimal("network_stockouts") * col("stock_days")
        )
        .select(
            "warehouse_id",
            "month",
            "stock_days",
            "stockout_days",
            "stockout_units",
            safe_divide("stockout_days", "stock_days").alias("frequency"),
            safe_divide("network_stockouts", "network_days").alias("network_frequency"),
            "worst_product_id",
        )
    )


def stockouts_during_delays(
    shipments: DataFrame,
    stock_days: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Aggregate stockouts for each late delivery's product and warehouse during the delay.

    A delay runs from the expected date (inclusive) to the actual date (exclusive). To avoid a range
    join, running totals are looked up at both boundaries and subtracted, so long or overlapping
    delays cost no more than short ones.
    """
    boundary_columns = ("expected_delivery_date", "actual_delivery_date")
    late_df = checkpoint(
        shipments.filter("actual_delivery_date > expected_delivery_date")
        .join(warehouses.select("warehouse_id"), "warehouse_id")
        .join(products.select("product_id"), "product_id")
        .select(LINE_NO, "shipment_id", "supplier_id", *PAIR_KEY, *boundary_columns)
    )
    boundaries_df = late_df.select(
        *PAIR_KEY, explode(array(*boundary_columns)).alias("date")
    ).distinct()
    timeline_df = union_all(
        [stock_days.select(*PAIR_KEY, "date", "stockout_units"), boundaries_df]
    )

    # Boundary rows have null stockout_units, so they sort before the inventory row for that date.
    running_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("date", asc_nulls_first("stockout_units"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    metrics = {
        "stock_days": count("stockout_units"),
        "stockout_days": expr("count_if(stockout_units > 0)"),
        "stockout_units": expr("sum(nvl(stockout_units, 0))"),
    }
    running_totals = struct(
        *(metric.over(running_window).alias(name) for name, metric in metrics.items())
    )
    totals_df = checkpoint(
        timeline_df.withColumn("before", running_totals).filter(
            "stockout_units IS NULL"
        )
    )

    for column in boundary_columns:
        lookup_df = totals_df.selectExpr(
            *PAIR_KEY, f"date AS {column}", f"before AS before_{column}"
        )
        late_df = late_df.join(lookup_df, [*PAIR_KEY, column])
    return late_df.selectExpr(
        LINE_NO,
        "shipment_id",
        "supplier_id",
        "datediff(actual_delivery_date, expected_delivery_date) AS delay_days",
        *(
            f"before_actual_delivery_date.{name} - before_expected_delivery_date.{name} AS {name}"
            for name in metrics
        ),
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive stockout days per product and warehouse, with lost revenue."""
    return find_stockout_episodes(read_stock_days(Dataset(spark, data_dir)))


def stockout_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouses above the network's monthly stockout frequency, with their worst product."""
    return find_hotspots(read_stock_days(Dataset(spark, data_dir)))


def late_delivery_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmet demand at the receiving warehouse while each late delivery was overdue."""
    data = Dataset(spark, data_dir)
    stock_days = read_stock_days(data)
    return stockouts_during_delays(
        data.shipments, stock_days, data.products, data.warehouses
    )
