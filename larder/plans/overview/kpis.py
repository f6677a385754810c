"""Monthly executive KPI report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit

from larder.functions.dates import month_start
from larder.functions.numbers import exact_mean, safe_divide, sum_money, total
from larder.operators.frames import union_all
from larder.plans.logistics.performance import read_shipment_metrics
from larder.plans.purchasing.orders import read_repaired_orders
from larder.sources import Dataset


def _aggregate_by_month(
    df: DataFrame, date_column: str, **metrics: Column
) -> DataFrame:
    return df.groupBy(month_start(date_column).alias("month")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def monthly_kpis(
    sales: DataFrame, inventory: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return one KPI row per month in sales, inventory, repaired orders or shipment metrics."""
    monthly_aggregates = [
        _aggregate_by_month(
            sales, "date", revenue=F.sum("revenue"), units_sold=F.sum("quantity_sold")
        ),
        _aggregate_by_month(
            inventory,
            "date",
            unmet=F.sum("stockout_units"),
            demand=F.sum("demand_units"),
        ),
        _aggregate_by_month(
            orders,
            "order_date",
            orders=count("*"),
            order_value=expr("sum(ordered_quantity * unit_cost)"),
        ),
        _aggregate_by_month(
            shipments,
            "actual_delivery_date",
            shipments=count("*"),
            shipping_cost=F.sum("shipping_cost"),
            fill_rate=exact_mean("fill_rate"),
            on_time_rate=exact_mean("on_time_flag"),
            otif_rate=exact_mean("otif_flag"),
        ),
    ]
    return (
        union_all(monthly_aggregates)
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(
            sum_money("revenue").alias("revenue"),
            total("units_sold").alias("units_sold"),
            total("unmet").alias("stockout_units"),
            safe_divide(total("unmet"), greatest(F.sum("demand"), lit(1))).alias(
                "stockout_rate"
            ),
            total("orders").alias("orders"),
            sum_money("order_value").alias("order_value"),
            total("shipments").alias("shipments"),
            sum_money("shipping_cost").alias("shipping_cost"),
            *(
                F.max(rate).alias(rate)
                for rate in ("fill_rate", "on_time_rate", "otif_rate")
            ),
        )
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales, inventory, purchasing and logistics KPIs."""
    data = Dataset(spark, data_dir)
    return monthly_kpis(
        data.sales,
        data.inventory,
        read_repaired_orders(data),
        read_shipment_metrics(data),
    )
