"""Frequency distributions of products by category and of orders by status and supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from larder.operators.frames import union_all
from larder.operators.ordering import with_running_totals
from larder.plans.catalog.master import read_catalog
from larder.plans.purchasing.orders import read_repaired_orders
from larder.schema import INT
from larder.sources import Dataset


def value_counts(*dfs: DataFrame) -> DataFrame:
    """Count the non-null string values in every input column and rank them by frequency."""
    counts = (
        union_all(df.unpivot([], df.columns, "distribution", "value") for df in dfs)
        .filter("value IS NOT NULL")
        .groupBy("distribution", "value")
        .agg(count("*").alias("row_count"))
    )
    sort_order = [desc("row_count"), "value"]
    ranked = with_running_totals(
        counts, ["distribution"], sort_order, {"position": lit(1)}
    )
    return ranked.withColumn("position", col("position").cast(INT))


def value_distributions(
    spark: SparkSession, data_dir: str, top_suppliers: int = 10
) -> DataFrame:
    """Count catalog products per category, orders per status, and orders of the top suppliers."""
    data = Dataset(spark, data_dir)
    counts = value_counts(
        read_catalog(data).select("category"),
        read_repaired_orders(data).select("order_status", "supplier_id"),
    )
    return counts.filter(
        f"distribution <> 'supplier_id' OR position <= {top_suppliers}"
    )
