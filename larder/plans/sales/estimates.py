"""Approximate distinct counts and percentiles using sketches with bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from larder.functions.dates import month_start
from larder.schema import SALES
from larder.sources import Dataset

# A theta sketch of 2^12 entries is exact up to 4,096 stores and has a 1.6% standard error beyond.
REACH_SKETCH_BITS = 12

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5000


def estimate_store_reach(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the distinct ``stores`` selling each known product, per month and overall.

    The overall row has a null month. It merges the monthly sketches to avoid rescanning sales.
    """
    monthly_sketches = (
        sales.filter("quantity_sold > 0 AND date IS NOT NULL AND store_id IS NOT NULL")
        .groupBy("product_id", month_start("date").alias("month"))
        .agg(
            count("*").alias("sales_lines"),
            theta_sketch_agg("store_id", REACH_SKETCH_BITS).alias("sketch"),
        )
        .join(products.select("product_id"), "product_id")
    )
    store_count = theta_sketch_estimate(theta_union_agg("sketch", REACH_SKETCH_BITS))
    grouping_sets = [["product_id", "month"], ["product_id"]]
    return monthly_sketches.groupingSets(grouping_sets, "product_id", "month").agg(
        F.sum("sales_lines").alias("sales_lines"), store_count.alias("stores")
    )


def line_value_percentiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate percentiles of line revenue per category and month."""
    percentiles = percentile_approx(
        "revenue", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        sales.filter("date IS NOT NULL AND revenue IS NOT NULL")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", month_start("date").alias("month"))
        .agg(
            count("*").alias("sales_lines"),
            F.min("revenue").alias("min_revenue"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("revenue").alias("max_revenue"),
        )
    )


def approx_store_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stores selling each product, per month and over the whole period.

    Duplicate rows do not affect a distinct count, so the feed is not deduplicated first.
    """
    data = Dataset(spark, data_dir)
    return estimate_store_reach(data.typed(SALES), data.products)


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sales line revenue per category and month."""
    data = Dataset(spark, data_dir)
    return line_value_percentiles(data.sales, data.products)
