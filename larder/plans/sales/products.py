"""Revenue totals and rankings by product, brand and category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit, lower, struct

from larder.functions import ColumnOrName
from larder.functions.choices import case_when
from larder.functions.numbers import safe_divide
from larder.operators.frames import prepare_lookup_table
from larder.operators.ordering import with_running_totals
from larder.runtime import checkpoint
from larder.schema import TOTAL
from larder.sources import Dataset, Period

# ABC thresholds in percent. A product gets the first class whose threshold exceeds the
# cumulative revenue share of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def product_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``revenue``, ``units_sold`` and attributes for each known product with sales.

    Sales are aggregated before joining the product master to avoid skew from hot join keys.
    """
    return (
        sales.groupBy("product_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity_sold").alias("units_sold"),
        )
        .join(products, "product_id")
    )


def revenue_by(
    sales: DataFrame, products: DataFrame, attribute: ColumnOrName
) -> DataFrame:
    """Sum ``revenue`` and ``units_sold`` by a product attribute. Nulls form their own group."""
    return (
        product_totals(sales, products)
        .groupBy(attribute)
        .agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
    )


def top_or_bottom_products(
    sales: DataFrame, products: DataFrame, count: int, best: bool
) -> DataFrame:
    """Return the top or bottom ``count`` products by revenue, grouped by product name."""
    return (
        revenue_by(sales, products, "product_name")
        .selectExpr("product_name", "units_sold AS units", "revenue")
        .orderBy(desc("revenue") if best else asc("revenue"), "product_name")
        .limit(count)
    )


def rank_within_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's margin, revenue rank, cumulative share and ABC class.

    Only products with positive revenue are included. Products tied on revenue within a category
    get the same rank, cumulative share and class.
    """
    margin = col("revenue") - coalesce("units_sold", lit(0)) * col("unit_cost")
    per_product = checkpoint(
        product_totals(sales, products)
        .filter("revenue > 0")
        .withColumns({"ladder": struct("category"), "margin": margin})
        .select("product_id", "ladder", "revenue", "margin")
    )
    tie_groups = per_product.groupBy("ladder", "revenue").agg(
        F.count("*").alias("tied"), F.sum("revenue").alias("step_revenue")
    )
    running_totals = with_running_totals(
        tie_groups,
        ["ladder"],
        [desc("revenue")],
        {"products_so_far": col("tied"), "revenue_so_far": col("step_revenue")},
    )
    category_totals = per_product.groupBy("ladder").agg(
        F.sum("revenue").alias("category_revenue")
    )

    preceding_revenue = col("revenue_so_far") - col("step_revenue")
    abc_cases = (
        (preceding_revenue * 100 < col("category_revenue") * percent, name)
        for name, percent in ABC_LIMITS.items()
    )
    return (
        per_product.join(running_totals, ["ladder", "revenue"])
        .join(prepare_lookup_table(category_totals), "ladder")
        .select(
            "product_id",
            "ladder.category",
            col("revenue").cast(TOTAL),
            col("margin").cast(TOTAL),
            expr("products_so_far - tied + 1 AS revenue_rank"),
            safe_divide("revenue_so_far", "category_revenue").alias("cumulative_share"),
            case_when(abc_cases, "C").alias("abc_class"),
        )
    )


def revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report revenue and units sold per product category, highest revenue first."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return revenue_by(data.sales, data.products, "category").orderBy(
        desc("revenue"), "category"
    )


def revenue_by_brand(
    spark: SparkSession,
    data_dir: str,
    ignore_case: bool = False,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report revenue per brand, highest first. ``ignore_case`` groups by lowercased brand."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    brand = lower("brand").alias("brand") if ignore_case else "brand"
    totals = revenue_by(data.sales, data.products, brand)
    return totals.select("brand", "revenue").orderBy(desc("revenue"), "brand")


def top_products(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report the product names with the highest revenue."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return top_or_bottom_products(data.sales, data.products, count, best=True)


def bottom_products(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report the product names with the lowest revenue, excluding products with no sales."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return top_or_bottom_products(data.sales, data.products, count, best=False)


def category_product_ranking(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Rank products by revenue within their category, with cumulative share, class and margin."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return rank_within_category(data.sales, data.products)
