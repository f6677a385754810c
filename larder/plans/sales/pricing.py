"""Reports on selling prices, discounts and promotion uplift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from larder.functions.numbers import safe_divide, sum_money, rounded_ratio, total
from larder.schema import TOTAL
from larder.sources import Dataset, Period


def mean_unit_price(sales: DataFrame) -> DataFrame:
    """Compute the unweighted mean unit price, rounded to cents, or null if there are no prices."""
    price_count = count("unit_price")
    mean = rounded_ratio(F.sum("unit_price") * 100, price_count * 100, 12, 2)
    return sales.agg(when(price_count > 0, mean).alias("average_price"))


def revenue_by_promotion(sales: DataFrame) -> DataFrame:
    """Aggregate ``transactions`` and ``revenue`` by promotion flag."""
    return sales.groupBy("promotion_flag").agg(
        count("*").alias("transactions"), F.sum("revenue").cast(TOTAL).alias("revenue")
    )


def uplift_per_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare promoted and regular sales for each known product, excluding returns.

    ``uplift`` is the ratio of promoted to regular units per line. ``discount_given`` is gross
    sales minus revenue, summed over promoted lines.
    """
    is_promoted = col("promotion_flag") == 1
    quantity = col("quantity_sold")
    counts = {
        "promoted_lines": count_if(is_promoted),
        "regular_lines": count_if(~is_promoted),
        "promoted_units": total(when(is_promoted, quantity)),
        "regular_units": total(when(~is_promoted, quantity)),
    }
    discount = sum_money(when(is_promoted, col("gross_sales") - col("revenue")))
    uplift = safe_divide("promoted_units", "promoted_lines")
    uplift /= safe_divide("regular_units", "regular_lines")
    return (
        sales.filter("quantity_sold > 0 AND promotion_flag IN (0, 1)")
        .groupBy("product_id")
        .agg(
            *(counts[name].alias(name) for name in counts),
            discount.alias("discount_given")
        )
        .join(products.select("product_id"), "product_id")
        .select("product_id", *counts, uplift.alias("uplift"), "discount_given")
    )


def average_selling_price(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report the average unit price over all sales lines."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return mean_unit_price(data.sales)


def discount_impact(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report transactions and revenue with and without promotion."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return revenue_by_promotion(data.sales)


def promotion_uplift(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report promotion uplift and total discount per product."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return uplift_per_product(data.sales, data.products)
