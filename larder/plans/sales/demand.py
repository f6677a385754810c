"""Product popularity, expected demand per sales line, and store assortment sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    lit,
    month,
    sort_array,
    when,
)

from larder import rules
from larder.functions.choices import map_lookup, seeded_random_below, seeded_random_long
from larder.functions.dates import is_weekend
from larder.functions.numbers import safe_divide, integer_divide
from larder.operators.frames import prepare_lookup_table
from larder.operators.ordering import with_running_totals
from larder.runtime import checkpoint
from larder.schema import LINE_NO, SALES
from larder.sources import Dataset

# Minimum and maximum assortment sample size, as a percentage of a store's products.
ASSORTMENT_PERCENT = (15, 35)

_SALES_LINE_COLUMNS = [LINE_NO, "date", "product_id", "store_id", "quantity_sold"]


def popularity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each known product's units per sales line and its ratio to the mean over products."""
    per_product = checkpoint(
        sales.filter("quantity_sold > 0")
        .groupBy("product_id")
        .agg(count("*").alias("sales_lines"), F.sum("quantity_sold").alias("units"))
        .join(products.select("product_id"), "product_id")
        .withColumn("units_per_line", safe_divide("units", "sales_lines"))
    )
    mean = per_product.agg(avg("units_per_line")).scalar()
    return per_product.withColumn("popularity", col("units_per_line") / mean)


def compare_with_expected(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute each sales line's expected units and the ratio of actual to expected units."""
    category_factor = map_lookup("category", rules.CATEGORY_DEMAND_FACTORS, 1.0)
    base = greatest(
        lit(1.0), rules.BASE_DEMAND_UNITS * col("popularity") * category_factor
    )
    product_demand = prepare_lookup_table(
        popularity(sales, products)
        .join(products.select("product_id", "category"), "product_id")
        .select("product_id", base.alias("base_units"))
    )
    store_factor = map_lookup("store_type", rules.STORE_TYPE_DEMAND_FACTORS, 1.0)
    store_factor *= map_lookup("region", rules.REGION_DEMAND_FACTORS, 1.0)
    expected_units = (
        col("base_units")
        * col("store_factor")
        * element_at(lit(list(rules.MONTH_DEMAND_FACTORS)), month("date"))
        * when(is_weekend("date"), rules.WEEKEND_DEMAND_FACTOR).otherwise(1.0)
        * when(col("promotion_flag") == 1, rules.PROMOTION_DEMAND_FACTOR).otherwise(1.0)
    )
    return (
        sales.filter("quantity_sold > 0 AND date IS NOT NULL")
        .join(product_demand, "product_id")
        .join(stores.select("store_id", store_factor.alias("store_factor")), "store_id")
        .withColumn("expected_units", expected_units)
        .select(*_SALES_LINE_COLUMNS, "expected_units")
        .withColumn("demand_ratio", col("quantity_sold") / col("expected_units"))
    )


def sample_assortments(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    seed: int = rules.DEFAULT_SEED,
) -> DataFrame:
    """Take a randomly sized sample of the distinct products sold by each store.

    Each store's products are ordered by a seeded hash and ranked across partitions. Only the
    sampled products are collected into a single row.
    """
    assortments = (
        sales.select("store_id", "product_id")
        .distinct()
        .join(products.select("product_id"), "product_id")
    )
    ranked = with_running_totals(
        assortments.withColumn(
            "lot", seeded_random_long(seed, "assortment", "store_id", "product_id")
        ),
        ["store_id"],
        ["lot", "product_id"],
        {"place": lit(1)},
    )

    lower, upper = (
        integer_divide(col("products") * p, lit(100)) for p in ASSORTMENT_PERCENT
    )
    size_offset = seeded_random_below(
        expr("max_size - min_size + 1"), seed, "size", "store_id"
    )
    sample_sizes = prepare_lookup_table(
        ranked.groupBy("store_id")
        .agg(count("*").alias("products"))
        .join(stores.select("store_id"), "store_id")
        .withColumn("min_size", greatest(lower, lit(1)))
        .withColumn("max_size", greatest(upper, "min_size"))
        .withColumn("sample_size", col("min_size") + size_offset)
    )
    return (
        ranked.join(sample_sizes, "store_id")
        .filter("place <= sample_size")
        .groupBy(*sample_sizes.columns)
        .agg(sort_array(collect_list("product_id")).alias("product_ids"))
    )


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's demand factor: units per line relative to the average product."""
    data = Dataset(spark, data_dir)
    return popularity(data.sales, data.products)


def expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales lines with expected demand based on product, store, season and promotion."""
    data = Dataset(spark, data_dir)
    sales = data.fact(SALES, reread=[*_SALES_LINE_COLUMNS, "promotion_flag"])
    return compare_with_expected(sales, data.products, data.stores)


def assortment_sample(
    spark: SparkSession, data_dir: str, seed: int = rules.DEFAULT_SEED
) -> DataFrame:
    """Randomly sample 15 to 35 percent of each store's products, without replacement."""
    data = Dataset(spark, data_dir)
    return sample_assortments(data.sales, data.products, data.stores, seed)
