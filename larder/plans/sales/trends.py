"""Revenue trends over time and rollups by dashboard dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, month, unix_date

from larder.functions.dates import month_start
from larder.functions.numbers import safe_divide, sum_money, total
from larder.plans.etl.calendar import build_date_dimension
from larder.schema import INT, TOTAL
from larder.sources import Dataset, Period


def _calendar_revenue(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sum revenue per day. The date dimension bounds the row count, so one partition is enough."""
    daily = sales.groupBy("date_id").agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
    return daily.join(date_dim, "date_id").repartition(1)


def revenue_per_day(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return revenue for each day with sales, joined on ``date_id``, in chronological order."""
    return (
        _calendar_revenue(sales, date_dim)
        .select("date", "revenue")
        .sortWithinPartitions("date")
    )


def revenue_per_month(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, joined on ``date_id``, in chronological order."""
    return (
        _calendar_revenue(sales, date_dim)
        .groupBy("year", "month", "month_name")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy("year", "month")
        .drop("month")
    )


def regional_trend(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum monthly sales by region, with month-over-month and year-over-year revenue ratios."""
    per_store = (
        sales.groupBy("store_id", month_start("date").alias("month"))
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity_sold").alias("units_sold"),
        )
        .filter("month IS NOT NULL")
    )
    per_region = (
        per_store.join(stores.select("store_id", "region"), "store_id")
        .groupBy("region", "month")
        .agg(
            sum_money("revenue").alias("revenue"),
            total("units_sold").alias("units_sold"),
            count("*").alias("stores"),
        )
    )
    window = Window.partitionBy("region").orderBy(F.year("month") * 12 + month("month"))

    def growth(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            window.rangeBetween(-months_back, -months_back)
        )
        return safe_divide("revenue", prior_revenue)

    return per_region.withColumns(
        {"vs_previous_month": growth(1), "vs_previous_year": growth(12)}
    )


def running_product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each known product's daily revenue, with year-to-date and trailing 28-day totals.

    Sales are pre-aggregated to one row per product and day, so best sellers do not skew the
    window partitions.
    """
    daily = (
        sales.filter("date IS NOT NULL")
        .groupBy("product_id", "date")
        .agg(sum_money("revenue").alias("revenue"))
        .join(products.select("product_id"), "product_id")
    )
    day_window = Window.partitionBy("product_id").orderBy(unix_date("date"))
    ytd_window = Window.partitionBy("product_id", F.year("date")).orderBy("date")
    # Apply the per-product window first so the YTD window reuses its partitioning without
    # another shuffle.
    return (
        daily.withColumn(
            "trailing_28_days", F.sum("revenue").over(day_window.rangeBetween(-27, 0))
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
        .select("product_id", "date", "revenue", "year_to_date", "trailing_28_days")
    )


def cube_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales over all 16 grouping sets of year, category, region and store type.

    ``level`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 respectively. Sales are
    pre-aggregated by product before the grouping sets are expanded. Each product has one category,
    so distinct products are counted over the other three dimensions and summed across categories.
    """
    per_product = (
        sales.filter("date IS NOT NULL")
        .join(stores.select("store_id", "region", "store_type"), "store_id")
        .groupBy("product_id", F.year("date").alias("year"), "region", "store_type")
        .agg(
            count("*").alias("sales_lines"),
            sum_money("revenue").alias("revenue"),
            total("quantity_sold").alias("units_sold"),
        )
        .join(products.select("product_id", "category"), "product_id")
    )
    sums = [
        F.sum(name).alias(name) for name in ("sales_lines", "revenue", "units_sold")
    ]

    product_cols = ["product_id", "category"]
    grouping_sets = [
        [*product_cols, *year, *region, *store_type]
        for year in (["year"], [])
        for region in (["region"], [])
        for store_type in (["store_type"], [])
    ]
    grouping_mask = (
        8 * grouping("year") + 2 * grouping("region") + grouping("store_type")
    )
    group_cols = ["left_out", "year", "region", "store_type"]
    per_category = (
        per_product.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grouping_mask.alias("left_out"), *sums)
        .groupBy("category", *group_cols)
        .agg(*sums, count("*").alias("products"))
    )
    level = (col("left_out") + 4 * grouping("category")).cast(INT)
    return (
        per_category.groupingSets(
            [["category", *group_cols], group_cols], "category", *group_cols
        )
        .agg(level.alias("level"), *sums, F.sum("products").alias("products"))
        .select(
            "level",
            "year",
            "category",
            "region",
            "store_type",
            "sales_lines",
            "revenue",
            "units_sold",
            "products",
        )
    )


def daily_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report revenue per day."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return revenue_per_day(data.sales, build_date_dimension(spark))


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report revenue per calendar month."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return revenue_per_month(data.sales, build_date_dimension(spark))


def regional_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and units per store region, versus the previous month and year."""
    data = Dataset(spark, data_dir)
    return regional_trend(data.sales, data.stores)


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per product with year-to-date and trailing four-week totals."""
    data = Dataset(spark, data_dir)
    return running_product_revenue(data.sales, data.products)


def sales_cube(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report sales totals for every combination of year, category, region and store type."""
    data = Dataset(spark, data_dir, period=Period(since, until))
    return cube_sales(data.sales, data.products, data.stores)
