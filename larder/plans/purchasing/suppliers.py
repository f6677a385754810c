"""Supplier tiering and supplier selection for warehouses and purchase orders."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from larder.functions.choices import case_when, map_lookup
from larder.functions.numbers import non_negative
from larder.operators.ordering import with_row_number
from larder.operators.pools import sample_candidate, join_pool, assign_pools
from larder.rules import DEFAULT_SEED, DEFAULT_TIER, TIERS, Tier
from larder.schema import LINE_NO, SUPPLIERS
from larder.sources import Dataset, Output


def lookup_tier_value(getter: Callable[[Tier], object]) -> Column:
    """Look up a tier attribute by ``performance_tier``. Null and unknown tiers use Average."""
    values_by_tier = {name: getter(tier) for name, tier in TIERS.items()}
    return map_lookup("performance_tier", values_by_tier, getter(DEFAULT_TIER))


def assign_tiers(suppliers: DataFrame) -> DataFrame:
    """Assign supplier tiers by rating percentile, keeping the old tier as ``previous_tier``."""
    ranked = with_row_number(
        suppliers, [desc("supplier_rating"), "supplier_id"], "position"
    )
    count = ranked.count()
    cumulative_percents = accumulate(
        tier.percent_of_suppliers for tier in TIERS.values()
    )
    conditions = (
        col("position") <= count * percent // 100 for percent in cumulative_percents
    )
    return ranked.withColumnRenamed("performance_tier", "previous_tier").withColumn(
        "performance_tier", case_when(zip(conditions, TIERS))
    )


def eligible_suppliers(suppliers: DataFrame) -> DataFrame:
    """Return suppliers with a non-null region, tier and rating, clamping negative ratings to 0."""
    complete = suppliers.dropna(
        subset=["supplier_region", "supplier_rating", "performance_tier"]
    )
    return complete.select(
        "supplier_id",
        "performance_tier",
        col("supplier_region").alias("region"),
        non_negative("supplier_rating").alias("rating"),
    )


def _warehouses_with_region(warehouses: DataFrame) -> DataFrame:
    return warehouses.select("warehouse_id", "region").filter("region IS NOT NULL")


def select_best_suppliers(suppliers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Select the top-rated supplier in each warehouse's region, falling back to all regions.

    Warehouses with a null region are excluded.
    """
    pools = (
        assign_pools(eligible_suppliers(suppliers))
        .groupBy("pool")
        .agg(
            expr("min(struct(-rating, supplier_id, performance_tier)) AS best"),
            F.count("*").alias("candidates"),
        )
        .select("pool", "best.supplier_id", "best.performance_tier", "candidates")
    )
    return (
        join_pool(_warehouses_with_region(warehouses), pools)
        .filter("candidates > 0")
        .select(
            "warehouse_id",
            "supplier_id",
            "performance_tier",
            lookup_tier_value(lambda tier: tier.lead_time_days).alias("lead_time_days"),
            "same_region",
            "candidates",
        )
    )


def sample_suppliers(
    orders: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one supplier per order from its warehouse's candidates, weighted by rating."""
    order_cols = [LINE_NO, "po_id", "warehouse_id"]
    requests = orders.select(*order_cols).join(
        _warehouses_with_region(warehouses), "warehouse_id"
    )
    candidates = eligible_suppliers(suppliers)
    return (
        sample_candidate(
            requests, LINE_NO, candidates, "supplier_id", seed, col("rating") * 100
        )
        .filter("candidates > 0")
        .selectExpr(*order_cols, "supplier_id AS drawn_supplier_id", "candidates")
    )


def supplier_tiering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the supplier master with tiers assigned by rating in a 20/30/35/15 percent split."""
    tiered = assign_tiers(Dataset(spark, data_dir).suppliers)
    output = Output(spark, "supplier_tiering", output_dir)
    output.overwrite(SUPPLIERS.name, tiered.select(*SUPPLIERS.columns))
    return tiered.select(
        "supplier_id",
        "supplier_rating",
        "position",
        "performance_tier",
        "previous_tier",
    )


def supplier_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each warehouse's top-rated supplier and its lead time, preferring the same region."""
    data = Dataset(spark, data_dir)
    return select_best_suppliers(data.suppliers, data.warehouses)


def weighted_supplier_draw(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign purchase orders to regional suppliers, weighted by rating."""
    data = Dataset(spark, data_dir)
    return sample_suppliers(data.orders, data.suppliers, data.warehouses, seed)
