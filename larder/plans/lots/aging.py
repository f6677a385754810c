"""Inventory aging: remaining units, age and expiry risk per lot after FIFO depletion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from larder.functions.choices import case_when
from larder.functions.numbers import clamp, sum_money, non_negative, total
from larder.operators.checks import RowRule, check_rows, violations_by_check
from larder.operators.frames import create_literal_df, collect_date_literal, union_all
from larder.operators.ordering import with_running_totals
from larder.plans.lots.receipts import assign_lot_ids, build_received_lots
from larder.rules import AGE_BUCKETS, AT_RISK, EXPIRY_RISKS, OLDEST_AGE_BUCKET
from larder.runtime import checkpoint, run_concurrently
from larder.schema import (
    BIGINT,
    INVENTORY,
    LINE_NO,
    LOT_COUNTS,
    PAIR_KEY,
    PRODUCTS,
    SHIPMENTS,
    TOTAL,
)
from larder.sources import Dataset, Output

AGING_RULES = (
    RowRule("negative_remainders", "remaining_units < 0"),
    RowRule("negative_ages", "age_days < 0"),
    RowRule("expired_lots", "expiry_risk = 'EXPIRED'"),
    RowRule("critical_lots", "expiry_risk = 'CRITICAL'"),
    RowRule("high_risk_lots", "expiry_risk = 'HIGH'"),
    RowRule("ungraded_lots", "expiry_risk = 'UNKNOWN'"),
)


def age_bucket(age_days: str) -> Column:
    """Return a lot's age bucket label, or null if its age is null."""
    age = col(age_days)
    cases = [(age <= max_age, name) for max_age, name in AGE_BUCKETS.items()]
    return case_when([*cases, (age.isNotNull(), OLDEST_AGE_BUCKET)])


def expiry_risk(days_left: str, shelf_life_days: str) -> Column:
    """Return a lot's expiry risk level based on the percentage of shelf life remaining."""
    shelf_life = greatest(col(shelf_life_days).cast(BIGINT), lit(1))
    scaled_days_left = col(days_left).cast(BIGINT) * 100
    cases = [
        (scaled_days_left <= shelf_life * percent, risk)
        for percent, risk in EXPIRY_RISKS.items()
    ]
    return case_when([(isnull(days_left), "UNKNOWN"), *cases], "LOW")


def age_lots(lots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Deplete lots in FIFO order and classify age and expiry risk as of the latest inventory date.

    A lot's remaining units are the cumulative receipts of its product-warehouse pair, including
    the lot itself, minus the pair's total sales, clamped between zero and the lot size. This avoids
    processing lots sequentially. Sale dates are ignored.
    """
    fifo_order = [asc_nulls_last("receipt_date"), LINE_NO]
    sales_per_pair = inventory.groupBy(*PAIR_KEY).agg(
        F.sum(non_negative("sold_units")).alias("pair_sold"),
        F.max("date").alias("last_day"),
    )
    lots_with_totals, sales = run_concurrently(
        lots.sparkSession,
        lambda: with_running_totals(
            lots, PAIR_KEY, fifo_order, {"received_so_far": "received_units"}
        ),
        lambda: checkpoint(sales_per_pair),
    )
    analysis_date = collect_date_literal(sales, F.max("last_day"))

    remaining = clamp(expr("received_so_far - nvl(pair_sold, 0)"), "received_units")
    age = datediff(analysis_date, "receipt_date")
    value = (col("remaining_units") * col("unit_cost")).cast(TOTAL)
    value_at_risk = when(col("expiry_risk").isin(*AT_RISK), value).otherwise(0)
    aged_lots = (
        lots_with_totals.join(sales, PAIR_KEY, "left")
        .withColumns(
            {
                "remaining_units": remaining,
                "analysis_date": analysis_date,
                "age_days": when(age < 0, 0).otherwise(age),
                "remaining_shelf_life_days": datediff("expiry_date", analysis_date),
            }
        )
        .withColumns(
            {
                "age_bucket": age_bucket("age_days"),
                "expiry_risk": expiry_risk(
                    "remaining_shelf_life_days", "shelf_life_days"
                ),
                "inventory_value": value,
            }
        )
        .withColumn("expiry_risk_value", value_at_risk)
    )
    return aged_lots.select(
        *(name for name in LOT_COUNTS.columns if name in aged_lots.columns)
    )


def summarise_aging(aged_lots: DataFrame) -> DataFrame:
    """Aggregate lots, units and value by age bucket and by expiry risk, always adding a total row."""
    sums = [
        total("remaining_units").alias("remaining_units"),
        sum_money("inventory_value").alias("inventory_value"),
        sum_money("expiry_risk_value").alias("expiry_risk_value"),
    ]
    levels = (
        aged_lots.groupBy("age_bucket", "expiry_risk")
        .agg(count("*").alias("lots"), *sums)
        .withColumn("total", lit("ALL"))
        .unpivot(
            ["lots", "remaining_units", "inventory_value", "expiry_risk_value"],
            ["age_bucket", "expiry_risk", "total"],
            "dimension",
            "level",
        )
        .filter("level IS NOT NULL")
    )
    empty_total = create_literal_df(
        aged_lots.sparkSession, [{"dimension": "total", "level": "ALL"}]
    )
    return (
        union_all([levels, empty_total])
        .groupBy("dimension", "level")
        .agg(total("lots").alias("lots"), *sums)
    )


def store_aging(
    data: Dataset, output: Output, even_if_empty: bool = False
) -> DataFrame:
    """Write the aged lots and report the counts of at-risk and invalid lots."""
    data.require(SHIPMENTS, INVENTORY, PRODUCTS)
    lots = assign_lot_ids(build_received_lots(data.shipments, data.products))
    aged_lots = age_lots(lots, data.inventory)
    if even_if_empty or not lots.isEmpty():
        aged_lots = output.overwrite("inventory_aging", aged_lots)
    output.report(**violations_by_check(check_rows(aged_lots, AGING_RULES)))
    return aged_lots


def inventory_aging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deplete lots in FIFO order, classify remaining stock by age and expiry risk, and write it.

    The write is skipped if there are no lots.
    """
    return store_aging(
        Dataset(spark, data_dir), Output(spark, "inventory_aging", output_dir)
    )


def aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise remaining units and value at risk by age bucket, by expiry risk and in total."""
    data = Dataset(spark, data_dir)
    return summarise_aging(
        age_lots(build_received_lots(data.shipments, data.products), data.inventory)
    )
