"""Totals, consistency checks and daily snapshots of warehouse-reported inventory records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from larder.functions.numbers import safe_divide, total
from larder.operators.checks import RowRule, check_rows
from larder.operators.frames import first_row_per_key
from larder.schema import LINE_NO, PAIR_KEY
from larder.sources import Dataset

_UNIT_COLUMNS = (
    "demand_units",
    "sold_units",
    "received_units",
    "closing_stock",
    "stockout_units",
    "expired_units",
    "damaged_units",
)


def _balance_mismatch_sql(
    base: str, plus: tuple[str, ...], minus: tuple[str, ...], result: str
) -> str:
    """Build a SQL predicate that is true if ``result`` differs from the balance, floored at zero.

    Nulls count as mismatches. Falls back to decimal arithmetic for the rare row whose terms
    overflow a bigint.
    """
    bigint_sql, decimal_sql = base, f"cast({base} AS decimal(19,0))"
    for function, sign, terms in (("try_add", "+", plus), ("try_subtract", "-", minus)):
        for term in terms:
            bigint_sql, decimal_sql = (
                f"{function}({bigint_sql}, {term})",
                f"{decimal_sql} {sign} {term}",
            )
    predicates = (
        f"{result} <> if({balance} < 0, 0, {balance})"
        for balance in (bigint_sql, decimal_sql)
    )
    return f"coalesce({', '.join(predicates)}, true)"


STOCK_RULES = (
    RowRule("negative_closing", "closing_stock < 0"),
    RowRule(
        "closing_mismatch",
        _balance_mismatch_sql(
            "opening_stock",
            plus=("received_units",),
            minus=("sold_units", "damaged_units", "expired_units"),
            result="closing_stock",
        ),
    ),
    RowRule("sold_over_demand", "sold_units > demand_units"),
    RowRule(
        "stockout_mismatch",
        _balance_mismatch_sql(
            "demand_units", plus=(), minus=("sold_units",), result="stockout_units"
        ),
    ),
    RowRule("negative_receipts", "received_units < 0"),
)


def reconcile(inventory: DataFrame) -> DataFrame:
    """Count the inventory records that violate each stock and demand rule."""
    return check_rows(inventory, STOCK_RULES).select(
        "check", "rows_checked", "violations"
    )


def summarise_records(inventory: DataFrame) -> DataFrame:
    """Return one row with the total of each unit column and the share of unmet demand."""
    totals_df = inventory.agg(
        count("*").alias("records"),
        *(total(name).alias(name) for name in _UNIT_COLUMNS),
    )
    demand = greatest("demand_units", lit(1))
    return totals_df.withColumn("stockout_rate", safe_divide("stockout_units", demand))


def build_stock_days(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Deduplicate inventory to the latest record per known product-warehouse pair and day.

    Adds unit cost, selling price and warehouse capacity, and replaces null and negative unit counts
    with 0. Each pair has at most one row per day, so window partitions by pair stay small
    regardless of how often the stock was recounted.
    """
    cleaned_df = inventory.filter("date IS NOT NULL").selectExpr(
        LINE_NO,
        *PAIR_KEY,
        "date",
        *(f"greatest({name}, 0) AS {name}" for name in _UNIT_COLUMNS),
    )
    return (
        first_row_per_key(cleaned_df, [*PAIR_KEY, "date"], desc(LINE_NO))
        .join(warehouses.select("warehouse_id", "capacity_units"), "warehouse_id")
        .join(products.select("product_id", "unit_cost", "selling_price"), "product_id")
    )


def audit_continuity(inventory: DataFrame) -> DataFrame:
    """Count missing days and continuity breaks per product and warehouse.

    Uses each day's latest record. A break is a day whose opening stock differs from the previous
    day's closing stock. ``unexplained_units`` is the net sum of those differences.
    """
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("date")
    is_consecutive = datediff("date", lag("date").over(pair_window)) == 1
    overnight_change = when(
        is_consecutive, col("opening_stock") - lag("closing_stock").over(pair_window)
    )
    return (
        first_row_per_key(
            inventory.dropna(subset=["date", *PAIR_KEY]),
            [*PAIR_KEY, "date"],
            desc(LINE_NO),
        )
        .withColumn("overnight", overnight_change)
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("reported_days"),
            expr("datediff(max(date), min(date)) + 1 - count(*) AS missing_days"),
            expr("count_if(overnight <> 0) AS breaks"),
            total("overnight").alias("unexplained_units"),
        )
    )


def read_stock_days(data: Dataset) -> DataFrame:
    return build_stock_days(data.inventory, data.products, data.warehouses)


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inventory records that violate the stock balance or demand rules."""
    return reconcile(Dataset(spark, data_dir).inventory)


def stock_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days and unexplained overnight stock changes per product and warehouse."""
    return audit_continuity(Dataset(spark, data_dir).inventory)


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total demand, sales, receipts, losses and stockout rate across inventory records."""
    return summarise_records(Dataset(spark, data_dir).inventory)
