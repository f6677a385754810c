"""Inventory ledger: expected stock per product and warehouse, derived from sales and receipts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    greatest,
    lit,
    unix_date,
    when,
)

from larder.functions.dates import date_key, date_literal
from larder.functions.numbers import flag, total, integer_divide, to_wide_decimal
from larder.functions.text import format_serial_id
from larder.operators.checks import RuleCounter
from larder.operators.frames import union_all
from larder.operators.ordering import with_row_number
from larder.operators.stock_flow import LEDGER_COLUMNS, roll_forward
from larder.plans.inventory.records import STOCK_RULES
from larder.rules import CALENDAR_END, CALENDAR_START, StockPolicy
from larder.runtime import checkpoint, run_concurrently
from larder.schema import (
    INVENTORY,
    PAIR_KEY,
    PRODUCTS,
    SALES,
    SHIPMENTS,
    STORES,
    WAREHOUSES,
)
from larder.sources import Dataset, Output

# The ledger is far larger than its input, so tasks are sized by output row count.
_LEDGER_ROWS_PER_TASK = 10_000_000


def daily_flows(
    sales: DataFrame,
    shipments: DataFrame,
    store_warehouses: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Aggregate each warehouse's receipts and the demand from its stores by day and product."""
    in_calendar = col("date").between(date_literal(start), date_literal(end))
    demand_df = sales.join(store_warehouses, "store_id").selectExpr(
        "date", *PAIR_KEY, "true AS is_sale", "quantity_sold"
    )
    receipts_df = shipments.selectExpr(
        "actual_delivery_date AS date",
        *PAIR_KEY,
        "false AS is_sale",
        "quantity_delivered",
    )
    return (
        union_all([demand_df, receipts_df])
        .filter("product_id IS NOT NULL AND warehouse_id IS NOT NULL")
        .filter(in_calendar)
        .groupBy("date", *PAIR_KEY)
        .agg(
            expr("count_if(is_sale) AS sales_lines"),
            total("quantity_sold").alias("demand_units"),
            expr("count_if(NOT is_sale) AS shipments"),
            total("quantity_delivered").alias("received_units"),
        )
    )


def opening_stock(demand_col: str, days_col: str, policy: StockPolicy) -> Column:
    """Compute opening stock from total demand and the number of days it was observed over."""
    observed_units = integer_divide(
        to_wide_decimal(demand_col) * policy.opening_days, days_col
    )
    default_units = policy.assumed_daily_demand * policy.opening_days
    units = when(col(days_col) > 0, observed_units).otherwise(default_units)
    return greatest(units, lit(policy.min_opening_units))


def _collect_pair_histories(flows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Collect daily flows and expiry write-offs into arrays, one row per product and warehouse."""
    expiries_df = (
        inventory.filter("expired_units > 0")
        .groupBy("date", *PAIR_KEY)
        .agg(F.sum("expired_units").alias("units"))
    )
    flow_filter = "FILTER (WHERE units IS NULL)"
    return (
        union_all([flows, expiries_df])
        .withColumn("day", unix_date("date"))
        .groupBy(*PAIR_KEY)
        .agg(
            expr(
                f"collect_list(struct(day, demand_units, received_units)) {flow_filter} AS flows"
            ),
            expr(
                "collect_list(struct(day, units)) FILTER (WHERE units > 0) AS expiries"
            ),
            expr(f"min(day) {flow_filter} AS first_day"),
            expr(f"max(day) {flow_filter} AS last_day"),
            expr("sum(demand_units) AS demand_units"),
            expr("count_if(sales_lines > 0) AS selling_days"),
        )
    )


def build_ledger(
    flows: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    policy: StockPolicy = StockPolicy(),
) -> DataFrame:
    """Build a ledger row for every product, warehouse and day in the date range of ``flows``.

    Expiry write-offs come from ``inventory``. The ledger is a full Cartesian product, so each row's
    serial number is computed from its day and its product and warehouse ranks, avoiding a sort.
    """
    spark = flows.sparkSession
    histories_df, ranked_products, ranked_warehouses, product_count, warehouse_count = (
        run_concurrently(
            spark,
            lambda: checkpoint(
                _collect_pair_histories(flows, inventory.filter("date IS NOT NULL"))
            ),
            lambda: with_row_number(
                products.select("product_id"), ["product_id"], "product_no"
            ),
            lambda: with_row_number(
                warehouses.select("warehouse_id"), ["warehouse_id"], "warehouse_no"
            ),
            products.count,
            warehouses.count,
        )
    )
    first_day, day_count = histories_df.selectExpr(
        "nvl(min(first_day), 0)", "nvl(max(last_day) - min(first_day) + 1, 0)"
    ).first()
    pair_count = product_count * warehouse_count
    partition_count = max(
        spark.sparkContext.defaultParallelism,
        pair_count * day_count // _LEDGER_ROWS_PER_TASK,
    )

    pairs_df = (
        ranked_products.selectExpr(
            "*", f"explode(sequence(1L, {warehouse_count})) AS warehouse_no"
        )
        .join(ranked_warehouses, "warehouse_no")
        .join(histories_df, PAIR_KEY, "left")
        .select(
            *PAIR_KEY,
            expr(f"(product_no - 1) * {warehouse_count} + warehouse_no AS pair_no"),
            opening_stock("demand_units", "selling_days", policy).alias(
                "opening_stock"
            ),
            "flows",
            "expiries",
        )
        .repartition(partition_count, "pair_no")
    )
    day_range = range(first_day, first_day + day_count)
    balances_df = roll_forward(
        pairs_df, [*PAIR_KEY, "pair_no"], day_range, policy.daily_damage
    )

    ledger_date = date_from_unix_date("day")
    unmet_demand = col("demand_units") - col("sold_units")
    serial_no = expr(f"(day - {first_day}) * {pair_count}L + pair_no")
    return balances_df.select(
        format_serial_id("INV", serial_no, 9).alias("inventory_id"),
        date_key(ledger_date).alias("date_id"),
        ledger_date.alias("date"),
        *PAIR_KEY,
        *LEDGER_COLUMNS,
        unmet_demand.alias("stockout_units"),
        flag(unmet_demand > 0).alias("stockout_flag"),
    )


def warehouse_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily demand from store sales and delivery receipts per product and warehouse."""
    data = Dataset(spark, data_dir)
    return daily_flows(data.sales, data.shipments, data.store_warehouses)


def store_ledger(data: Dataset, output: Output) -> DataFrame:
    """Write the ledger and report the number of rows that violate each stock rule."""
    data.require(SALES, SHIPMENTS, INVENTORY, PRODUCTS, STORES, WAREHOUSES)
    flows = daily_flows(data.sales, data.shipments, data.store_warehouses)
    ledger_df = build_ledger(flows, data.inventory, data.products, data.warehouses)

    counter = RuleCounter(STOCK_RULES)
    written_df = output.overwrite("inventory_ledger", counter.watch(ledger_df))
    violations = counter.violations(written_df.count())
    output.report(**{rule.check: count for rule, count in zip(STOCK_RULES, violations)})
    return written_df


def inventory_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll stock forward daily for every product and warehouse, then write and validate it."""
    return store_ledger(
        Dataset(spark, data_dir), Output(spark, "inventory_ledger", output_dir)
    )
