"""Generate purchase orders from periodic stock reviews."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    try_subtract,
    unix_date,
)

from larder.errors import DataQualityError
from larder.functions.numbers import (
    safe_divide,
    rounded_ratio,
    total,
    integer_divide,
    to_wide_decimal,
)
from larder.functions.text import format_serial_id
from larder.operators.checks import (
    KeyRule,
    Nulls,
    RowRule,
    check_keys,
    check_rows,
    violations_by_check,
)
from larder.operators.frames import collect_date_literal
from larder.operators.ordering import with_row_number
from larder.plans.purchasing.suppliers import select_best_suppliers, eligible_suppliers
from larder.rules import ReorderPolicy
from larder.runtime import checkpoint, run_concurrently
from larder.schema import INVENTORY, LINE_NO, PAIR_KEY, PRODUCTS, SUPPLIERS, WAREHOUSES
from larder.sources import Dataset, Output

TRAILING_DAYS = 30

_RECORD_COLUMNS = [LINE_NO, "date", *PAIR_KEY, "demand_units", "closing_stock"]

ORDER_RULES = (
    RowRule("bad_quantity", "(ordered_quantity > 0) IS NOT TRUE"),
    RowRule("bad_cost", "(unit_cost > 0) IS NOT TRUE"),
    RowRule(
        "bad_stock_level", "(reorder_point >= 0 AND safety_stock >= 0) IS NOT TRUE"
    ),
)


def stock_levels(policy: ReorderPolicy) -> dict[str, Column]:
    """Build the policy's stock level columns from ``demand_units``, ``days`` and ``lead_time_days``.

    Stock below ``trigger_level`` is replenished to ``target_level``, by at most ``max_order``. To
    keep levels exact, periods are in hundredths of a day and no intermediate mean is computed.
    """
    lead_days = col("lead_time_days")
    demand = to_wide_decimal("demand_units")
    divisor = col("days") * 100
    safety_period = lead_days * policy.safety_percent
    cycle_period = (lead_days + policy.review_days) * 100
    trigger_period = cycle_period + greatest(
        safety_period, lit(policy.warning_days * 100)
    )
    return {
        "safety_stock": rounded_ratio(demand * safety_period, divisor, 38, 2),
        "reorder_point": rounded_ratio(
            demand * (cycle_period + safety_period), divisor, 38, 2
        ),
        "trigger_level": integer_divide(
            demand * trigger_period + (divisor - 1), divisor
        ),
        "target_level": integer_divide(
            demand * (cycle_period + safety_period + policy.coverage_days * 100),
            divisor,
        ),
        "max_order": integer_divide(demand * (policy.max_order_days * 100), divisor),
    }


def _select_valid_records(inventory: DataFrame) -> DataFrame:
    return inventory.select(*_RECORD_COLUMNS).dropna(subset=["date", *PAIR_KEY])


def _is_review_day(first_day: Column, policy: ReorderPolicy) -> Column:
    return datediff("date", first_day) % policy.review_days == 0


def _select_purchasable(
    demand: DataFrame,
    products: DataFrame,
    selected_suppliers: DataFrame,
    policy: ReorderPolicy,
) -> DataFrame:
    """Keep rows with positive demand and cost and a supplier, adding supplier and stock levels."""
    return (
        demand.filter("demand_units > 0")
        .join(
            selected_suppliers.select("warehouse_id", "supplier_id", "lead_time_days"),
            "warehouse_id",
        )
        .join(
            products.select("product_id", "unit_cost").filter("unit_cost > 0"),
            "product_id",
        )
        .withColumns(stock_levels(policy))
    )


def _generate_orders(reviews: DataFrame, policy: ReorderPolicy) -> DataFrame:
    stock = coalesce("closing_stock", lit(0))
    reorder_quantity = least(try_subtract("target_level", stock), "max_order")
    return reviews.filter(stock < col("trigger_level")).withColumns(
        {
            "order_date": col("date"),
            "ordered_quantity": greatest(reorder_quantity, lit(policy.min_order_units)),
        }
    )


def plan_orders(
    inventory: DataFrame,
    products: DataFrame,
    selected_suppliers: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
) -> DataFrame:
    """Generate a numbered order for each reviewed stock record below its trigger level.

    Levels use mean demand per product and warehouse. Reviews start on the earliest recorded date
    and repeat every review period. They are independent: earlier orders are not counted as stock.
    ``selected_suppliers`` maps each warehouse to its supplier.
    """
    records = _select_valid_records(inventory)
    demand = checkpoint(
        records.groupBy(*PAIR_KEY).agg(
            total("demand_units").alias("demand_units"),
            F.count("*").alias("days"),
            F.min("date").alias("first_day"),
        )
    )
    reviews = (
        records.filter(
            _is_review_day(collect_date_literal(demand, F.min("first_day")), policy)
        )
        .drop("demand_units")
        .join(
            _select_purchasable(demand, products, selected_suppliers, policy), PAIR_KEY
        )
    )
    order_columns = [
        "order_date",
        "supplier_id",
        *PAIR_KEY,
        "ordered_quantity",
        "unit_cost",
        "reorder_point",
        "safety_stock",
        "lead_time_days",
    ]
    orders = _generate_orders(reviews, policy).select(LINE_NO, *order_columns)
    return with_row_number(orders, ["order_date", LINE_NO], "order_no").select(
        LINE_NO,
        format_serial_id("PO", "order_no", 8).alias("po_id"),
        *order_columns,
        date_add("order_date", "lead_time_days").alias("expected_delivery_date"),
    )


def plan_orders_trailing(
    inventory: DataFrame,
    products: DataFrame,
    selected_suppliers: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
    trailing_days: int = TRAILING_DAYS,
) -> DataFrame:
    """Generate orders on the ``plan_orders`` review schedule, using trailing-window demand.

    Records are pre-aggregated by day, so each product-warehouse window has at most one row per day.
    """
    records = _select_valid_records(inventory)
    on_review_day = _is_review_day(collect_date_literal(records, F.min("date")), policy)
    date_window = Window.partitionBy(*PAIR_KEY).orderBy(unix_date("date"))
    trailing_window = date_window.rangeBetween(1 - trailing_days, 0)
    demand = (
        records.groupBy(*PAIR_KEY, "date")
        .agg(total("demand_units").alias("units"), F.count("*").alias("records"))
        .withColumn("demand_units", F.sum("units").over(trailing_window))
        .withColumn("days", F.sum("records").over(trailing_window))
        .filter(on_review_day)
    )
    reviews = (
        records.filter(on_review_day)
        .drop("demand_units")
        .join(
            _select_purchasable(demand, products, selected_suppliers, policy),
            [*PAIR_KEY, "date"],
        )
    )
    return _generate_orders(reviews, policy).select(
        LINE_NO,
        "order_date",
        *PAIR_KEY,
        "supplier_id",
        safe_divide("demand_units", "days").alias("daily_demand"),
        "ordered_quantity",
    )


def validate_orders(orders: DataFrame) -> None:
    """Raise unless every order has positive quantity and cost, non-negative levels and a unique id."""
    unique_id_rule = KeyRule("duplicate_id", "orders", "po_id", Nulls.VIOLATE)
    counts = check_rows(orders, ORDER_RULES).union(
        check_keys({"orders": orders}, [unique_id_rule])
    )
    if violations := {
        check: count for check, count in violations_by_check(counts).items() if count
    }:
        raise DataQualityError(f"planned orders are invalid: {violations}")


def build_validated_orders(data: Dataset) -> DataFrame:
    """Return the planned orders. Raise if no supplier is eligible or any order is invalid."""
    data.require(INVENTORY, PRODUCTS, SUPPLIERS, WAREHOUSES)
    if eligible_suppliers(data.suppliers).isEmpty():
        raise DataQualityError("no supplier has a region, a rating and a tier")
    inventory = data.fact(INVENTORY, reread=_RECORD_COLUMNS, prefer_raw=True)
    orders = plan_orders(
        inventory, data.products, select_best_suppliers(data.suppliers, data.warehouses)
    )
    validate_orders(orders)
    return orders


def reorder_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copy_dir: str | None = None,
) -> DataFrame:
    """Review stock weekly and generate orders from reorder point, safety stock and lead time.

    Writes the same orders to ``output_dir`` and ``copy_dir``, which defaults to the output's
    ``outbox`` subdirectory.
    """
    orders = build_validated_orders(Dataset(spark, data_dir))
    output = Output(spark, "reorder_plan", output_dir)
    copy_output = Output(spark, "reorder_plan", copy_dir or output.path("outbox"))
    written_orders, _ = run_concurrently(
        spark,
        lambda: output.overwrite("reorder_plan", orders),
        lambda: copy_output.overwrite("reorder_plan", orders),
    )
    return written_orders


def reorder_plan_trailing(
    spark: SparkSession, data_dir: str, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Plan weekly reorders from trailing demand only, avoiding look-ahead bias for live planning."""
    data = Dataset(spark, data_dir)
    selected_suppliers = select_best_suppliers(data.suppliers, data.warehouses)
    inventory = data.fact(INVENTORY, reread=_RECORD_COLUMNS)
    return plan_orders_trailing(
        inventory, data.products, selected_suppliers, trailing_days=trailing_days
    )
