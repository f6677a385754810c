"""Stock targets that minimise expected shortage and overstock costs.

Stock for each product-warehouse pair must cover the review period plus the lead time. Demand over
that horizon is modelled as logistic with the historical mean and variance, which gives closed forms
for both the expected cost and the optimal stock level. If the optimal levels would exceed a
warehouse's capacity, a shadow price on space is raised until they fit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    exp,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    ln,
    log1p,
    max_by,
    posexplode,
    sqrt,
    struct,
    trim,
    var_pop,
    when,
)

from larder.functions import ColumnOrName, as_column
from larder.functions.numbers import exact_mean, non_negative
from larder.operators.frames import (
    collect_date_literal,
    first_row_per_key,
    prepare_lookup_table,
)
from larder.rules import CLOSED_ORDER_STATUSES, DEFAULT_TIER, OPEN_ORDER_STATUSES
from larder.runtime import checkpoint
from larder.schema import DOUBLE, LINE_NO, PAIR_KEY

# Candidate shadow prices per unit of warehouse space, from zero to above any product margin.
SPACE_PRICES = (0.0, *(0.01 * 1.5**step for step in range(40)), 1e11)


@dataclass(frozen=True)
class CostModel:
    """The review period and the default annual holding rate for warehouses without one."""

    review_days: int = 7
    annual_holding_rate: float = 0.25


def expected_cost(curve: ColumnOrName, units: Column) -> Column:
    """Return the expected shortage and overstock cost of starting the horizon with ``units``."""
    curve = as_column(curve)
    scaled_gap = (curve["mean"] - units) / curve["scale"]
    expected_shortage = curve["scale"] * (
        non_negative(scaled_gap) + log1p(exp(-F.abs(scaled_gap)))
    )
    # Expected leftover stock = units - mean demand + expected shortage.
    excess_cost = curve["leftover_cost"] * (units - curve["mean"])
    return (
        excess_cost
        + (curve["shortage_cost"] + curve["leftover_cost"]) * expected_shortage
    )


def optimal_stock_level(curve: ColumnOrName, space_price: Column) -> Column:
    """Return the stock level where marginal savings equal the marginal holding and space cost."""
    curve = as_column(curve)
    odds = (curve["shortage_cost"] - space_price) / (
        curve["leftover_cost"] + space_price
    )
    is_worth_stocking = (odds > 0) & (curve["mean"] > 0)
    return non_negative(
        when(is_worth_stocking, curve["mean"] + curve["scale"] * ln(odds))
    )


def observed_lead_times(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the mean days from order to first delivery per product and warehouse."""
    deliveries = shipments.groupBy("po_id").agg(
        F.min("actual_delivery_date").alias("delivered")
    )
    return (
        orders.join(deliveries, "po_id")
        .filter("delivered >= order_date")
        .groupBy(*PAIR_KEY)
        .agg(
            exact_mean(datediff("delivered", "order_date")).alias("observed_lead_days")
        )
    )


def get_latest_orders(order_lines: DataFrame) -> DataFrame:
    """Deduplicate by ``po_id``, keeping the latest line. Lines with a null id are all kept."""
    dedup_key = struct("po_id", when(isnull("po_id"), col(LINE_NO)))
    return first_row_per_key(order_lines, [dedup_key], desc(LINE_NO))


def units_on_order(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Sum open order units per product and warehouse. Unknown statuses count as open until due."""

    def status_in(statuses: tuple[str, ...]) -> Column:
        return F.lower(trim("order_status")).isin(*map(str.lower, statuses))

    is_open = (
        when(status_in(OPEN_ORDER_STATUSES), True)
        .when(status_in(CLOSED_ORDER_STATUSES), False)
        .otherwise(col("expected_delivery_date") > as_of_date)
    )
    return (
        orders.filter(
            is_open & (col("order_date") <= as_of_date) & (col("ordered_quantity") > 0)
        )
        .groupBy(*PAIR_KEY)
        .agg(F.sum("ordered_quantity").alias("on_order_units"))
    )


def stock_positions(
    stock_days: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    products: DataFrame,
    selected_suppliers: DataFrame,
    holding_rates: DataFrame,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Return stock, open orders and the cost ``curve`` per product-warehouse pair with stock data.

    ``count_age_days`` is the age of the latest stock count. The shortage cost per unit is the lost
    margin. The leftover cost is the holding cost plus depreciation for the fraction of shelf life
    used over the horizon. Pairs with no deliveries fall back to their supplier's lead time.
    """
    stock_stats = checkpoint(
        stock_days.groupBy(*PAIR_KEY).agg(
            F.max("date").alias("last_count"),
            max_by("closing_stock", "date").alias("stock_units"),
            exact_mean("demand_units").alias("daily_demand"),
            F.round(var_pop("demand_units"), 6).alias("daily_variance"),
        )
    )
    as_of_date = collect_date_literal(stock_stats, F.max("last_count"))

    lead_days = coalesce(
        "observed_lead_days", "lead_time_days", lit(DEFAULT_TIER.lead_time_days)
    )
    horizon = lead_days + model.review_days
    spoilage_rate = when(
        col("shelf_life_days") > 0, 1 / col("shelf_life_days")
    ).otherwise(0)
    holding_rate = coalesce(
        col("annual_rate").cast(DOUBLE), lit(model.annual_holding_rate)
    )
    loss_fraction = least(horizon * (holding_rate / 365 + spoilage_rate), lit(1))
    logistic_scale = sqrt(3 * horizon * col("daily_variance")) / math.pi
    curve = struct(
        (col("daily_demand") * horizon).alias("mean"),
        greatest(logistic_scale, lit(0.5)).alias("scale"),
        non_negative(expr("selling_price - unit_cost"))
        .cast(DOUBLE)
        .alias("shortage_cost"),
        greatest(col("unit_cost") * loss_fraction, lit(0.01)).alias("leftover_cost"),
    )
    return (
        stock_stats.join(units_on_order(orders, as_of_date), PAIR_KEY, "left")
        .join(holding_rates.filter("annual_rate > 0"), "warehouse_id", "left")
        .join(observed_lead_times(orders, shipments), PAIR_KEY, "left")
        .join(products, "product_id")
        .join(
            selected_suppliers.select("warehouse_id", "lead_time_days"),
            "warehouse_id",
            "left",
        )
        .select(
            *PAIR_KEY,
            "daily_demand",
            lead_days.alias("lead_days"),
            "stock_units",
            datediff(as_of_date, "last_count").alias("count_age_days"),
            non_negative("on_order_units").alias("on_order_units"),
            curve.alias("curve"),
        )
    )


def set_targets(positions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add ``target_units``, the lowest-cost stock levels within each warehouse's capacity.

    On-hand and on-order units count against capacity, so a full warehouse adds no stock. A single
    pass sums the additional space required at each shadow price. Targets are then interpolated
    between the levels at the lowest feasible price and the previous one to use remaining capacity.
    """
    prices = expr(f"array({', '.join(f'{price}D' for price in SPACE_PRICES)})")
    position = col("stock_units") + col("on_order_units")
    free_capacity = expr(
        "if(capacity_units > 0, greatest(capacity_units - occupied, 0), NULL)"
    )
    space_by_price = (
        positions.select("*", posexplode(prices).alias("step", "price"))
        .groupBy("warehouse_id", "step")
        .agg(
            F.sum(
                non_negative(optimal_stock_level("curve", col("price")) - position)
            ).alias("space"),
            F.sum(position).alias("occupied"),
        )
        .join(warehouses.select("warehouse_id", "capacity_units"), "warehouse_id")
        .withColumn("room", free_capacity)
        .withColumn("fits", expr("(space > room) IS NOT TRUE"))
    )
    price_brackets = space_by_price.groupBy("warehouse_id", "room").agg(
        expr("min(step) FILTER (WHERE fits) AS step"),
        expr("max(space) FILTER (WHERE fits) AS fitting"),
        expr("min(space) FILTER (WHERE NOT fits) AS overflowing"),
    )
    lower = optimal_stock_level("curve", prices[col("step")])
    upper = optimal_stock_level("curve", prices[non_negative(col("step") - 1)])
    weight = expr("nvl((room - fitting) / (overflowing - fitting), 0)")
    return positions.join(prepare_lookup_table(price_brackets), "warehouse_id").select(
        *positions.columns,
        floor(lower + weight * (upper - lower)).alias("target_units"),
    )
