"""Transfer surplus stock to warehouses below target when the savings exceed the freight cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit

from larder.functions.choices import map_lookup
from larder.functions.freight import classify_lane
from larder.functions.numbers import sum_money, non_negative, total
from larder.operators.frames import union_all
from larder.operators.transport import optimize_loads
from larder.plans.inventory.records import read_stock_days
from larder.plans.optimization.targets import (
    expected_cost,
    get_latest_orders,
    set_targets,
    stock_positions,
)
from larder.plans.purchasing.suppliers import select_best_suppliers
from larder.rules import FREIGHT_BASE_FEE, FREIGHT_PER_UNIT
from larder.runtime import checkpoint, run_concurrently
from larder.schema import (
    HOLDING_RATES,
    ORDERS,
    PAIR_KEY,
    PRICE,
    TOTAL,
    TRANSFER_TARIFFS,
    to_ddl,
)
from larder.sources import Dataset, Output

ROUTE_KEY = ["from_warehouse_id", "to_warehouse_id"]


def carrier_routes(tariffs: DataFrame) -> DataFrame:
    """Return each one-way carrier route with its lowest positive rate and a zero base fee."""
    return (
        tariffs.filter("unit_rate > 0")
        .groupBy(*ROUTE_KEY)
        .agg(
            lit(0).cast(PRICE).alias("base_fee"), F.min("unit_rate").alias("unit_rate")
        )
    )


def default_routes(warehouses: DataFrame) -> DataFrame:
    """Build routes between all warehouses at supplier rates, as a fallback for carrier tariffs."""
    network = warehouses.selectExpr(
        "collect_list(struct(warehouse_id, region)) AS network"
    )
    origins = network.withColumn("origin", explode("network"))
    rate = map_lookup(classify_lane("origin.region", "goal.region"), FREIGHT_PER_UNIT)
    return origins.withColumn("goal", explode("network")).select(
        col("origin.warehouse_id").alias("from_warehouse_id"),
        col("goal.warehouse_id").alias("to_warehouse_id"),
        lit(FREIGHT_BASE_FEE).cast(PRICE).alias("base_fee"),
        rate.cast(PRICE).alias("unit_rate"),
    )


def plan_transfers(targets: DataFrame, routes: DataFrame) -> DataFrame:
    """Select the transfers that maximise savings net of freight, optimised jointly per product.

    A source sends only on-hand stock above its target. A destination receives only up to its
    target, which already fits its capacity. Each product has at most one node per warehouse.
    """
    imbalances = targets.selectExpr(
        *PAIR_KEY,
        "curve",
        "stock_units + on_order_units AS position",
        "greatest(stock_units - target_units, 0) AS spare",
        "greatest(target_units - stock_units - on_order_units, 0) AS need",
    ).filter("spare > 0 OR need > 0")
    sources = imbalances.filter("spare > 0").selectExpr(
        "product_id", f"warehouse_id AS {ROUTE_KEY[0]}"
    )
    destinations = imbalances.filter("need > 0").selectExpr(
        "product_id", f"warehouse_id AS {ROUTE_KEY[1]}"
    )
    candidate_routes = sources.join(routes, ROUTE_KEY[0]).join(
        destinations, ["product_id", ROUTE_KEY[1]]
    )

    def collect_by_product(df: DataFrame, name: str, *fields: str) -> DataFrame:
        collect_expr = (
            f"sort_array(collect_list(struct({', '.join(fields)}))) AS {name}"
        )
        return df.groupBy("product_id").agg(expr(collect_expr))

    price_exprs = (f"double({name}) AS {name}" for name in ("base_fee", "unit_rate"))
    solver_inputs = collect_by_product(
        candidate_routes, "routes", *ROUTE_KEY, *price_exprs
    ).join(
        collect_by_product(imbalances, "parties", *imbalances.columns[1:]), "product_id"
    )
    return (
        optimize_loads(solver_inputs)
        .join(routes, ROUTE_KEY)
        .select(
            "product_id",
            *ROUTE_KEY,
            "units",
            "unit_rate",
            F.round("expected_saving", 2).alias("expected_saving"),
            expr("base_fee + units * unit_rate").cast(TOTAL).alias("freight_cost"),
        )
    )


def _with_transfer_totals(positions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add inbound and outbound units per product and warehouse, charging freight to the receiver."""
    outbound = transfers.selectExpr(
        "product_id", "from_warehouse_id AS warehouse_id", "units AS sent"
    )
    inbound = transfers.selectExpr(
        "product_id", "to_warehouse_id AS warehouse_id", "units AS got", "freight_cost"
    )
    transfer_totals = (
        union_all([outbound, inbound])
        .groupBy(*PAIR_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("got", "sent", "freight_cost")))
    )
    return positions.join(transfer_totals, PAIR_KEY, "left").select(
        *positions.columns,
        non_negative("got").alias("transfer_in_units"),
        non_negative("sent").alias("transfer_out_units"),
        non_negative("freight_cost").cast(TOTAL).alias("freight_cost"),
    )


def build_stock_plan(targets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add transfer totals, remaining purchases and the expected cost at each stage to the targets."""
    current_position = expr("stock_units + on_order_units")
    after_transfers = current_position + expr("transfer_in_units - transfer_out_units")
    after_purchases = greatest(after_transfers, "target_units")
    freight = col("freight_cost")
    return (
        _with_transfer_totals(targets, transfers)
        .withColumns(
            {
                "purchase_units": after_purchases - after_transfers,
                "expected_cost_now": expected_cost("curve", current_position),
                "expected_cost_after_transfers": expected_cost("curve", after_transfers)
                + freight,
                "expected_cost_after_purchases": expected_cost("curve", after_purchases)
                + freight,
            }
        )
        .drop("curve")
    )


def _read_targets(data: Dataset) -> DataFrame:
    empty_rates = data.spark.createDataFrame([], to_ddl(HOLDING_RATES.columns))
    positions = stock_positions(
        read_stock_days(data),
        get_latest_orders(data.typed(ORDERS)),
        data.shipments,
        data.products,
        select_best_suppliers(data.suppliers, data.warehouses),
        data.table(HOLDING_RATES) if data.has(HOLDING_RATES) else empty_rates,
    )
    return checkpoint(set_targets(checkpoint(positions), data.warehouses))


def _read_routes(data: Dataset) -> DataFrame:
    if data.has(TRANSFER_TARIFFS):
        return carrier_routes(data.table(TRANSFER_TARIFFS))
    return default_routes(data.warehouses)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transfers between warehouses that save more than their freight costs."""
    data = Dataset(spark, data_dir)
    return plan_transfers(_read_targets(data), _read_routes(data))


def inventory_optimization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute capacity-constrained stock targets and the transfers and purchases to reach them.

    Writes ``stock_plan`` and ``stock_transfers``, reports the expected costs and returns the plan.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, "inventory_optimization", output_dir)
    targets = _read_targets(data)
    transfers = output.overwrite(
        "stock_transfers", plan_transfers(targets, _read_routes(data))
    )
    plan = output.overwrite("stock_plan", build_stock_plan(targets, transfers))

    cost_columns = [name for name in plan.columns if name.startswith("expected_cost")]
    totals = plan.agg(
        sum_money("freight_cost").alias("freight_cost"),
        *(F.round(total(name), 2).alias(name) for name in cost_columns),
    )
    transfer_count, metrics = run_concurrently(spark, transfers.count, totals.first)
    output.report(transfers=transfer_count, **metrics.asDict())
    return plan
