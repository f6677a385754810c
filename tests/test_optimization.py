"""Test stock targets against exhaustive search and verify transfer plan invariants."""

from collections import Counter
from decimal import Decimal
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from larder.plans.optimization import inventory_optimization, stock_transfers
from larder.plans.optimization.rebalancing import (
    default_routes,
    carrier_routes,
    plan_transfers,
    build_stock_plan,
)
from larder.plans.optimization.targets import expected_cost, set_targets
from larder.schema import PAIR_KEY, TRANSFER_TARIFFS, to_ddl
from larder.sources import Dataset
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    read_job_report,
    collect_rows,
    read_stored_table,
    collect_sorted_tuples,
    write_tables,
)

COST_CURVE_SCHEMA = "curve struct<mean double, scale double, shortage_cost double, leftover_cost double>"
WAREHOUSE_SCHEMA = "warehouse_id string, region string, capacity_units long"
STOCK_POSITION_SCHEMA = f"product_id string, warehouse_id string, stock_units long, on_order_units long, {COST_CURVE_SCHEMA}"

COST_CURVES = [(30.0, 4.0, 9.0, 1.0), (20.0, 3.0, 4.0, 2.0), (25.0, 6.0, 20.0, 0.5)]


def compute_expected_costs(curve, levels):
    mean, scale, shortage_cost, leftover_cost = curve
    quantiles = (np.arange(20_000) + 0.5) / 20_000
    excess_demand = (
        mean + scale * np.log(quantiles / (1 - quantiles)) - np.array(levels)[:, None]
    )
    return np.where(
        excess_demand > 0, shortage_cost * excess_demand, -leftover_cost * excess_demand
    ).mean(axis=1)


def test_closed_form_cost_matches_numerical_integration(spark):
    levels = [0, 25, 30, 44, 5000]
    df = spark.createDataFrame(
        [(COST_CURVES[0], level) for level in levels], f"{COST_CURVE_SCHEMA}, units int"
    )
    costs = [
        cost for (cost,) in df.select(expected_cost("curve", col("units"))).collect()
    ]
    assert costs == pytest.approx(
        compute_expected_costs(COST_CURVES[0], levels), rel=1e-3
    )


def test_targets_are_near_optimal_within_capacity(spark):
    capacities = {"roomy": 500, "unknown": None, "tight": 90, "tiny": 45}
    warehouse_rows = [
        (warehouse_id, None, capacity) for warehouse_id, capacity in capacities.items()
    ]
    warehouses_df = spark.createDataFrame(warehouse_rows, WAREHOUSE_SCHEMA)
    positions_df = spark.createDataFrame(
        [
            (warehouse_id, product_id, curve)
            for warehouse_id in capacities
            for product_id, curve in enumerate(COST_CURVES)
        ],
        f"warehouse_id string, product_id int, {COST_CURVE_SCHEMA}",
    )
    zero_stock_df = positions_df.selectExpr(
        "*", "0L AS stock_units", "0L AS on_order_units"
    )
    targets = collect_sorted_tuples(
        set_targets(zero_stock_df, warehouses_df), *PAIR_KEY[::-1], "target_units"
    )

    costs = [compute_expected_costs(curve, range(60)) for curve in COST_CURVES]
    for warehouse_id, capacity in capacities.items():
        feasible_levels = (
            levels
            for levels in product(range(60), repeat=3)
            if sum(levels) <= (capacity or 500)
        )
        optimal_levels = min(
            feasible_levels,
            key=lambda levels: sum(cost[n] for cost, n in zip(costs, levels)),
        )
        target_levels = [
            units for warehouse, _, units in targets if warehouse == warehouse_id
        ]
        assert sum(target_levels) <= (capacity or 500)
        assert target_levels == pytest.approx(optimal_levels, abs=2)


def assert_within_capacity(plan, capacities):
    """Check capacity limits and return each warehouse's final inventory position.

    A warehouse that starts over capacity must not exceed its initial position.
    """
    initial_units, final_units = Counter(), Counter()
    for row in plan:
        position = row["stock_units"] + row["on_order_units"]
        net_change = (
            row["transfer_in_units"] - row["transfer_out_units"] + row["purchase_units"]
        )
        initial_units[row["warehouse_id"]] += position
        final_units[row["warehouse_id"]] += position + net_change
    for warehouse_id, capacity in capacities.items():
        assert (capacity or 0) <= 0 or final_units[warehouse_id] <= max(
            capacity, initial_units[warehouse_id]
        )
    return final_units


def test_surplus_counts_toward_capacity_and_full_warehouse_adds_no_stock(spark):
    capacities = {"roomy": 400, "tight": 330, "full": 250, "unknown": None}
    warehouses_df = spark.createDataFrame(
        [
            (warehouse_id, None, capacity)
            for warehouse_id, capacity in capacities.items()
        ],
        WAREHOUSE_SCHEMA,
    )
    positions = zip("abc", [280, 0, 0], [0, 20, 0], COST_CURVES)
    rows = [
        (product_id, warehouse_id, *position)
        for product_id, *position in positions
        for warehouse_id in capacities
    ]
    targets_df = set_targets(
        spark.createDataFrame(rows, STOCK_POSITION_SCHEMA), warehouses_df
    )
    plan = collect_rows(
        build_stock_plan(
            targets_df, plan_transfers(targets_df, default_routes(warehouses_df))
        )
    )
    final_units = assert_within_capacity(plan, capacities)
    assert final_units["full"] == 300 and final_units["tight"] >= 328
    assert final_units["roomy"] == final_units["unknown"] > 340


def test_large_low_value_deficit_does_not_block_profitable_transfer(spark):
    warehouse_rows = [("G", "West", None), ("A", "North", None), ("B", "South", None)]
    warehouses_df = spark.createDataFrame(warehouse_rows, WAREHOUSE_SCHEMA)
    low_demand_curve = (100.0, 5.0, 90.0, 1.0)
    high_demand_curve = (1000.0, 100.0, 90.0, 1.0)
    rows = [
        ("G", 222, 0, low_demand_curve, 122),
        ("B", 0, 0, low_demand_curve, 122),
        ("A", 1300, 0, high_demand_curve, 1449),
    ]
    rows = [("dear", *row) for row in rows]
    low_cost_curve = (100.0, 5.0, 5.0, 0.1)
    rows += [
        ("cheap", "G", 400, 0, low_cost_curve, 100),
        ("cheap", "B", 0, 0, low_cost_curve, 100),
    ]
    targets_df = spark.createDataFrame(
        rows, f"{STOCK_POSITION_SCHEMA}, target_units long"
    )
    assert collect_sorted_tuples(
        plan_transfers(targets_df, default_routes(warehouses_df))
    ) == [("dear", "G", "B", 100, Decimal("2.5"), pytest.approx(8779, abs=1), 750)]


@pytest.mark.parametrize(("base_fee", "share_of_best"), [(0, 1 - 1e-6), (25, 0.99)])
def test_transfer_savings_are_near_exhaustive_search_optimum(
    spark, base_fee, share_of_best
):
    rng = Random(base_fee)
    sources = "GH"
    destinations = "AB"
    rates = dict(zip(product(sources, destinations), [1, 2, 3, 9]))
    tariffs = [
        (0, *route, "", Decimal(rates[route] + surcharge))
        for route in rates
        for surcharge in (0, 4)
    ]
    tariffs += [
        (0, "G", "A", "free", Decimal(0)),
        (0, "B", "H", "the other way", Decimal("0.01")),
    ]
    routes_df = carrier_routes(
        spark.createDataFrame(tariffs, to_ddl(TRANSFER_TARIFFS.columns))
    )

    rows, optimal_savings = [], 0
    units_by_route = dict(zip(rates, np.array(list(product(range(10), repeat=4))).T))
    for product_id in map(str, range(60)):
        net_savings = -sum(
            rates[route] * units + base_fee * (units > 0)
            for route, units in units_by_route.items()
        )
        for warehouse_id in sources + destinations:
            mean, scale = 9.0, rng.uniform(0.5, 3)
            shortage_cost = rng.uniform(2, 40)
            leftover_cost = rng.random()
            stock = 10 + rng.randint(1, 9) * (1 if warehouse_id in sources else -1)
            rows.append(
                (
                    product_id,
                    warehouse_id,
                    stock,
                    0,
                    (mean, scale, shortage_cost, leftover_cost),
                    10,
                )
            )
            transferred_units = sum(
                units
                for route, units in units_by_route.items()
                if warehouse_id in route
            )
            levels = stock + transferred_units * (-1 if warehouse_id in sources else 1)
            expected_shortage = scale * np.logaddexp(0, (mean - levels) / scale)
            costs = (
                leftover_cost * levels
                + (shortage_cost + leftover_cost) * expected_shortage
            )
            net_savings = np.where(
                transferred_units <= abs(stock - 10),
                net_savings + costs[0] - costs,
                -np.inf,
            )
        optimal_savings += net_savings.max()

    targets_df = spark.createDataFrame(
        rows, f"{STOCK_POSITION_SCHEMA}, target_units long"
    )
    transfers_df = plan_transfers(
        targets_df, routes_df.withColumn("base_fee", lit(base_fee))
    )
    plan = collect_rows(build_stock_plan(targets_df, transfers_df))
    actual_savings = sum(
        row["expected_cost_now"] - row["expected_cost_after_transfers"] for row in plan
    )
    assert optimal_savings * share_of_best <= actual_savings <= optimal_savings + 1e-6


def test_plan_retains_stale_stock_counts_and_includes_only_open_orders(spark, tmp_path):
    pair = {"product_id": "P", "warehouse_id": "W"}
    order = {**pair, "order_date": "2025-06-01", "expected_delivery_date": "2025-07-09"}
    versions = [
        ("open", "Pending", 1),
        ("open", "In Transit", 2),
        ("done", "Pending", 10),
    ]
    versions += [
        ("done", "received ", 10),
        ("off", "Pending", 100),
        ("off", "Cancelled", 100),
    ]
    versions += [(None, None, 1000), (None, "Pending", 1000)]
    data_dir = write_tables(
        tmp_path,
        dim_product=[{"product_id": product_id} for product_id in "PQ"],
        dim_warehouse=[pair],
        fact_inventory=[
            {**pair, "inventory_id": 1, "date": "2025-01-01", "closing_stock": 7},
            {**pair, "inventory_id": 2, "date": "2025-07-01", "product_id": "Q"},
        ],
        fact_purchase_orders=[
            {**order, "po_id": po_id, "order_status": status, "ordered_quantity": units}
            for po_id, status, units in versions
        ],
    )
    columns = "product_id", "stock_units", "count_age_days", "on_order_units"
    plan_df = inventory_optimization(spark, data_dir)
    assert collect_sorted_tuples(plan_df, *columns) == [
        ("P", 7, 181, 2002),
        ("Q", 0, 0, 0),
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_plan_conserves_stock_respects_capacity_and_does_not_increase_cost(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    plan = collect_rows(inventory_optimization(spark, data_dir, tmp_path))
    daily_stock = run_sql_definition("daily_stock", data_dir)
    expected_pairs = {(row["product_id"], row["warehouse_id"]) for row in daily_stock}
    assert sorted((row["product_id"], row["warehouse_id"]) for row in plan) == sorted(
        expected_pairs
    )
    net_transfers = Counter()
    for row in plan:
        net_transfers[row["product_id"]] += (
            row["transfer_in_units"] - row["transfer_out_units"]
        )
        assert row["transfer_out_units"] <= max(
            row["stock_units"] - row["target_units"], 0
        )
        assert row["transfer_in_units"] <= max(
            row["target_units"] - row["stock_units"], 0
        )
    assert not any(net_transfers.values())
    warehouses_df = Dataset(spark, data_dir).warehouses
    assert_within_capacity(
        plan,
        dict(collect_sorted_tuples(warehouses_df, "warehouse_id", "capacity_units")),
    )

    report = read_job_report(tmp_path, "inventory_optimization")
    steps = ("after_purchases", "after_transfers", "now")
    costs = [report[f"expected_cost_{step}"] for step in steps]
    assert costs == sorted(costs)
    assert_tables_equal(
        stock_transfers(spark, data_dir),
        read_stored_table(spark, tmp_path, "stock_transfers"),
    )
