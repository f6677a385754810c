"""Test daily stock calculations against plain Python reference loops over the cleaned rows."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from math import floor

import pytest
from pyspark.errors import PythonException

from larder.operators import stock_flow
from larder.plans.inventory import inventory_ledger
from larder.plans.inventory.records import read_stock_days
from larder.plans.lots import dated_lot_depletion, inventory_aging
from larder.plans.purchasing import supplier_choice
from larder.plans.purchasing.backtest import backtest_policy
from larder.rules import ReorderPolicy
from larder.runtime import temporary_settings
from larder.sources import Dataset
from tests.awkward import write_edge_case_tables
from tests.support import run_sql_definition, collect_sorted_tuples


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("stock"), seed=2)


@pytest.fixture(autouse=True)
def small_batches(spark, many_blocks, monkeypatch):
    monkeypatch.setattr(stock_flow, "_ROWS_PER_CHUNK", 500)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        yield


def get_product_warehouse_key(row):
    return row["product_id"], row["warehouse_id"]


def get_date_range(start_date, end_date):
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def sum_positive_units_by_day(records, column):
    daily_units = defaultdict(Counter)
    for record in records:
        if (record[column] or 0) > 0:
            daily_units[get_product_warehouse_key(record)][record["date"]] += record[
                column
            ]
    return daily_units


def simulate_inventory_policy(demand, lead_time_days, policy):
    mean_demand = Fraction(sum(demand), len(demand))
    cycle_demand = mean_demand * (lead_time_days + policy.review_days)
    reorder_point = cycle_demand + mean_demand * lead_time_days * Fraction(
        policy.safety_percent, 100
    )
    stock = floor(max(10, 15 * mean_demand))
    receipts = Counter()
    total_sold = total_damaged = stockout_days = 0
    for day, demand_units in enumerate(demand):
        damaged = round(Fraction(stock, 500))
        sold = min(demand_units, stock - damaged + receipts[day])
        stock += receipts[day] - damaged - sold
        total_sold = total_sold + sold
        total_damaged = total_damaged + damaged
        stockout_days = stockout_days + (sold < demand_units)
        if day % policy.review_days == 0 and stock < max(
            reorder_point, cycle_demand + mean_demand * policy.warning_days
        ):
            order_units = min(
                mean_demand * policy.coverage_days + reorder_point - stock,
                mean_demand * policy.max_order_days,
            )
            receipts[day + lead_time_days] = floor(
                max(policy.min_order_units, order_units)
            )
    return (
        len(demand),
        sum(demand),
        total_sold,
        total_damaged,
        len(receipts),
        receipts.total(),
        stockout_days,
        stock,
    )


@pytest.mark.parametrize("policy", [ReorderPolicy(), ReorderPolicy(2, 90, 1, 3, 9, 4)])
def test_reorder_backtest_matches_reference_simulation(spark, tables, policy):
    supplier_choices_df = supplier_choice(spark, tables)
    lead_times = dict(
        collect_sorted_tuples(supplier_choices_df, "warehouse_id", "lead_time_days")
    )
    demand_by_key = defaultdict(dict)
    for row in run_sql_definition("daily_stock", tables):
        demand_by_key[get_product_warehouse_key(row)][row["date"]] = max(
            row["demand_units"] or 0, 0
        )
    expected = []
    for (product_id, warehouse_id), demand_by_day in demand_by_key.items():
        demand = [
            demand_by_day.get(day, 0)
            for day in get_date_range(min(demand_by_day), max(demand_by_day))
        ]
        if warehouse_id in lead_times and sum(demand):
            totals = simulate_inventory_policy(demand, lead_times[warehouse_id], policy)
            expected.append((product_id, warehouse_id, *totals))

    stock_days_df = read_stock_days(Dataset(spark, tables))
    assert expected
    assert collect_sorted_tuples(
        backtest_policy(stock_days_df, supplier_choices_df, policy)
    ) == sorted(expected)


def test_large_lots_do_not_affect_fifo_allocation_for_other_keys(spark):
    input_df = spark.range(0, 5, numPartitions=1).selectExpr(
        "id",
        "array(struct(1 AS day, 9 AS expiry, 4000000000000000000 AS units)) AS receipts",
        "array(struct(2 AS day, id + 1 AS units)) AS sales",
    )
    allocated_df = stock_flow.allocate_fifo(input_df, ["id"]).selectExpr(
        "id", "draws[0].units"
    )
    assert collect_sorted_tuples(allocated_df) == [(key, key + 1) for key in range(5)]


def test_ledger_raises_on_integer_overflow(spark):
    input_df = spark.range(1).selectExpr(
        "150L AS opening_stock",
        f"array(struct(0 AS day, 0L AS demand_units, {2**63 - 9} AS received_units)) AS flows",
        "array(struct(0 AS day, 0L AS units)) AS expiries",
    )
    with pytest.raises(PythonException, match="too large"):
        stock_flow.roll_forward(input_df, [], range(1), Fraction(0)).collect()
