"""Test that streams match batch results regardless of batching, order, replays or interruptions."""

import os
from random import Random

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from larder.jobs import STREAMS
from larder.schema import INVENTORY, ORDERS, SALES, SHIPMENTS
from larder.streaming import Arrivals, upsert_orders
from tests.support import (
    assert_matches_sql_definition,
    run_sql_definition,
    read_stored_table,
    collect_sorted_tuples,
)

FEEDS_BY_JOB = {
    "live_sales": [SALES],
    "live_daily_revenue": [SALES],
    "live_till_findings": [SALES],
    "live_stock_positions": [INVENTORY],
    "live_purchase_orders": [ORDERS],
    "live_order_deliveries": [ORDERS, SHIPMENTS],
}

JOBS_REQUIRING_MASTER_DATA = ("live_daily_revenue", "live_till_findings")


def write_feed_file(input_dir, feed, name, table):
    (input_dir / feed.name).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, input_dir / feed.name / f"{name}.parquet")


def split_feed_in_reverse(data_dir, feed, num_batches):
    """Split a feed into batches by descending line_no, so late arrivals replace stored rows."""
    table = pq.read_table(f"{data_dir}/{feed.name}.parquet").sort_by(
        [("line_no", "descending")]
    )
    batch_size = len(table) // num_batches + 1
    return [
        table.slice(batch_index * batch_size, batch_size)
        for batch_index in range(num_batches)
    ]


@pytest.mark.parametrize("first, second", [(ORDERS, SHIPMENTS), (SHIPMENTS, ORDERS)])
def test_order_shipment_join_is_independent_of_arrival_order(
    spark, sample, tmp_path, first, second
):
    def ingest_feed(feed):
        write_feed_file(
            tmp_path, feed, "all", pq.read_table(f"{sample}/{feed.name}.parquet")
        )
        return STREAMS["live_order_deliveries"](
            spark, Arrivals(tmp_path), tmp_path / "out"
        )

    (tmp_path / second.name).mkdir()
    assert ingest_feed(first).isEmpty()
    assert_matches_sql_definition(ingest_feed(second), "live_order_deliveries", sample)


def count_scanned_rows(df):
    """Execute a non-adaptive plan and return the total number of rows output by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_null_id_orders_are_quarantined_once_regardless_of_file_age(
    spark, awkward, tmp_path
):
    for batch_index, rows in enumerate(split_feed_in_reverse(awkward, ORDERS, 2)):
        write_feed_file(tmp_path, ORDERS, batch_index, rows)
        if batch_index:
            os.utime(tmp_path / ORDERS.name / f"{batch_index}.parquet", (1e9, 1e9))
        upsert_orders(spark, Arrivals(tmp_path, state_partitions=2), tmp_path / "out")
    rows = run_sql_definition("typed_fact_purchase_orders", awkward)
    null_id_line_numbers = sorted(
        (row["line_no"],) for row in rows if row["po_id"] is None
    )
    assert null_id_line_numbers
    assert (
        collect_sorted_tuples(
            read_stored_table(spark, tmp_path / "out", "orders_without_id"), "line_no"
        )
        == null_id_line_numbers
    )
