"""Tests for the columns that full-feed jobs shuffle and the correctness of their results."""

import re
from datetime import date

import pytest

from larder.operators.cleaning import deduplicate_feed
from larder.plans.etl import star_schema, star_schema_publish
from larder.plans.inventory import stock_feed_reconciliation
from larder.runtime import temporary_settings
from larder.schema import FEEDS, SALES
from larder.sources import Dataset, Releases
from tests.support import (
    assert_tables_equal,
    get_query_plan,
    collect_sorted_tuples,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the DataFrame's query plan."""
    inputs = re.findall(r"\d\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test."""
    df_class, written_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return written_dfs


def test_publish_does_not_shuffle_metric_columns(spark, awkward, tmp_path, written):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        star_schema_publish(spark, awkward, tmp_path)
        shuffled_columns = set().union(
            *(columns for df in written for columns in get_shuffled_columns(df))
        )
    assert {feed.key for feed in FEEDS} <= shuffled_columns
    assert not shuffled_columns & {name for feed in FEEDS for name in feed.metrics}

    read_table = Releases(spark, tmp_path).read
    for fact in star_schema.FACTS:
        stored_df = read_table(fact.name).union(
            read_table(f"rejected/{fact.name}").select(fact.columns)
        )
        assert_tables_equal(
            stored_df, Dataset(spark, awkward).fact(fact.feed).select(fact.columns)
        )


def test_reconciliation_joins_stock_days_to_flows_without_extra_shuffle(spark, awkward):
    shuffles = get_shuffled_columns(stock_feed_reconciliation(spark, awkward))
    feed_keys = {feed.key for feed in FEEDS}
    assert (
        sum("date" in columns and not columns & feed_keys for columns in shuffles) == 2
    )


def test_reconciliation_counts_unmatched_recounted_and_null_days_once(spark, tmp_path):
    key = dict(product_id="P", warehouse_id="W")
    large_quantity = 2**53 + 1
    sale = dict(product_id="P", store_id="T", date="2025-01-01", quantity_sold=3)
    inventory_row = dict(key, date="2025-01-01", demand_units=100)
    # Synthetic data with duplicate IDs, null keys, unknown IDs and null metrics.
    data_dir = write_tables(
        tmp_path,
        dim_product=[key, key, {}],
        dim_warehouse=[key, key, {}],
        dim_store=[dict(key, store_id="T")],
        fact_sales=[
            dict(sale, sale_id="A"),
            dict(sale, sale_id="A", quantity_sold=50),
            dict(sale, sale_id=None, date="2025-01-02"),
            dict(sale, sale_id="B", product_id="ghost"),
        ],
        fact_shipments=[
            dict(
                key,
                actual_delivery_date="2025-02-01",
                quantity_delivered=large_quantity,
            )
        ],
        fact_inventory=[
            dict(inventory_row, inventory_id="first"),
            dict(inventory_row, inventory_id="recount", demand_units=5),
            dict(
                inventory_row,
                inventory_id="empty",
                date="2025-01-03",
                demand_units=None,
            ),
            dict(inventory_row, inventory_id="undated", date=None),
            dict(inventory_row, inventory_id="no product", product_id=None),
            dict(inventory_row, inventory_id="elsewhere", warehouse_id="ghost"),
        ],
    )
    assert collect_sorted_tuples(stock_feed_reconciliation(spark, data_dir)) == [
        ("P", "W", date(2025, 1, 1), 2, 1, 5, 6, 5, 0, 0, 0),
        ("P", "W", date(2025, 2, 1), 0, 1, 0, 0, 0, 0, large_quantity, large_quantity),
    ]


def test_deduplication_keeps_malformed_first_row_unless_validation_is_applied(
    spark, tmp_path
):
    # Synthetic data with malformed values, missing keys and a duplicate row.
    rows = [
        {"line_no": 1, "sale_id": "A", "quantity_sold": "12 pcs", "date": "2025-02-30"},
        {
            "line_no": 2,
            "sale_id": "A",
            "quantity_sold": " 1.5e1 ",
            "date": "2025-02-28",
        },
        {"line_no": 3, "sale_id": "NA"},
        {"line_no": 4, "sale_id": None, "quantity_sold": 4},
        *[{"line_no": 5, "sale_id": "B", "quantity_sold": 0, "date": ""}] * 2,
    ]
    raw_df = Dataset(spark, write_tables(tmp_path, fact_sales=rows)).table(SALES.raw)

    def collect_deduplicated(df, validation_rules=None):
        return collect_sorted_tuples(
            deduplicate_feed(df, SALES, validation_rules),
            "sale_id",
            "quantity_sold",
            "date",
        )

    assert collect_deduplicated(raw_df) == [
        (None, None, None),
        ("A", None, None),
        ("B", 0, None),
    ]
    assert collect_deduplicated(raw_df, {"quantity_sold": "> 0"}) == [
        (None, 4, None),
        ("A", 15, date(2025, 2, 28)),
    ]
    assert collect_deduplicated(raw_df.limit(0)) == []
