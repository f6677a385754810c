"""Tests for the outputs, reports and validation of sales, purchasing, logistics and aging jobs."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from larder.errors import DataQualityError
from larder.plans import logistics, lots, purchasing, sales
from larder.plans.purchasing.reorder import validate_orders
from larder.sources import Dataset
from tests.support import (
    assert_tables_equal,
    read_job_report,
    read_stored_table,
    collect_sorted_tuples,
    write_tables,
)

PRODUCT_WAREHOUSE_KEY = {"product_id": "P", "warehouse_id": "W"}

MASTER_DATA = {
    "dim_product": [{"product_id": "P", "unit_cost": "2.50", "shelf_life_days": 100}],
    "dim_warehouse": [{"warehouse_id": "W", "region": "North"}],
    "dim_supplier": [
        dict(
            supplier_id="S",
            supplier_region="West",
            supplier_rating=4,
            performance_tier="Good",
        )
    ],
}

BASE_SHIPMENT = {
    **PRODUCT_WAREHOUSE_KEY,
    "shipment_id": "A",
    "supplier_id": "S",
    "expected_delivery_date": "2025-01-03",
    "actual_delivery_date": "2025-01-05",
    "ordered_quantity": 10,
    "quantity_shipped": 10,
    "quantity_delivered": 10,
}


def test_revenue_by_brand_supports_case_insensitive_grouping(spark, tmp_path):
    rows = [
        dict(sale_id=name, product_id=name, brand=name, sales_amount=2) for name in "Aa"
    ]
    data_dir = write_tables(tmp_path, fact_sales=rows, dim_product=rows)
    assert collect_sorted_tuples(sales.revenue_by_brand(spark, data_dir)) == [
        ("A", 2),
        ("a", 2),
    ]
    assert collect_sorted_tuples(
        sales.revenue_by_brand(spark, data_dir, ignore_case=True)
    ) == [("a", 4)]


def test_reorder_plan_writes_expected_orders_to_both_locations(spark, tmp_path):
    # With mean demand of 10 and an 8-day lead time, stock below 200 units triggers an order.
    stock_levels = [("2025-01-01", 200), ("2025-01-02", 0), ("2025-01-08", 199)]
    inventory_rows = [
        {
            **PRODUCT_WAREHOUSE_KEY,
            "inventory_id": day,
            "date": day,
            "demand_units": 10,
            "closing_stock": stock,
        }
        for day, stock in stock_levels
    ]
    data_dir = write_tables(
        tmp_path / "data", **MASTER_DATA, fact_inventory=inventory_rows
    )
    orders_df = purchasing.reorder_plan(
        spark, data_dir, tmp_path / "one", tmp_path / "two"
    )
    expected_terms = (267, Decimal("2.50"), 166, 16, 8, date(2025, 1, 16))
    assert collect_sorted_tuples(orders_df) == [
        (3, "PO00000001", date(2025, 1, 8), "S", "P", "W", *expected_terms)
    ]
    for location in ("one", "two"):
        assert_tables_equal(
            read_stored_table(spark, tmp_path / location, "reorder_plan"), orders_df
        )


def test_rejects_invalid_planned_orders(spark):
    columns = [
        "po_id",
        "ordered_quantity",
        "unit_cost",
        "reorder_point",
        "safety_stock",
    ]
    orders_df = spark.createDataFrame(
        [("A", 0, 1, 0, 0), ("A", 1, None, 0, 0)], columns
    )
    with pytest.raises(DataQualityError, match="bad_quantity.*bad_cost.*duplicate_id"):
        validate_orders(orders_df)


def test_order_repair_writes_sorted_output_and_is_idempotent(
    spark, awkward, tmp_path, many_blocks
):
    repaired_df = purchasing.purchase_order_repair(spark, awkward, tmp_path / "out")
    files = sorted((tmp_path / "out" / "repaired_purchase_orders").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    stored_sort_keys = [(row["order_date"], row["po_id"]) for row in rows]
    assert stored_sort_keys == collect_sorted_tuples(repaired_df, "order_date", "po_id")

    rerun_dir = write_tables(tmp_path / "again", fact_purchase_orders=rows)
    assert_tables_equal(purchasing.purchase_order_repair(spark, rerun_dir), repaired_df)


def test_supplier_tiering_updates_only_tier_column(spark, sample, tmp_path):
    tiers_df = purchasing.supplier_tiering(spark, sample, tmp_path)
    original_df = Dataset(spark, sample).suppliers
    updated_df = Dataset(spark, tmp_path).suppliers
    assert_tables_equal(
        updated_df.drop("performance_tier"), original_df.drop("performance_tier")
    )
    columns = ("supplier_id", "performance_tier")
    assert collect_sorted_tuples(updated_df, *columns) == collect_sorted_tuples(
        tiers_df, *columns
    )


def test_shipment_performance_writes_iso_dates_and_reports_skipped_rows(
    spark, tmp_path
):
    shipments = [
        {**BASE_SHIPMENT, "quantity_shipped": 12, "damage_units": 1},
        {
            **BASE_SHIPMENT,
            "shipment_id": "B",
            "supplier_id": "ghost",
            "warehouse_id": "ghost",
        },
        {**BASE_SHIPMENT, "shipment_id": "C", "warehouse_id": None},
    ]
    data_dir = write_tables(tmp_path, **MASTER_DATA, fact_shipments=shipments)
    output_dir = tmp_path / "out"
    logistics.shipment_performance(spark, data_dir, output_dir)
    (file,) = (output_dir / "shipment_performance").glob("*.csv")
    (line,) = file.read_text().replace('"', "").splitlines()[1:]
    assert (
        line
        == "1,A,,S,P,W,2025-01-05,10,10,1,9,2,0.9000,0.1000,0,0,0,1,Regional,525.00"
    )
    assert read_job_report(output_dir, "shipment_performance") == {
        "unknown_supplier": 1,
        "unknown_warehouse": 1,
    }


@pytest.mark.parametrize(
    "loads, complaint",
    [
        ([], "no shipments"),
        ([BASE_SHIPMENT, BASE_SHIPMENT], "duplicate_id"),
        ([{**BASE_SHIPMENT, "quantity_delivered": 11}], "delivered_over_shipped"),
    ],
)
def test_shipment_validation_fails_on_blocking_violations(
    spark, tmp_path, loads, complaint
):
    data_dir = write_tables(tmp_path, fact_shipments=loads)
    with pytest.raises(DataQualityError, match=complaint):
        logistics.shipment_validation(spark, data_dir, gate=True)


def test_shipment_validation_allows_non_blocking_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_shipments=[{**BASE_SHIPMENT, "damage_units": 11, "otif_flag": 0}]
    )
    findings_df = logistics.shipment_validation(spark, data_dir, gate=True)
    assert collect_sorted_tuples(findings_df.filter("violations > 0")) == [
        ("damage_over_shipped", 1, False)
    ]


def test_inventory_aging_reports_risk_counts_and_skips_write_without_lots(
    spark, empty, tmp_path
):
    # As of 11 April, the dated lots have 0, 10, 11, 25 and 26 days of a 100-day shelf life left.
    receipt_dates = [
        "2025-01-01",
        "2025-01-11",
        "2025-01-12",
        "2025-01-26",
        "2025-01-27",
        None,
    ]
    shipments = [
        {**BASE_SHIPMENT, "shipment_id": day, "actual_delivery_date": day}
        for day in receipt_dates
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **MASTER_DATA,
        fact_shipments=shipments,
        fact_inventory=[{"date": "2025-04-11"}],
    )
    lots.inventory_aging(spark, data_dir, tmp_path)
    assert read_job_report(tmp_path, "inventory_aging") == {
        "negative_remainders": 0,
        "negative_ages": 0,
        "expired_lots": 1,
        "critical_lots": 1,
        "high_risk_lots": 2,
        "ungraded_lots": 1,
    }
    assert lots.inventory_aging(spark, empty, tmp_path).isEmpty()
    assert read_stored_table(spark, tmp_path, "inventory_aging").count() == 6
