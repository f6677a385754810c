"""Test output, validation and recovery of the cleaning, quality, publishing and refresh jobs."""

import csv
import re
import shutil

import pyarrow.parquet as pq
import pytest

from larder.errors import DataQualityError, MissingInputError
from larder.plans import refresh
from larder.plans.etl import (
    date_dimension,
    fact_period_read,
    star_schema_publish,
    stored_fact,
)
from larder.plans.sales import daily_revenue_trend
from larder.runtime import temporary_settings
from larder.schema import FEEDS, ORDERS, SALES
from larder.sources import Output
from tests.support import (
    assert_matches_sql_definition,
    get_query_plan,
    read_job_report,
    collect_sorted_tuples,
    write_tables,
)

DIMENSION_KEYS = dict(
    date_id=20250101, product_id="P", store_id="T", supplier_id="S", warehouse_id="W"
)

SAMPLE_SUPPLY_CHAIN_TABLES = {
    **dict.fromkeys(
        ["dim_product", "dim_store", "dim_supplier", "dim_warehouse"], [DIMENSION_KEYS]
    ),
    "fact_sales": [
        {**DIMENSION_KEYS, "sale_id": "good"},
        {**DIMENSION_KEYS, "sale_id": None},
        {
            **DIMENSION_KEYS,
            "sale_id": "no such day",
            "date_id": 20250230,
            "store_id": "ghost",
        },
        {**DIMENSION_KEYS, "sale_id": "no store", "store_id": "NA"},
    ],
    "fact_inventory": [{**DIMENSION_KEYS, "inventory_id": "good"}],
    "fact_purchase_orders": [
        {**DIMENSION_KEYS, "po_id": "undated", "date_id": None},
        {**DIMENSION_KEYS, "po_id": "refused", "supplier_id": "s"},
    ],
    "fact_shipments": [
        {**DIMENSION_KEYS, "shipment_id": "good", "po_id": "undated"},
        {**DIMENSION_KEYS, "shipment_id": "unordered", "po_id": None},
        {**DIMENSION_KEYS, "shipment_id": "of refused", "po_id": "refused"},
    ],
}


@pytest.fixture
def drifted(tmp_path):
    """Create schema drift: two mismatched sales files (one without discount) and lots without lot_id."""
    sales = [{"sale_id": key, "discount": "0.1"} for key in "ABAC"]
    write_tables(tmp_path, fact_sales=sales, fact_inventory_aging=[{}, {}])
    lots_path = tmp_path / "fact_inventory_aging.parquet"
    pq.write_table(pq.read_table(lots_path).drop("lot_id"), lots_path)

    sales_path = tmp_path / "fact_sales.parquet"
    sales_table = pq.read_table(sales_path)
    sales_path.unlink()
    sales_path.mkdir()
    pq.write_table(
        sales_table[:2].rename_columns({"sale_id": "Sale ID"}),
        sales_path / "first.parquet",
    )
    pq.write_table(sales_table[2:].drop("discount"), sales_path / "second.parquet")
    return tmp_path


def test_month_partitioned_write_shuffles_each_feed_once(spark, awkward, monkeypatch):
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    original_write = dataframe_cls.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    fact_period_read(spark, awkward)
    shuffle_counts = [
        len(re.findall(r"\d\) Exchange", get_query_plan(df))) for df in written_dfs
    ]
    assert shuffle_counts == [1] * len(FEEDS)


def test_month_partitioned_facts_match_cleaned_facts(
    spark, awkward, tmp_path, many_blocks
):
    fact_period_read(spark, awkward, tmp_path)
    for feed in FEEDS:
        assert_matches_sql_definition(
            stored_fact(spark, tmp_path, feed.name), feed.processed_name, awkward
        )


def test_overwrite_removes_stale_month_partitions(spark, tmp_path):
    for date_id in (20250101, 20250201):
        data_dir = write_tables(tmp_path / "data", fact_sales=[{"date_id": date_id}])
        with temporary_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            fact_period_read(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(
        stored_fact(spark, tmp_path / "out", "fact_sales"), "date_id"
    ) == [(20250201,)]
    assert stored_fact(spark, tmp_path / "out", "fact_inventory").isEmpty()


def test_date_dimension_reports_rows_with_unmatched_date_keys(spark, tmp_path):
    sales = [
        {"date_id": key}
        for key in (20250101, 20250230, 20250230, 20280101, None, "junk")
    ]
    date_dimension(spark, write_tables(tmp_path, fact_sales=sales), tmp_path / "out")
    unmatched_counts = {"fact_sales": 3, "fact_inventory": 0, "fact_purchase_orders": 0}
    assert read_job_report(tmp_path / "out", "date_dimension") == unmatched_counts


def test_refresh_resumes_from_incomplete_stage(spark, awkward, tmp_path, monkeypatch):
    original_overwrite = Output.overwrite

    def fail_after_partial_write(output, table, df):
        if table != "reorder_plan":
            return original_overwrite(output, table, df)
        original_overwrite(output, table, df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Output, "overwrite", fail_after_partial_write)
        refresh.full_refresh(spark, awkward, tmp_path, "monday")

    refresh.full_refresh(spark, awkward, tmp_path, "monday")
    outcomes = read_job_report(tmp_path, "full_refresh")
    assert [stage for stage, outcome in outcomes.items() if outcome == "built"] == [
        "reorder_plan"
    ]
    for stage in outcomes.keys() - {"run_id"}:
        assert_matches_sql_definition(
            spark.read.parquet(str(tmp_path / stage)), stage, awkward
        )

    refresh.full_refresh(spark, awkward, tmp_path, "tuesday", until="cleaning")
    assert list(read_job_report(tmp_path, "full_refresh").values()) == [
        "tuesday",
        *["built"] * 3,
    ]


def test_refresh_preserves_existing_tables_when_quality_check_fails(
    spark, awkward, tmp_path
):
    data_dir = shutil.copytree(awkward, tmp_path / "data")
    output_dir = tmp_path / "out"
    refresh.full_refresh(spark, data_dir, output_dir, "monday")
    assert read_job_report(output_dir, "inventory_ledger")["closing_mismatch"] == 0
    assert read_job_report(output_dir, "inventory_aging")["negative_remainders"] == 0

    suppliers_path = data_dir / "dim_supplier.parquet"
    pq.write_table(pq.read_table(suppliers_path)[:0], suppliers_path)
    with pytest.raises(DataQualityError, match="no supplier"):
        refresh.full_refresh(spark, data_dir, output_dir, "tuesday")
    for stage in ("reorder_plan", "shipment_performance"):
        assert [marker.name for marker in (output_dir / stage).glob("_FINISHED*")] == [
            "_FINISHED_monday"
        ]
        assert_matches_sql_definition(
            spark.read.parquet(str(output_dir / stage)), stage, awkward
        )


def test_refresh_error_names_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="fact_sales"):
        refresh.full_refresh(spark, tmp_path / "none", tmp_path, "monday")
