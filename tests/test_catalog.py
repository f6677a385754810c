"""Test the output tables and reports of the catalog and series jobs."""

import json
from datetime import date

from larder.plans import catalog
from larder.plans.economy import series_ingest
from larder.schema import PRODUCTS
from larder.sources import Dataset
from tests.support import (
    read_job_report,
    collect_rows,
    read_stored_table,
    collect_sorted_tuples,
    write_tables,
)


def make_catalog_page(page_no, *products):
    return {"page_no": page_no, "body": json.dumps({"products": products})}


def make_product_file(name, **product):
    return {"file_name": name, "body": json.dumps({"product": product}, indent=2)}


TEA_PRODUCT = {
    "code": " 007 ",
    "product_name": "Tea",
    "nutriments": {"sugars": 1.5},
    "notes": "x" * 30_000,
}

# The truncated JSON bodies are deliberately malformed test data.
RAW_CATALOG_INPUTS = {
    "product_files": [{"file_name": "1.json", "body": '{"product": {"co'}],
    "catalog_pages": [
        make_catalog_page(
            1, {"code": 1, "product_name": "Known"}, TEA_PRODUCT, {"code": " "}
        ),
        make_catalog_page(3, {"code": "007", "product_name": "Later"}, {"code": 8}),
        {"page_no": 4, "body": '{"products": [{"code": "lost"}'},
        make_catalog_page(6, {"code": "9"}),
    ],
}


def test_ingest_saves_full_products_once_without_overwriting(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **RAW_CATALOG_INPUTS)
    output_dir = tmp_path / "out"
    saved_df = catalog.catalog_ingest(spark, data_dir, output_dir)
    assert collect_sorted_tuples(saved_df) == [
        ("007", 1, 2, "Tea"),
        ("8", 3, 2, None),
        ("9", 6, 1, None),
    ]
    assert read_job_report(output_dir, "catalog_ingest") == {
        "products_saved": 3,
        "unreadable_pages": 1,
    }
    assert collect_sorted_tuples(
        read_stored_table(spark, output_dir, "unreadable_pages")
    ) == [(4,)]

    assert catalog.catalog_ingest(spark, data_dir, output_dir).isEmpty()
    files = collect_sorted_tuples(Dataset(spark, output_dir).product_files)
    assert [name for name, _ in files] == ["007.json", "1.json", "8.json", "9.json"]
    assert json.loads(files[0][1]) == {"product": TEA_PRODUCT}
    assert files[1][1] == RAW_CATALOG_INPUTS["product_files"][0]["body"]


def test_ingest_stops_at_target_or_unreadable_page_and_can_resume(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **RAW_CATALOG_INPUTS)
    output_dir = tmp_path / "out"

    def run_ingest(target):
        saved_df = catalog.catalog_ingest_to_target(spark, data_dir, output_dir, target)
        return (
            collect_sorted_tuples(saved_df),
            read_job_report(output_dir, "catalog_ingest_to_target")["stopped_because"],
        )

    assert run_ingest(1) == ([("007", 1, 1, 2)], "target reached")
    assert run_ingest(5) == ([("8", 1, 3, 2)], "page 4 is unreadable")
    (output_dir / "product_files" / "_SEEDED").unlink()
    assert collect_sorted_tuples(
        catalog.catalog_ingest(spark, data_dir, output_dir), "barcode"
    ) == [("9",)]
    assert read_stored_table(spark, output_dir, "product_files").count() == 4


def test_upsert_preserves_commercial_attributes_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        dim_product=[
            {"product_id": "P1", "product_name": "tea", "unit_size": 5, "unit_cost": 2},
            {"product_id": "P3", "product_name": "Soap"},
        ],
        product_files=[
            make_product_file(f"{code}.json", product_name="Tea") for code in (1, 2)
        ],
    )
    merged_df = catalog.product_master_upsert(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(
        merged_df, "product_id", "product_name", "unit_size", "unit_cost", "action"
    ) == [
        ("P1", "Tea", None, 2, "updated"),
        ("P2", "Tea", None, None, "inserted"),
        ("P3", "Soap", None, None, "unchanged"),
    ]
    rerun_df = catalog.product_master_upsert(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(rerun_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_tuples(merged_df)
    ]


def test_valid_products_are_stored_with_all_columns(spark, sample, tmp_path):
    valid_df = catalog.product_master_validation(spark, sample, tmp_path).filter(
        "verdict = 'valid'"
    )
    stored_df = read_stored_table(spark, tmp_path, "valid_products")
    assert stored_df.columns == list(PRODUCTS.columns)
    assert collect_sorted_tuples(stored_df, "product_id") == collect_sorted_tuples(
        valid_df, "product_id"
    )


def test_series_ingest_sorts_by_date_and_reports_empty_series(spark, tmp_path):
    def make_response(series_id, *dates):
        observations = [{"date": day, "value": "1"} for day in dates]
        return {
            "series_id": series_id,
            "body": json.dumps({"observations": observations}),
        }

    responses = [
        make_response("A", "2021-03-01", "2020-01-01", "2020-01-01"),
        make_response("B", "2019-12-31"),
    ]
    data_dir = write_tables(tmp_path / "data", series_responses=responses)
    output_dir = tmp_path / "out"
    assert series_ingest(spark, data_dir, output_dir).count() == 3
    dates = [
        row["date"]
        for row in collect_rows(
            read_stored_table(spark, output_dir, "series/series_id=A")
        )
    ]
    assert dates == [date(2020, 1, 1), date(2020, 1, 1), date(2021, 3, 1)]
    assert collect_sorted_tuples(
        read_stored_table(spark, output_dir, "series_without_observations"), "series_id"
    ) == [("B",)]
    assert read_job_report(output_dir, "series_ingest") == {
        "series_without_observations": 1
    }


def test_json_directory_and_table_inputs_build_same_product_master(
    spark, awkward, tmp_path
):
    (tmp_path / "product_files").mkdir()
    rows = collect_rows(Dataset(spark, awkward).product_files)
    files = [row for row in rows if row["file_name"].endswith(".json")]
    for file in files:
        (tmp_path / "product_files" / file["file_name"]).write_text(
            file["body"] or "", "utf-8"
        )
    parquet_dir = write_tables(tmp_path / "table", product_files=files)
    rows_from_json = collect_sorted_tuples(
        catalog.product_master_build(spark, tmp_path)
    )
    assert rows_from_json and rows_from_json == collect_sorted_tuples(
        catalog.product_master_build(spark, parquet_dir)
    )
