"""Tests for locating, reading and safely overwriting tables."""

import csv
import gzip
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.errors import LarderError, MissingColumnsError, MissingInputError
from larder.runtime import (
    checkpoint,
    new_scratch_path,
    get_shared_folder,
    temporary_settings,
)
from larder.schema import ORDERS, PRODUCTS, SALES, STORES, WAREHOUSES, Feed
from larder.sources import Dataset, Output, Releases, tables
from larder.sources.tables import SINGLE_LINE_CSV_KEY, read_feed
from tests.support import collect_sorted_tuples

NOTES_FEED = Feed("notes", "clean_notes", {"note_id": "string", "unit_count": "int"})


def write_csv_file(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def test_csv_round_trip_preserves_text_and_normalizes_headers(spark, tmp_path):
    rng = Random(2)
    tokens = [",", '"', "\n", "\r", "\r\n", " ", "\t", "\\", "#", "é", "😀", "a", "'"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [
        (line_no, text, " 7 ")
        for line_no, text in enumerate([*texts, "x" * 2_000_000, None])
    ]
    schema = "` LINE NO ` long, ` NOTE ID ` string, `Unit Count` string"
    raw_df = spark.createDataFrame(rows, schema)
    Output(spark, "export", tmp_path).overwrite_csv("second", raw_df)

    feed_df = read_feed(spark, [tmp_path / "first", tmp_path / "second"], NOTES_FEED)
    assert feed_df.dtypes == [
        ("line_no", "bigint"),
        ("note_id", "string"),
        ("unit_count", "int"),
    ]
    assert collect_sorted_tuples(feed_df) == [
        (line_no, text, 7) for line_no, text, _ in rows
    ]


def test_missing_feed_error_lists_all_searched_paths(spark, tmp_path):
    with pytest.raises(MissingInputError, match="first.*second"):
        read_feed(spark, [tmp_path / "first", tmp_path / "second"], NOTES_FEED)


def test_read_feed_reports_all_missing_columns(spark, tmp_path):
    write_csv_file(tmp_path / "notes.csv", ["line_no", "other"], [[1, 2]])
    with pytest.raises(MissingColumnsError, match="note_id, unit_count"):
        read_feed(spark, [tmp_path / "notes.csv"], NOTES_FEED)


def test_missing_line_numbers_are_assigned_in_file_order(spark, tmp_path, many_blocks):
    header = ["unit_count", "extra", "note_id"]
    write_csv_file(
        tmp_path / "b.csv", header, [[n, "", "b"] for n in range(500, 0, -1)]
    )
    write_csv_file(tmp_path / "a.csv", header, [["x", "", "NA"], [2, "", "a"]])
    second_file_rows = [(503 - n, "b", n) for n in range(500, 0, -1)]
    assert collect_sorted_tuples(read_feed(spark, [tmp_path], NOTES_FEED)) == [
        (1, None, None),
        (2, "a", 2),
        *second_file_rows,
    ]


def test_split_csv_preserves_row_order(spark, tmp_path):
    write_csv_file(
        tmp_path / "a.csv", NOTES_FEED.columns, [["a", n] for n in range(1, 2001)]
    )
    settings = {
        SINGLE_LINE_CSV_KEY: "true",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with temporary_settings(spark, settings):
        rows = collect_sorted_tuples(read_feed(spark, [tmp_path], NOTES_FEED))
    assert rows == [(n, "a", n) for n in range(1, 2001)]


def test_large_csv_splits_in_single_line_mode_and_warns_otherwise(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(tables, "LARGE_CSV_BYTES", 1000)
    write_csv_file(
        tmp_path / "notes.csv",
        NOTES_FEED.raw.columns,
        [[n, "a", n] for n in range(2000)],
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_df = Dataset(spark, tmp_path, single_line_csv=True).table(NOTES_FEED.raw)
        assert split_df.rdd.getNumPartitions() > 10 and not caplog.text
        assert (
            Dataset(spark, tmp_path).table(NOTES_FEED.raw).rdd.getNumPartitions() == 1
        )
    assert "notes.csv" in caplog.text


def test_reads_mixed_schemas_and_formats_without_data_loss(spark, tmp_path):
    write_csv_file(
        tmp_path / "a.csv", ["line_no", "note_id", "unit_count"], [[1, "a", 5]]
    )
    write_csv_file(
        tmp_path / "b 2" / "b.csv", ["line_no", "unit_count", "Note ID"], [[2, 6, "b"]]
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"\nnote_id,line_no,unit_count\nc,3,7\n")
    )
    for name, columns in {
        "d": {"line_no": [4], "note_id": ["d"], "unit_count": ["8"]},
        "e [2]": {"UNIT COUNT": [9], " Note ID": ["e"], "Line No": ["5"]},
    }.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    rows = collect_sorted_tuples(read_feed(spark, [tmp_path], NOTES_FEED))
    assert rows == list(zip(range(1, 6), "abcde", range(5, 10)))


def test_missing_line_numbers_are_assigned_in_file_order_with_mixed_headers(
    spark, tmp_path
):
    for name, header in zip(
        "abc", [["note_id", "unit_count"], ["Note ID", "unit_count"]] * 2
    ):
        write_csv_file(tmp_path / f"{name}.csv", header, [[name, 0]])
    assert collect_sorted_tuples(read_feed(spark, [tmp_path], NOTES_FEED)) == [
        (1, "a", 0),
        (2, "b", 0),
        (3, "c", 0),
    ]


@pytest.mark.parametrize("lacking", ["line_no", "note_id"])
def test_missing_column_error_identifies_file(spark, tmp_path, lacking):
    full_table = pa.table({"line_no": [1], "note_id": ["a"], "unit_count": ["1"]})
    for name in "abc":
        pq.write_table(
            full_table.drop([lacking] * (name == "b")), tmp_path / f"{name}.parquet"
        )
    with pytest.raises(
        MissingColumnsError, match=f"b.parquet lacks required columns: {lacking}"
    ):
        read_feed(spark, [tmp_path], NOTES_FEED)


def test_rejects_duplicate_columns_after_normalization(spark, tmp_path):
    write_csv_file(
        tmp_path / "a.csv", ["note_id", "Note ID", "unit_count"], [["a", "b", 1]]
    )
    with pytest.raises(LarderError, match="two columns.*note_id"):
        read_feed(spark, [tmp_path], NOTES_FEED)


def test_reads_csv_master_data_with_separate_store_mapping(spark, tmp_path):
    warehouse_row = ["W1", "Depot", "", "", "", "1200.0", "West"]
    write_csv_file(tmp_path / "dim_warehouse.csv", WAREHOUSES.columns, [warehouse_row])
    write_csv_file(
        tmp_path / "dim_store.csv", list(STORES.columns)[:-1], [["T1", *"abcde"]]
    )
    mapping = {"store_id": "T1", "warehouse_id": "W1"}
    write_csv_file(
        tmp_path / "store_warehouse_mapping.csv", mapping, [mapping.values()]
    )
    dataset = Dataset(spark, tmp_path)
    assert collect_sorted_tuples(dataset.warehouses, "city", "capacity_units") == [
        (None, 1200)
    ]
    assert collect_sorted_tuples(dataset.store_warehouses) == [("T1", "W1")]


def test_reads_catalog_from_json_directory(spark, tmp_path):
    files = {"007.json": '{\n  "product": {}\n}', "a b+c%.json": "cut off {"}
    (tmp_path / "product_files").mkdir()
    for name, body in {**files, "notes.txt": "not a product"}.items():
        (tmp_path / "product_files" / name).write_text(body)
    assert collect_sorted_tuples(Dataset(spark, tmp_path).product_files) == sorted(
        files.items()
    )


def test_require_reports_all_missing_inputs(spark, tmp_path):
    with pytest.raises(MissingInputError, match="fact_purchase_orders, dim_product"):
        Dataset(spark, tmp_path).require(ORDERS, PRODUCTS)


def test_failed_release_keeps_previous_release_current(spark, tmp_path):
    releases = Releases(spark, tmp_path)
    with pytest.raises(MissingInputError):
        releases.read("numbers")
    with releases.draft() as draft:
        draft.overwrite("numbers", spark.range(1))
    with pytest.raises(InterruptedError), releases.draft() as draft:
        draft.overwrite("numbers", spark.range(2))
        raise InterruptedError
    assert releases.read("numbers").count() == 1


def test_concurrent_releases_publish_only_first_commit(spark, tmp_path):
    releases = Releases(spark, tmp_path)
    with pytest.raises(
        FileExistsError
    ), releases.draft(), releases.draft() as inner_draft:
        inner_draft.overwrite("numbers", spark.range(3))
    assert releases.read("numbers").count() == 3


def test_checkpoints_and_scratch_output_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert new_scratch_path(spark, "job").startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://cluster:7077"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LarderError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
