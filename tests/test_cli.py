"""Test the command-line interface."""

import shutil
from datetime import date

import pytest

from larder.cli import build_parser, main
from larder.jobs import JOBS, STREAMS
from tests.support import assert_matches_sql_definition, read_stored_table

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in [*JOBS, *STREAMS])


def test_option_types_match_job_parameter_types():
    arguments = (
        "series_ingest --data-dir here --since 2024-05-06 --no-folder-per-series"
    )
    options = build_parser().parse_args(arguments.split())
    assert options.since == date(2024, 5, 6)
    assert options.folder_per_series is False and options.output_dir is None


def test_prints_and_saves_report(spark, sample, tmp_path, capsys):
    options = ["--data-dir", sample, "--count", "3", "--save", f"{tmp_path}/top"]
    assert main(["top_products", *options]) == 0
    assert "product_name" in capsys.readouterr().out
    assert read_stored_table(spark, tmp_path, "top").count() == 3


def test_runs_streaming_job(spark, awkward, tmp_path):
    (tmp_path / "fact_inventory").mkdir()
    shutil.copy(f"{awkward}/fact_inventory.parquet", tmp_path / "fact_inventory")
    dir_options = ["--landing-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
    assert (
        main(
            [
                "live_stock_positions",
                *dir_options,
                "--save",
                f"{tmp_path}/now",
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert_matches_sql_definition(
        read_stored_table(spark, tmp_path, "now"), "live_stock_positions", awkward
    )


def test_reports_missing_tables_without_traceback(tmp_path, capsys):
    assert main(["reorder_plan", "--data-dir", str(tmp_path)]) == 1
    assert "fact_inventory, dim_product" in capsys.readouterr().err
