"""Resumable nightly pipeline from raw feeds to planning tables."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from larder.functions.numbers import total
from larder.operators.cleaning import clean_feed
from larder.operators.frames import union_all
from larder.plans.inventory.ledger import store_ledger
from larder.plans.logistics.performance import build_validated_performance
from larder.plans.lots.aging import store_aging
from larder.plans.purchasing.reorder import build_validated_orders
from larder.runtime import map_concurrently
from larder.schema import INVENTORY, SALES, SHIPMENTS, Feed
from larder.sources import Dataset, Output

__all__ = ["full_refresh", "full_refresh_resume"]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that writes one table. ``control_column`` is summed as its control total."""

    name: str
    store: Callable[[Dataset, Output], DataFrame]
    control_column: str


def _make_cleaning_stage(feed: Feed, control_column: str) -> Stage:
    def write_cleaned_feed(data: Dataset, output: Output) -> DataFrame:
        return output.overwrite_fact(feed, clean_feed(data.table(feed.raw), feed))

    return Stage(feed.processed_name, write_cleaned_feed, control_column)


def _write_orders(data: Dataset, output: Output) -> DataFrame:
    return output.overwrite(output.job, build_validated_orders(data))


def _write_performance(data: Dataset, output: Output) -> DataFrame:
    return output.overwrite(output.job, build_validated_performance(data, output))


# Stages within a phase run concurrently and depend only on the output of earlier phases.
PHASES = {
    "cleaning": (
        _make_cleaning_stage(SALES, "quantity_sold"),
        _make_cleaning_stage(INVENTORY, "sold_units"),
        _make_cleaning_stage(SHIPMENTS, "quantity_delivered"),
    ),
    "planning": (
        Stage("inventory_ledger", store_ledger, "stockout_units"),
        Stage("reorder_plan", _write_orders, "ordered_quantity"),
        Stage("shipment_performance", _write_performance, "quantity_delivered"),
        Stage(
            "inventory_aging",
            partial(store_aging, even_if_empty=True),
            "remaining_units",
        ),
    ),
}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_id: str,
    until: str = "planning",
) -> DataFrame:
    """Rebuild the cleaned and planning tables, skipping stages already completed for ``run_id``.

    Each stage runs the same validation as the job of the same name and keeps its existing table
    if validation fails. A completed stage writes a marker file inside its table's directory, so
    overwriting the table removes the marker and a partially written table never has one. Rerun
    with the same ``run_id`` to resume, or with a new one to refresh everything. ``until`` is the
    last phase to run. Returns the row count and control total of each stage's output table.
    """
    if until not in PHASES:
        raise ValueError(f"until must be one of: {', '.join(PHASES)}")
    output = Output(spark, "full_refresh", output_dir)
    data = Dataset(spark, data_dir, output.folder, processed_only=True)

    def run_stage(stage: Stage) -> str:
        marker_path = output.path(stage.name, f"_FINISHED_{run_id}")
        if output.storage.exists(marker_path):
            return "skipped"
        stage.store(data, Output(spark, stage.name, output.folder))
        output.storage.write_text(marker_path, "")
        return "built"

    statuses: dict[Stage, str] = {}
    for phase, stages in PHASES.items():
        statuses |= map_concurrently(spark, run_stage, stages)
        if phase == until:
            break
    output.report(
        run_id=run_id, **{stage.name: status for stage, status in statuses.items()}
    )
    return union_all(_compute_control_totals(output, stage) for stage in statuses)


def _compute_control_totals(output: Output, stage: Stage) -> DataFrame:
    return output.spark.read.parquet(output.path(stage.name)).agg(
        lit(stage.name).alias("stage"),
        count("*").alias("rows_written"),
        total(stage.control_column).alias("units"),
    )


def full_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full refresh in two steps: stop after the cleaning phase, then resume."""
    resolved_output_dir = Output(spark, "full_refresh", output_dir).folder
    run_id = run_id or uuid.uuid4().hex
    full_refresh(spark, data_dir, resolved_output_dir, run_id, until="cleaning")
    return full_refresh(spark, data_dir, resolved_output_dir, run_id)
