"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from larder.jobs import JOBS
from larder.operators import frames
from larder.plans.sales import monthly_revenue, promotion_uplift
from larder.runtime import temporary_settings
from tests.support import get_query_plan


def test_report_prunes_columns_and_deduplicates_before_shuffle(spark, sample):
    plan = get_query_plan(monthly_revenue(spark, sample))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "line_no",
        "sale_id",
        "date_id",
        "sales_amount",
    ]
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "assortment_sample",
        "category_product_ranking",
        "executive_kpis",
        "expected_demand",
        "fefo_pick_list",
        "late_delivery_stockouts",
        "reorder_plan_trailing",
        "revenue_series_correlation",
        "sales_cube",
        "supplier_choice",
        "supplier_scorecard",
        "weighted_supplier_draw",
    ],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, awkward, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", get_query_plan(JOBS[name](spark, awkward))
    )


def test_skewed_join_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 999) AS key"
    )
    with temporary_settings(spark, skew_join_settings):
        joined_df = skewed_df.join(
            frames.prepare_lookup_table(skewed_df.groupBy("key").count()), "key"
        )
        partition_counts = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
    assert max(partition_counts.field("counts").to_pylist()) < 30_000
