"""Test generic operators against brute-force results on skewed and edge-case inputs."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from larder.errors import MissingColumnsError
from larder.operators import frames
from larder.operators.ordering import with_row_number, with_running_totals
from larder.operators.pools import sample_candidate
from larder.runtime import temporary_settings
from tests.support import (
    assert_counts_near_expected,
    assert_tables_equal,
    get_query_plan,
    collect_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture
def lopsided(spark):
    rng = Random(1)
    groups = ["hot"] * 20 + [None] * 10 + list("abcdefgh")
    rows = [
        (key, rng.choice(groups), rng.choice([None, 1, 2, 3]), rng.randint(-5, 50))
        for key in rng.sample(range(-(10**15), 10**15), 3000)
    ]
    return spark.createDataFrame(rows, "key bigint, team string, day int, units int")


def test_row_numbers_are_consecutive_across_partitions(lopsided):
    order_by = [desc("day"), "key"]
    expected_df = lopsided.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )
    assert_tables_equal(with_row_number(lopsided, order_by, "n"), expected_df)


def test_running_totals_span_partitions_for_skewed_and_null_groups(lopsided):
    order_by = [asc_nulls_last("day"), "key"]
    sum_exprs = {"rank": lit(1), "so_far": col("units")}
    window = Window.partitionBy("team").orderBy(*order_by)
    expected_df = lopsided.withColumns(
        {name: F.sum(sum_exprs[name]).over(window) for name in sum_exprs}
    )
    assert_tables_equal(
        with_running_totals(lopsided, ["team"], order_by, sum_exprs), expected_df
    )


def test_running_totals_split_skewed_group_across_partitions(lopsided):
    totals_df = with_running_totals(lopsided, ["team"], ["key"], {"rank": lit(1)})
    rows = collect_rows(totals_df.withColumn("task", spark_partition_id()))
    assert len({row["task"] for row in rows if row["team"] == "hot"}) > 1


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, lopsided, monkeypatch
):
    def join_lookup():
        return lopsided.join(
            frames.prepare_lookup_table(lopsided.groupBy("team").count()), "team"
        )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = join_lookup()
        assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10)
        shuffle_join_df = join_lookup()
        assert "Broadcast" not in get_query_plan(shuffle_join_df)
        assert_tables_equal(broadcast_join_df, shuffle_join_df)


def test_require_columns_reports_all_missing_columns():
    with pytest.raises(
        MissingColumnsError, match="orders lacks required columns: a, c"
    ):
        frames.require_columns(["b"], ["a", "b", "c"], "orders")


CANDIDATES = [
    ("n1", "North", 1),
    ("n2", "North", 0),
    ("n3", "North", 30),
    ("n4", "North", 9),
    ("s1", "South", 0),
    ("s2", "South", 0),
    ("x", None, 10),
]


def run_weighted_draw(spark, seed, candidates=CANDIDATES, partitions=3):
    requests_df = spark.range(0, 12_000, numPartitions=partitions).selectExpr(
        "id", "array('North', 'South', 'north', NULL)[int(id % 4)] AS region"
    )
    candidates_df = spark.createDataFrame(
        candidates, "name string, region string, weight int"
    )
    return sample_candidate(
        requests_df, "id", candidates_df, "name", seed, col("weight")
    )


def test_sampling_follows_regional_weights_with_global_fallback(spark):
    global_probabilities = {"n1": 0.02, "n3": 0.6, "n4": 0.18, "x": 0.2}
    probabilities_by_pool = {
        ("North", True, 4): {"n1": 1 / 40, "n3": 30 / 40, "n4": 9 / 40},
        ("South", True, 2): {"s1": 0.5, "s2": 0.5},
        ("north", False, 7): global_probabilities,
        (None, False, 7): global_probabilities,
    }
    actual = Counter(
        collect_sorted_tuples(
            run_weighted_draw(spark, 42), "region", "same_region", "candidates", "name"
        )
    )
    assert actual.total() == 12_000
    expected = {
        (*pool, name): 3000 * p
        for pool, probabilities in probabilities_by_pool.items()
        for name, p in probabilities.items()
    }
    assert_counts_near_expected(actual, expected)


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    samples = collect_sorted_tuples(run_weighted_draw(spark, 42))
    assert (
        collect_sorted_tuples(
            run_weighted_draw(spark, 42, CANDIDATES[::-1], partitions=7)
        )
        == samples
    )
    assert collect_sorted_tuples(run_weighted_draw(spark, 43)) != samples


def test_sampling_returns_null_without_candidates(spark):
    samples = collect_sorted_tuples(
        run_weighted_draw(spark, 42, []), "name", "same_region", "candidates"
    )
    assert samples == [(None, False, 0)] * 12_000


def test_range_partitioned_deduplication_handles_skewed_cross_partition_tied_and_null_keys(
    spark,
):
    rows = [("hot", position, 1) for position in range(3000, 0, -1)]
    rows += [
        ("moved", 9, 1),
        ("moved", 8, 2),
        ("moved", 8, 2),
        (None, 7, 1),
        (None, 6, 3),
    ]
    rows += [
        ("unplaced", 1, 1),
        ("unplaced", None, 2),
        ("twice", 5, 1),
        ("twice", 4, 1),
    ]
    rows += [("once", 3, 0), ("tied", 2, 1), ("tied", 2, 2)]
    df = spark.createDataFrame(rows, "key string, place bigint, month int")
    actual_df = frames.first_row_per_key_range_partitioned(df, "key", "place", "month")
    expected_df = frames.first_row_per_key(df, ["key"], "place")
    assert collect_sorted_tuples(actual_df, "key", "place") == collect_sorted_tuples(
        expected_df, "key", "place"
    )
    assert set(collect_sorted_tuples(actual_df)) <= set(rows)
