"""Test invariants and error bounds for sampling and approximate aggregation jobs."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.plans import logistics, sales
from larder.plans.sales.demand import sample_assortments
from larder.plans.sales.estimates import (
    PERCENTILES,
    line_value_percentiles,
    estimate_store_reach,
)
from larder.sources import Dataset
from tests.support import (
    assert_matches_sql_definition,
    assert_counts_near_expected,
    assert_tables_equal,
    run_sql_definition,
    read_job_report,
    collect_rows,
    read_stored_table,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_regional_candidates_or_all(region_by_id, region):
    regional_ids = [
        key
        for key, candidate_region in region_by_id.items()
        if candidate_region is not None and candidate_region == region
    ]
    return regional_ids or list(region_by_id)


def test_stores_are_assigned_uniformly_to_candidate_warehouses(
    spark, data_dir, tmp_path
):
    data = Dataset(spark, data_dir)
    store_regions = dict(collect_sorted_tuples(data.stores, "store_id", "region"))
    warehouse_regions = dict(
        collect_sorted_tuples(data.warehouses, "warehouse_id", "region")
    )
    assignments = collect_sorted_tuples(
        logistics.store_warehouse_assignment(spark, data_dir, tmp_path)
    )

    expected = Counter()
    assert [row[0] for row in assignments] == list(store_regions)
    for store, warehouse, same_region, candidate_count in assignments:
        candidates = get_regional_candidates_or_all(
            warehouse_regions, store_regions[store]
        )
        assert warehouse in candidates and candidate_count == len(candidates)
        assert same_region == (
            store_regions[store] is not None
            and store_regions[store] in warehouse_regions.values()
        )
        expected.update(dict.fromkeys(candidates, 1 / candidate_count))
    assert_counts_near_expected(Counter(row[1] for row in assignments), expected)
    mapping_df = read_stored_table(spark, tmp_path, "store_warehouse_mapping")
    assert collect_sorted_tuples(mapping_df) == [row[:2] for row in assignments]


def test_orders_are_dispatched_to_stores_in_warehouse_region(spark, data_dir, tmp_path):
    dispatch_df = logistics.order_dispatch(spark, data_dir, tmp_path)
    assert_matches_sql_definition(
        dispatch_df.drop("store_id"), "dispatch_outcomes", data_dir
    )
    rows = collect_rows(dispatch_df)
    assert Counter(read_job_report(tmp_path, "order_dispatch")) == Counter(
        row["outcome"] for row in rows
    )

    data = Dataset(spark, data_dir)
    store_regions = dict(collect_sorted_tuples(data.stores, "store_id", "region"))
    orders_with_region_df = data.orders.join(data.warehouses, "warehouse_id")
    order_regions = dict(
        collect_sorted_tuples(orders_with_region_df, "line_no", "region")
    )
    expected = Counter()
    for row in rows:
        is_dispatched = row["outcome"] == "dispatched"
        candidates = (
            get_regional_candidates_or_all(store_regions, order_regions[row["line_no"]])
            if is_dispatched
            else [None]
        )
        assert row["store_id"] in candidates
        expected.update(dict.fromkeys(candidates, 1 / len(candidates)))
    assert_counts_near_expected(Counter(row["store_id"] for row in rows), expected)


def test_assortments_are_uniform_samples_of_store_products(spark, data_dir):
    products_by_store = dict(
        row.values() for row in run_sql_definition("store_assortments", data_dir)
    )
    samples = collect_sorted_tuples(sales.assortment_sample(spark, data_dir))
    assert [row[0] for row in samples] == sorted(products_by_store)

    actual, expected = Counter(), Counter()
    for (
        store,
        product_count,
        min_size,
        max_size,
        sample_size,
        sampled_products,
    ) in samples:
        assert product_count == len(products_by_store[store])
        assert (min_size, max_size) == (
            max(1, product_count * 15 // 100),
            max(1, product_count * 35 // 100),
        )
        assert min_size <= sample_size == len(sampled_products) <= max_size
        assert sampled_products == sorted(
            set(sampled_products) & set(products_by_store[store])
        )
        actual.update(sampled_products)
        expected.update(
            dict.fromkeys(
                products_by_store[store], (min_size + max_size) / 2 / product_count
            )
        )
    assert_counts_near_expected(actual, expected)


def test_assortments_depend_on_seed_but_not_partitioning(spark, sample, many_blocks):
    data = Dataset(spark, sample)

    def collect_samples(sales_df, seed):
        return collect_sorted_tuples(
            sample_assortments(sales_df, data.products, data.stores, seed)
        )

    assert (
        collect_samples(data.sales.repartition(5), 42)
        == collect_samples(data.sales, 42)
        != collect_samples(data.sales, 7)
    )


def test_store_reach_is_exact_for_small_counts(spark, data_dir):
    assert_matches_sql_definition(
        sales.approx_store_reach(spark, data_dir), "exact_store_reach", data_dir
    )


def test_store_reach_approximates_large_counts_and_ignores_duplicates(spark):
    sales_df = spark.range(90_000).selectExpr(
        "'P' AS product_id",
        "concat('T', id % 60000) AS store_id",
        "1 AS quantity_sold",
        "if(id < 6000, DATE '2025-01-09', DATE '2025-02-09') AS date",
    )
    products_df = spark.sql("SELECT 'P' AS product_id")
    reach_df = estimate_store_reach(sales_df, products_df).drop("sales_lines")
    assert [row[-1] for row in collect_sorted_tuples(reach_df)] == pytest.approx(
        [60_000, 6000, 60_000], rel=0.05
    )

    duplicated_df = sales_df.union(sales_df.filter("hash(store_id) > 0"))
    duplicated_df = duplicated_df.repartition(3).sortWithinPartitions(
        F.hash("store_id")
    )
    assert_tables_equal(
        estimate_store_reach(duplicated_df, products_df).drop("sales_lines"), reach_df
    )


def assert_percentiles(row, sorted_values):
    assert row["sales_lines"] == len(sorted_values)
    assert (row["min_revenue"], row["max_revenue"]) == (
        sorted_values[0],
        sorted_values[-1],
    )
    for name, quantile in PERCENTILES.items():
        lower_rank = bisect_left(sorted_values, row[name])
        upper_rank = bisect_right(sorted_values, row[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.001) * len(sorted_values) + 1
        assert upper_rank >= (quantile - 0.001) * len(sorted_values) - 1


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql_definition("sorted_line_values", data_dir)
    revenues_by_group = {
        (row["category"], row["month"]): row["revenues"] for row in groups
    }
    for row in collect_rows(sales.approx_sale_value_quantiles(spark, data_dir)):
        assert_percentiles(row, revenues_by_group.pop((row["category"], row["month"])))
    assert not revenues_by_group


def test_percentiles_stay_within_tolerance_when_group_exceeds_sketch_size(spark):
    sales_df = spark.range(400_000).selectExpr(
        "'P' AS product_id",
        "DATE '2025-01-09' AS date",
        "decimal(id * 7919 % 400000) AS revenue",
    )
    products_df = spark.sql("SELECT 'P' AS product_id, 'Tea' AS category")
    (row,) = collect_rows(line_value_percentiles(sales_df, products_df))
    assert_percentiles(row, range(400_000))
