"""Test that every job expressible in SQL returns the same rows as its SQL definition."""

import pytest
from larder.jobs import JOBS
from larder.plans import models, optimization
from tests.support import assert_tables_equal, run_sql

# Sampling jobs, approximations, models and jobs with different arguments are tested separately.
TESTED_ELSEWHERE = {
    "assortment_sample",
    "order_dispatch",
    "store_warehouse_assignment",
    "weighted_supplier_draw",
    "approx_sale_value_quantiles",
    "approx_store_reach",
    *models.__all__,
    *optimization.__all__,
    "database_export",
    "full_refresh",
    "load_drifting_feeds",
    "stored_fact",
}

SQL_DEFINED_JOBS = [name for name in JOBS if name not in TESTED_ELSEWHERE]

ORDERED_JOBS = {
    "monthly_revenue",
    "daily_revenue_trend",
    "revenue_by_category",
    "revenue_by_brand",
    "top_products",
    "bottom_products",
}


@pytest.mark.parametrize(
    "other",
    [
        "SELECT 2 AS n",
        "SELECT 1::bigint AS n",
        "SELECT 1 AS m",
        "SELECT unnest([1, 1]) AS n",
    ],
)
def test_comparison_detects_value_type_name_and_row_count_mismatches(
    spark, empty, other
):
    with pytest.raises(AssertionError):
        assert_tables_equal(spark.sql("SELECT 1 AS n"), run_sql(other, empty))
