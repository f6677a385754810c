"""Evaluate models on holdout data and check for data leakage."""

from datetime import date, timedelta
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from larder.operators.log_loss import aggregate_log_loss
from larder.plans import models
from larder.plans.inventory.records import read_stock_days
from larder.plans.models.categories import predict_categories
from larder.plans.models.classification import PRIOR_PRECISION, predict_probability
from larder.plans.models.demand_factors import FACTORS, fit_factors
from larder.plans.models.forecast import forecast_weeks
from larder.plans.models.risks import (
    HOLDOUT_START,
    predict_late_deliveries,
    predict_stockouts,
)
from larder.sources import Dataset
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    get_query_plan,
    read_job_report,
    collect_rows,
    collect_sorted_tuples,
)


def compute_pairwise_auc(rows):
    positives, negatives = (
        np.array([row[-1] for row in rows if row[-2] == label]) for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("name", models.__all__)
def test_models_return_no_rows_for_empty_tables(spark, empty, name):
    assert getattr(models, name)(spark, empty).isEmpty()


def test_logistic_regression_matches_gradient_descent_optimum(spark):
    rng = np.random.default_rng(1)
    kind = rng.integers(3, size=400)
    size = rng.normal(size=400) * 3
    label = rng.random(400) < 1 / (1 + np.exp(6 - 2 * kind - size))
    design_matrix = np.column_stack([np.ones(400), size, np.eye(3)[kind]])
    weights = np.zeros(5)
    for _ in range(20_000):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        l2_gradient = PRIOR_PRECISION * np.append(0, weights[1:])
        weights += 0.002 * (design_matrix.T @ (label - probability) - l2_gradient)

    columns = {
        "id": range(400),
        "kind": kind.astype(str),
        "size": size,
        "label": label * 1,
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn(
        "blank", lit(None).cast("string")
    )
    fit = predict_probability(df, df, ["kind", "size", "blank"], "label", "chance")
    assert fit.converged
    assert [row[-1] for row in collect_sorted_tuples(fit.rows)] == pytest.approx(
        probability, abs=1e-6
    )


def test_log_loss_derivatives_are_aggregated_without_exploding_rows(spark):
    ids = np.arange(150_000)
    weights = np.array([0.3, -1.0, 0.5, 2.0])
    terms = [("0", "1D"), ("1 + id % 3", "1D"), ("1 + id % 2", "id % 7 / 7")]
    examples_df = spark.range(0, len(ids), 1, 2).selectExpr(
        "id", "int(id % 5 = 0) AS label"
    )
    aggregated_df = aggregate_log_loss(
        examples_df, [tuple(map(expr, term)) for term in terms], "label", weights
    )
    assert "Generate" not in get_query_plan(aggregated_df)

    one_hot, label = np.eye(4), ids % 5 == 0
    design_matrix = (
        one_hot[0]
        + one_hot[1 + ids % 3]
        + one_hot[1 + ids % 2] * (ids % 7 / 7)[:, None]
    )
    probability = 1 / (1 + np.exp(-design_matrix @ weights))
    expected_hessian = design_matrix.T @ (
        design_matrix * (probability * (1 - probability))[:, None]
    )
    _, _, losses, gradients, hessian_entries = zip(
        *collect_sorted_tuples(aggregated_df)
    )
    assert losses[0] == pytest.approx(
        -np.log(np.where(label, probability, 1 - probability)).sum()
    )
    assert gradients[:4] == pytest.approx(design_matrix.T @ (label - probability))
    assert hessian_entries == pytest.approx(expected_hessian[np.triu_indices(4)])


def test_late_delivery_model_avoids_label_leakage_and_handles_empty_training_set(
    spark, sample
):
    data = Dataset(spark, sample)

    def score_shipments(shipments_df, holdout_start=HOLDOUT_START):
        predictions = predict_late_deliveries(
            shipments_df, data.suppliers, data.warehouses, holdout_start
        )
        return predictions.rows.drop("late")

    is_held_out = (
        f"actual_delivery_date >= greatest(shipment_date, DATE '{HOLDOUT_START}')"
    )
    delayed_date = expr(f"actual_delivery_date + if({is_held_out}, 40, 0)")
    delayed_df = data.shipments.withColumn("actual_delivery_date", delayed_date)
    assert_tables_equal(score_shipments(delayed_df), score_shipments(data.shipments))
    assert set(
        collect_sorted_tuples(
            score_shipments(data.shipments, date(2020, 1, 1)), "late_probability"
        )
    ) == {(0.5,)}


@pytest.mark.parametrize("tables, least_auc", [("sample", 0.75), ("awkward", 0)])
def test_stockout_model_meets_minimum_holdout_auc(
    spark, request, tmp_path, tables, least_auc
):
    data_dir = request.getfixturevalue(tables)
    has_stockout = {
        (row["product_id"], row["warehouse_id"], row["date"]): (
            row["stockout_units"] or 0
        )
        > 0
        for row in run_sql_definition("daily_stock", data_dir)
    }
    last_labeled_date = max(day for *_, day in has_stockout) - timedelta(7)
    expected = [
        (
            *pair,
            day,
            int(
                any(has_stockout.get((*pair, day + timedelta(n))) for n in range(1, 8))
            ),
        )
        for *pair, day in has_stockout
        if HOLDOUT_START <= day <= last_labeled_date
    ]
    predictions = collect_sorted_tuples(
        models.stockout_risk_model(spark, data_dir, tmp_path)
    )
    assert [row[:4] for row in predictions] == sorted(expected)
    assert all(0 <= row[-1] <= 1 for row in predictions)
    assert compute_pairwise_auc(predictions) >= least_auc
    report = read_job_report(tmp_path, "stockout_risk_model")
    assert report["held_out_auc"] == pytest.approx(
        compute_pairwise_auc(predictions), abs=1e-12
    )
    assert report["converged"] and report["iterations"] > 1


def test_stockout_risk_does_not_use_future_data(spark, sample):
    daily_stock_df = read_stock_days(Dataset(spark, sample))
    quantity_columns = ("closing_stock", "demand_units", "stockout_units")
    altered_df = daily_stock_df.withColumns(
        {c: expr(f"if(date > '2026-09-01', 9, {c})") for c in quantity_columns}
    )
    before_df, after_df = (
        predict_stockouts(history_df)
        .rows.filter("date <= '2026-09-01'")
        .drop("stockout_next_week")
        for history_df in (daily_stock_df, altered_df)
    )
    assert_tables_equal(after_df, before_df)


def test_category_model_is_fit_on_training_rows_only(spark):
    catalog_df = spark.createDataFrame(
        [
            ("1", "green tea", "Food & Beverages"),
            ("2", "mild soap", "Personal Care"),
            ("10", "MILD Soap", "Household Care"),
            ("11", "GREEN TEA", "Unmapped"),
            ("12", "???", "Unmapped"),
        ],
        "barcode string, product_name string, category string",
    ).selectExpr("*", "barcode AS product_id", "'Unknown' AS brand")
    predictions = dict(
        collect_sorted_tuples(
            predict_categories(catalog_df), "product_id", "predicted_category"
        )
    )
    assert (predictions["10"], predictions["11"]) == (
        "Personal Care",
        "Food & Beverages",
    )
    assert predictions["12"] in ("Personal Care", "Food & Beverages")
    untrained_predictions_df = predict_categories(
        catalog_df.filter("length(barcode) = 2")
    )
    assert (
        collect_sorted_tuples(untrained_predictions_df, "predicted_category")
        == [(None,)] * 3
    )


def test_forecast_beats_naive_baseline_without_holdout_leakage(spark, sample, tmp_path):
    forecast_df = models.demand_forecast(spark, sample, tmp_path)
    rows = collect_rows(forecast_df)
    errors = [
        sum(abs(row[column] - row["actual_units"]) for row in rows)
        for column in ("forecast_units", "baseline_units")
    ]
    assert errors[0] < errors[1]
    assert list(read_job_report(tmp_path, "demand_forecast").values()) == pytest.approx(
        errors
    )

    data = Dataset(spark, sample)
    holdout_start = min(row["week_start"] for row in rows)
    altered_quantity = expr(f"quantity_sold * if(date >= '{holdout_start}', 3, 1)")
    altered_forecast_df = forecast_weeks(
        data.sales.withColumn("quantity_sold", altered_quantity), data.products
    )
    assert_tables_equal(
        altered_forecast_df.drop("actual_units"), forecast_df.drop("actual_units")
    )


def test_fit_factors_recovers_known_multipliers(spark):
    true_factors = [{"P": 7, "Q": 2}, {"A": 1, "B": 3}, {"N": 1}]
    true_factors += [{1: 1, 11: 2}, {0: 1, 1: 4}, {0: 1, 1: 5}]
    cells = [
        (
            *levels,
            2,
            2 * prod(factor[level] for factor, level in zip(true_factors, levels)),
        )
        for levels in product(*true_factors)
    ]
    cells_df = spark.createDataFrame(cells, [*FACTORS, "lines", "units"])
    fit = fit_factors(cells_df)
    expected = {
        (name, str(level)): multiplier
        for name, factor in zip(FACTORS, true_factors)
        for level, multiplier in factor.items()
    }
    assert fit.converged
    assert {
        row[:2]: row[4] for row in collect_sorted_tuples(fit.levels)
    } == pytest.approx(expected)


def test_fit_factors_converges_to_poisson_optimum_with_correlated_factors(spark):
    # Each product sells mostly in one store type, which makes their effects hard to separate.
    sales = [("P", "A", 5, 50), ("P", "B", 1, 35), ("Q", "A", 1, 3), ("Q", "B", 5, 40)]
    rows = [
        (product_id, store_type, "N", 1, 0, 0, line_count, units)
        for product_id, store_type, line_count, units in sales
    ]
    cells_df = spark.createDataFrame(rows, [*FACTORS, "lines", "units"]).coalesce(1)
    fit = fit_factors(cells_df)
    assert fit.converged and fit.passes > 5
    # With B's multiplier b, the 75 units sold in B must equal 85b / (5 + b) + 215b / (1 + 5b).
    b = max(np.roots([265, -790, -375]))
    multipliers = {row[1]: row[4] for row in collect_sorted_tuples(fit.levels)}
    expected = [b, 85 / (5 + b), 43 / (1 + 5 * b)]
    assert [multipliers[level] for level in "BPQ"] == pytest.approx(expected, rel=0.01)
