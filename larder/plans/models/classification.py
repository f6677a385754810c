"""Binary classification with logistic regression, and ROC AUC evaluation on holdout data."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    from_json,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from larder.operators.log_loss import Term, aggregate_log_loss
from larder.operators.ordering import with_running_totals
from larder.schema import DOUBLE, INT, TEXT

# Number of hash buckets for categorical features. Bounds the model size regardless of cardinality.
HASHED_FEATURES = 2**12

# Precision of the zero-mean weight prior (L2 penalty). Shrinks rare levels; more data weakens it.
PRIOR_PRECISION = 10.0

# The fit has converged when a Newton step moves no weight by more than this.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Predictions:
    """Scored rows, the number of training iterations, and whether the fit converged."""

    rows: DataFrame
    iterations: int
    converged: bool


def predict_probability(
    training: DataFrame,
    scoring: DataFrame,
    features: Sequence[str],
    label_col: str,
    probability_col: str,
    hashed_features: int = HASHED_FEATURES,
) -> Predictions:
    """Fit a logistic regression on ``training`` and apply it to ``scoring``.

    The feature columns are replaced by ``probability_col``, the probability that the label is 1.
    String features are categorical, numeric features should be roughly unit scale, and nulls
    contribute nothing. If either class is missing from ``training``, every row gets the smoothed
    base rate.
    """
    row_count, positives = training.selectExpr(
        "count(*)", f"count_if({label_col} = 1)"
    ).first()
    if positives in (0, row_count):
        base_rate = lit((positives + 1) / (row_count + 2))
        return Predictions(
            scoring.withColumn(probability_col, base_rate).drop(*features),
            0,
            converged=True,
        )

    terms = _build_feature_terms(training, features, hashed_features)
    initial_weights = np.zeros(1 + len(features) + hashed_features)
    initial_weights[0] = np.log(positives / (row_count - positives))
    weights, iterations, converged = _fit(training, terms, label_col, initial_weights)
    # Round for reproducibility: the last digits depend on task completion order.
    probability = F.round(_sigmoid(_log_odds(terms, weights)), 6)
    return Predictions(
        scoring.withColumn(probability_col, probability).drop(*features),
        iterations,
        converged,
    )


def _build_feature_terms(
    df: DataFrame, features: Sequence[str], hashed_features: int
) -> list[Term]:
    """Return a (weight index, value) pair for the intercept, at index 0, and for each feature."""
    types = dict(df.dtypes)
    terms = [(lit(0), lit(1))]
    for index, name in enumerate(features, start=1):
        if types[name] == TEXT:
            bucket = pmod(xxhash64(lit(name), name), lit(hashed_features))
            terms.append((1 + len(features) + bucket, isnotnull(name)))
        else:
            terms.append((lit(index), coalesce(name, lit(0))))
    return [(index.cast(INT), value.cast(DOUBLE)) for index, value in terms]


def _log_odds(terms: Sequence[Term], weights: np.ndarray) -> Column:
    weight_array = from_json(lit(json.dumps(weights.tolist())), "array<double>")
    return sum((weight_array[index] * value for index, value in terms), lit(0.0))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit(
    examples: DataFrame, terms: Sequence[Term], label_col: str, weights: np.ndarray
) -> tuple[np.ndarray, int, bool]:
    """Fit the weights with Newton's method, halving any step that increases the loss.

    This takes a tenth of the passes of a gradient method and ends close enough to the unique
    optimum to be reproducible. It reports non-convergence only when halving shrinks the step to
    within ``TOLERANCE``.
    """
    precision = np.append(0, np.full(len(weights) - 1, PRIOR_PRECISION))
    best_loss, step = np.inf, np.zeros(len(weights))
    for iteration in count(1):
        candidate = weights + step
        loss, indices, neg_gradient, hessian = _derivatives(
            aggregate_log_loss(examples, terms, label_col, candidate)
        )
        loss += precision @ candidate**2 / 2
        is_better = loss <= best_loss * (1 + 1e-12)
        if is_better:
            weights, best_loss = candidate, loss
            penalised_neg_gradient = neg_gradient - (precision * weights)[indices]
            step[indices] = np.linalg.solve(
                hessian + np.diag(precision[indices]), penalised_neg_gradient
            )
        else:
            step /= 2
        if not np.abs(step).max() > TOLERANCE:
            return weights + step, iteration, bool(is_better)


def _derivatives(
    aggregates: DataFrame,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss, the active weight indices, and their negative gradient and Hessian."""
    entries = aggregates.toArrow().sort_by(
        [("row", "ascending"), ("column", "ascending")]
    )
    rows, columns, losses, neg_gradients, hessian_values = (
        column.to_numpy() for column in entries.columns
    )
    indices = columns[rows == 0]
    hessian = np.zeros((len(indices), len(indices)))
    rows, columns = np.searchsorted(indices, [rows, columns])
    hessian[rows, columns] = hessian[columns, rows] = hessian_values
    return losses[0], indices, neg_gradients[: len(indices)], hessian


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is missing."""
    scores = scored.groupBy(probability_col).agg(
        expr(f"double(count_if({label_col} = 1)) AS positives"),
        expr(f"double(count_if({label_col} = 0)) AS negatives"),
        lit(0).alias("everything"),
    )
    ranked = with_running_totals(
        scores, ["everything"], [probability_col], {"not_above": "negatives"}
    )
    u_statistic_sql = "sum(positives * (not_above - negatives / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic_sql}, sum(positives) * sum(negatives))"
    ).first()[0]
