"""A sparse, interpretable rule ensemble (Friedman and Popescu, 2008), scored as a Spark column.

Shallow gradient-boosted trees generate the candidate rules, one for the path to each node. A
logistic regression with an L1 (lasso) penalty then weights the rules, setting most weights to zero.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

CUTS_PER_FEATURE = 127
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.3
TOLERANCE = 1e-4

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Return whether each row meets all of a rule's conditions, given named arrays or a struct."""
    predicates = (
        features[feature] > threshold if above else features[feature] <= threshold
        for feature, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        trees: int,
        depth: int,
        penalty: float,
    ) -> "RuleEnsemble":
        """Fit an ensemble. Without both classes it has no rules and predicts the smoothed prior."""
        n_positive = labels.sum()
        prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        if n_positive in (0, len(labels)):
            return cls(prior, {})

        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            _boosted_paths(features, labels, prior, trees, depth), key=len
        ):
            rules_by_mask.setdefault(
                np.packbits(evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        if not rules:
            return cls(prior, {})
        design_matrix = np.column_stack(
            [evaluate_rule(rule, features) for rule in rules]
        )
        intercept, weights = lasso_logistic(design_matrix, labels, penalty)
        return cls(intercept, {rule: float(w) for rule, w in zip(rules, weights) if w})

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature struct, as a native Spark expression."""
        terms = [
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boosted_paths(
    features: Features, labels: np.ndarray, prior: float, trees: int, depth: int
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random half of the features, and yield the path to each node."""
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, CUTS_PER_FEATURE + 2)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)

    for _ in range(trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            node_bins = (
                {name: bins[name][rows] for name in sampled_features}
                if len(path) < depth
                else {}
            )
            split = _find_best_split(node_bins, residuals[rows], hessians[rows])
            if split is None:
                log_odds[rows] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, is_above = split
            values = features[name][rows]
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for above in (False, True):
                child_path = (*path, Condition(name, above, threshold))
                nodes.append((child_path, rows[is_above == above]))
                yield child_path


def _find_best_split(
    bins: Features, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[str, np.ndarray] | None:
    """Return the highest-gain split's feature and a mask of the rows above it, or None."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + TOLERANCE
    for name, bin_indices in bins.items():
        cum_counts, cum_residuals, cum_hessians = (
            np.bincount(bin_indices, weights).cumsum()
            for weights in (None, residuals, hessians)
        )
        gains = cum_residuals**2 / (cum_hessians + 1)
        gains += (cum_residuals[-1] - cum_residuals) ** 2 / (
            cum_hessians[-1] - cum_hessians + 1
        )
        gains[np.minimum(cum_counts, cum_counts[-1] - cum_counts) < MIN_LEAF_ROWS] = 0
        if gains.max() > best_gain:
            best_split = (name, bin_indices > gains.argmax())
            best_gain = gains.max()
    return best_split


def lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise the mean log loss plus ``penalty`` times the L1 norm of the weights.

    The columns of ``design_matrix`` are boolean. Runs coordinate descent with clipped Newton steps
    over the weights that violate the optimality (KKT) conditions, until none does.
    """
    _, unique_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    row_freqs = np.bincount(inverse) / len(labels)
    positive_freqs = np.bincount(inverse, labels) / len(labels)
    columns = np.vstack(
        [np.ones(len(unique_indices), bool), design_matrix[unique_indices].T]
    )
    nonzero_rows = [np.flatnonzero(column) for column in columns]
    matrix = columns.astype(np.float32)
    penalties = np.array([0.0, *[penalty] * design_matrix.shape[1]])
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(unique_indices))

    while True:
        neg_gradient = matrix @ (
            positive_freqs - row_freqs * _sigmoid(log_odds)
        ).astype(np.float32)
        violations = np.where(
            weights == 0,
            np.abs(neg_gradient) - penalties,
            np.abs(neg_gradient - penalties * np.sign(weights)),
        )
        if violations.max() <= TOLERANCE:
            return float(weights[0]), weights[1:]
        for column in np.argsort(-violations)[
            : np.count_nonzero(violations > TOLERANCE / 2)
        ]:
            rows = nonzero_rows[column]
            probs = _sigmoid(log_odds[rows])
            hessian = row_freqs[rows] @ (probs * (1 - probs)) + 1e-12
            numerator = (
                weights[column] * hessian
                + positive_freqs[rows].sum()
                - row_freqs[rows] @ probs
            )
            target_weight = (
                np.sign(numerator)
                * max(abs(numerator) - penalties[column], 0)
                / hessian
            )
            step = np.clip(target_weight - weights[column], -0.5, 0.5)
            weights[column] += step
            log_odds[rows] += step
