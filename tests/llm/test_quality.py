import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from larder.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from larder.llm.rule_ensemble import RuleEnsemble, evaluate_rule, lasso_logistic
from larder.llm.text_statistics import STATISTICS, measure
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    words,
)


def example(number):
    """Generate a synthetic text. Every fourth text is deliberately corrupted in one of three ways."""
    clean_words = words(number, 30 + number % 170)
    if number % 4:
        return " ".join(clean_words) + "."
    return [
        " ".join(clean_words).upper(),
        "## ".join(clean_words),
        " ".join(clean_words[:6] * 20),
    ][number % 3]


@pytest.fixture(scope="module")
def documents(spark):
    return make_corpus(spark, map(example, range(600)))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(400).selectExpr("id AS doc_id", "int(id % 4 > 0) AS quality")


@pytest.fixture(scope="module")
def rules(documents, labels):
    return fit_quality_rules(documents, labels)


def test_text_statistics_match_hand_computed_values():
    text_stats, empty_stats = measure(
        pa.array(["Ab ab #1.\nAb ab #1.\nÉlan", ""])
    ).to_pylist()
    assert empty_stats == dict.fromkeys(STATISTICS, 0)
    assert text_stats == pytest.approx(
        {
            "words": 7,
            "word_length": 18 / 7,
            "words_per_line": 7 / 3,
            "upper_share": 3 / 12,
            "digit_share": 2 / 18,
            "stop_share": 2 / 18,
            "symbol_share": 2 / 18,
            "short_word_share": 6 / 7,
            "repeated_word_share": 4 / 7,
            "top_word_share": 4 / 7,
            "repeated_trigram_share": 1 / 5,
            "repeated_line_share": 1 / 3,
            "closed_line_share": 2 / 3,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design_matrix = rng.random((3000, 12)) < 0.4
    labels = (
        rng.random(3000)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[:, 0] + 2 * design_matrix[:, 1]))
    ) * 1.0
    intercept, weights = lasso_logistic(design_matrix, labels, penalty=0.01)
    gradient = (
        design_matrix.T
        @ (labels - 1 / (1 + np.exp(-intercept - design_matrix @ weights)))
        / 3000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([0.01, -0.01], abs=2e-4)
    assert np.abs(gradient[2:]).max() < 0.0102


def test_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(2).random((4, 2000))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.4)) * 1.0
    model = RuleEnsemble.fit(features, labels, trees=20, depth=3, penalty=0.002)
    log_odds = model.intercept + sum(
        w * evaluate_rule(rule, features) for rule, w in model.weights.items()
    )
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(struct("*"))
    )
    assert scores_df.toArrow()[0].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    assert ((log_odds > 0) == labels).mean() > 0.99
    assert len(model.weights) < 15 and " and " in str(model)


def test_drops_only_low_quality_holdout_documents(documents, rules):
    filtered_df = drop_low_quality(documents.filter("doc_id >= 400"), rules)
    assert filtered_df.columns == documents.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [
        n for n in range(400, 600) if n % 4
    ]


def test_fit_ignores_null_duplicate_and_unmatched_labels(
    spark, documents, labels, rules
):
    invalid_labels_df = spark.createDataFrame(
        [(None, 1), (450, None), (9999, 0)], "doc_id long, quality int"
    )
    assert (
        fit_quality_rules(
            documents.union(documents), labels.union(labels).union(invalid_labels_df)
        )
        == rules
    )


def test_fit_respects_max_training_rows(documents, labels):
    model = fit_quality_rules(
        documents, labels.filter("quality = 1"), max_training_rows=9
    )
    assert model == RuleEnsemble(pytest.approx(np.log(10)), {})


def test_handles_edge_case_rows(spark, rules):
    rows = collect_edge_case_results(
        score_quality(make_edge_case_corpus(spark), rules), "score"
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert (
        drop_low_quality(make_edge_case_corpus(spark), rules).columns
        == make_edge_case_corpus(spark).columns
    )


def test_score_defaults_to_one_half_without_training_data(spark, labels):
    rules = fit_quality_rules(make_corpus(spark, []), labels)
    assert score_quality(make_corpus(spark, ["any"]), rules).first().score == 0.5
    assert score_quality(make_corpus(spark, []), rules).collect() == []
