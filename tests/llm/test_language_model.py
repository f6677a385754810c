import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from larder.llm import attention, unigrams
from larder.llm.arrays import Rows
from larder.llm.attention import AttentionModel, ModelShape, Vocabulary
from larder.llm.documents import join_on_row_key
from larder.llm.language_model import score_documents, train_model
from larder.llm.unigrams import unigram_scores
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
)
from tests.support import collect_rows

TINY_SHAPE = ModelShape(context=4, width=8, hidden=12, classes=5, embeddings=7)
NUM_TOKEN_IDS = 9


@pytest.fixture
def model():
    weights = TINY_SHAPE.initial_weights().astype(float) * 2
    return AttentionModel(
        TINY_SHAPE,
        Vocabulary.of(np.arange(NUM_TOKEN_IDS + 1) ** 2, TINY_SHAPE),
        weights,
    )


def rows(*documents):
    return Rows.of_sizes(
        np.concatenate(documents).astype(int), list(map(len, documents))
    )


def reference_log_probability(model, token_ids):
    """Compute the log10 probability token by token, without windowing, masking or batching."""
    weights = TINY_SHAPE.views(model.weights)
    vocabulary = model.vocabulary
    context_size = TINY_SHAPE.context
    history = [vocabulary.end] * context_size
    total = 0
    for token in [*token_ids, vocabulary.end]:
        reversed_context = weights["embedding"][
            vocabulary.embedding[history[: -context_size - 1 : -1]]
        ]
        last_embedding = reversed_context[0]
        attention_weights = np.exp(
            reversed_context @ (last_embedding @ weights["query"])
            + weights["distance_bias"]
        )
        context_vector = attention_weights @ reversed_context / attention_weights.sum()
        hidden = np.tanh(
            last_embedding @ weights["from_token"]
            + context_vector @ weights["from_context"]
        )
        exp_logits = np.exp(hidden @ weights["output"])
        probabilities = (
            exp_logits[vocabulary.token_class]
            / exp_logits.sum()
            * np.exp(vocabulary.log_share)
        )
        assert probabilities.sum() == pytest.approx(1)
        total += math.log10(probabilities[token])
        history.append(token)
    return total


@pytest.mark.parametrize("batch_tokens", [4, 12, 2048])
def test_overlapping_windows_score_each_token_once_and_causally(
    model, monkeypatch, batch_tokens
):
    monkeypatch.setattr(attention, "BATCH_TOKENS", batch_tokens)
    documents = [
        np.random.default_rng(n).integers(NUM_TOKEN_IDS, size=n)
        for n in (0, 1, 4, 0, 5, 61, 3)
    ]
    expected = [reference_log_probability(model, token_ids) for token_ids in documents]
    assert model.log10_probabilities(rows(*documents)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    documents = rows(
        *(np.random.default_rng(n).integers(NUM_TOKEN_IDS, size=n) for n in (7, 18))
    )
    stream, loss_mask, _ = model._lay_out(documents)

    def compute_loss(delta):
        perturbed_model = replace(model, weights=model.weights + delta)
        return -perturbed_model.log10_probabilities(documents).sum() * math.log(10)

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(model.weights)) * 1e-6
    ]
    gradient = model._gradient(stream, loss_mask[TINY_SHAPE.context + 1 :])
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_sparse_gradient_omits_only_zeros(model):
    stream, loss_mask, _ = model._lay_out(rows([8, 4, 4, 6, 8]))
    used_embeddings = model._embeddings_read(stream)
    loss_mask = loss_mask[TINY_SHAPE.context + 1 :]
    dense_gradient = model._gradient(stream, loss_mask)
    assert len(used_embeddings) < TINY_SHAPE.embeddings
    assert model._gradient(stream, loss_mask, used_embeddings) == pytest.approx(
        dense_gradient[dense_gradient != 0]
    )


def test_distinguishes_rare_context_tokens(spark):
    # Two context tokens, rarer than 1,100 other IDs and each confined to one partition, predict
    # target tokens from two different classes.
    vocab_size = 1200
    context_ids = (1150, 1151)
    target_ids = (0, 1160)
    unseen_id = 1152
    common_ids = np.arange(1100)
    documents = [
        token_ids
        for pair in zip(context_ids, target_ids)
        for token_ids in [common_ids, pair] * 400
    ]
    encoded = [
        (n % 100, np.array(token_ids, "<u2").tobytes())
        for n, token_ids in enumerate(documents)
    ]
    encoded_rdd = spark.sparkContext.parallelize(encoded, 2)
    model = train_model(
        encoded_rdd.toDF("percentile long, ids binary"), vocab_size, ModelShape()
    )

    original_scores = model.log10_probabilities(rows(*zip(context_ids, target_ids)))
    swapped_scores = model.log10_probabilities(
        rows(*zip(context_ids[::-1], target_ids))
    )
    assert all(original_scores > swapped_scores + 1)
    assert len(set(model.vocabulary.embedding)) == vocab_size + 1
    updated_mask = model.shape.views(model.weights != model.shape.initial_weights())[
        "embedding"
    ]
    assert list(
        updated_mask[model.vocabulary.embedding[[*context_ids, unseen_id]]].any(axis=1)
    ) == [1, 1, 0]


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(1)
    shape = ModelShape(4, 8, 16, classes=5, embeddings=5)
    periodic_sequences = [np.tile(rng.integers(4, size=3), 30) for _ in range(6100)]
    untrained = AttentionModel(
        shape, Vocabulary.of(np.ones(5), shape), shape.initial_weights()
    )
    weights, num_tokens = untrained.trained_on(
        [rows(*periodic_sequences[100:])], rate=0.02
    )
    per_token_scores = (
        replace(untrained, weights=weights).log10_probabilities(
            rows(*periodic_sequences[:100])
        )
        / 91
    )
    assert num_tokens == 6000 * 91
    assert per_token_scores.mean() > math.log10(1 / 4) / 4


def test_holdout_text_scores_higher_than_shuffled_text(spark):
    sentences = [
        "the cat sat on the mat",
        "a dog ran to the park",
        "we like to read old books",
    ]
    rng = np.random.default_rng(2)
    texts = [" . ".join(rng.choice(sentences, 150)) for _ in range(300)]
    texts += [" ".join(rng.permutation(text.split())) for text in texts[280:]]
    scored_df = score_documents(make_corpus(spark, texts), col("doc_id") < 280)
    scores = [row["score"] for row in collect_sorted_by_id(scored_df)]
    assert all(
        shuffled < 4 * original < 0
        for original, shuffled in zip(scores[280:300], scores[300:])
    )


@pytest.mark.parametrize("learn_from", ["doc_id > 2", "false"])
def test_handles_edge_case_rows(spark, learn_from):
    scored_rows = collect_rows(
        score_documents(make_edge_case_corpus(spark), expr(learn_from))
    )
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(-math.inf < row["score"] < 0 for row in scored_rows)
    assert all(
        row[name] == "mine"
        for row in scored_rows
        for name in CONFLICTING_COLUMNS
        if name != "score"
    )
    assert [row["n_subwords"] for row in scored_rows if row["doc_id"] in (1, 2, 3)] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(("slots", "least_id"), [(2**21, 7), (4, 2), (4, 2**63 - 1)])
def test_unigram_scores_match_reference_at_any_table_size(
    spark, monkeypatch, slots, least_id
):
    monkeypatch.setattr(unigrams, "MAX_TABLE_SLOTS", slots)

    def tokenize(text):
        return [
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "end",
        ]

    training_texts = (
        text for doc_id, text in EDGE_CASE_ROWS if (doc_id or 0) >= least_id
    )
    counts = Counter(token for text in training_texts for token in tokenize(text))
    documents_df = make_edge_case_corpus(spark)
    scores_df = unigram_scores(documents_df, col("doc_id") >= least_id)
    for row in collect_edge_case_results(join_on_row_key(documents_df, scores_df)):
        frequencies = [counts[token] for token in tokenize(row["text"])]
        expected_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            counts.total(),
            pytest.approx(expected_score),
        )


def test_handles_empty_input(spark):
    assert score_documents(make_corpus(spark, []), lit(True)).collect() == []
    assert unigram_scores(make_corpus(spark, []), lit(True)).collect() == []
