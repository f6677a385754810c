"""Train the attention model on a whole corpus and score every document with it.

Training is one epoch of local gradient descent with parameter averaging (McDonald, Hall and Mann,
2010). The training documents are split across a few rounds. In each round, every task starts from
the same weights and trains on its own partition, and Spark averages the results weighted by token
count. An embedding is averaged over the tasks that updated it, and only those tasks emit it.
Tasks are stateless, so a failed task can simply be retried.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from larder.llm.arrays import Rows, to_byte_rows, make_struct_array
from larder.llm.attention import AttentionModel, ModelShape, Vocabulary
from larder.llm.documents import unused_column_name, text_or_empty, with_struct_fields
from larder.llm.subwords import SharedTokenizer, load_tokenizer_definition
from larder.llm.workers import broadcast, map_chunks, chunked_arrow_udf
from larder.runtime import checkpoint

# (percentage of training documents, learning rate) for each round. The first rounds are short, so
# that tasks share a roughly converged model before they train for long without synchronizing.
TRAINING_SCHEDULE = ((3, 0.02), (12, 0.02), (35, 0.01), (50, 0.004))


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    shape: ModelShape = ModelShape(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Train on every token of the rows where ``train_filter`` is true, and score all rows.

    ``text`` is replaced by ``n_subwords`` and ``score``: its token count, including one
    end-of-sequence (EOS) token, and the log10 probability of those tokens. A null or empty text is
    just the EOS token. Duplicate rows count as often as they occur, ``doc_id`` may be null, and
    without training rows the model stays untrained.
    """
    tokenizer = SharedTokenizer(load_tokenizer_definition(tokenizer_path))
    ids_col = unused_column_name(documents, "_ids")
    percentile_col = unused_column_name(documents, "_draw")
    percentile = when(train_filter, pmod(xxhash64("doc_id", "text"), lit(100)))
    tokenized = checkpoint(
        documents.withColumns(
            {ids_col: subword_ids("text", tokenizer), percentile_col: percentile}
        ).drop("text")
    )
    train_df = (
        tokenized.select(percentile_col, ids_col).toDF("percentile", "ids").dropna()
    )
    model = train_model(train_df, tokenizer.size, shape)
    return with_struct_fields(tokenized, log_probability(ids_col, model)).drop(
        ids_col, percentile_col
    )


def subword_ids(text: Column | str, tokenizer: SharedTokenizer) -> Column:
    """Tokenize text into a binary column of 16- or 32-bit ids, depending on vocabulary size."""
    id_dtype = _id_dtype(tokenizer.size)
    tokenizer_bc = broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer_bc.value.encoder.encode(texts)
        return Rows(ids.astype(id_dtype), offsets).to_binary()

    return chunked_arrow_udf(encode, "binary")(text_or_empty(text))


def train_model(
    train_df: DataFrame, vocab_size: int, shape: ModelShape
) -> AttentionModel:
    """Train on the ``ids`` of all rows, assigned to rounds by ``percentile`` (0 to 99)."""
    shape = shape.for_ids(vocab_size + 1)
    vocabulary = Vocabulary.of(_count_ids(train_df, vocab_size), shape)
    model = AttentionModel(shape, vocabulary, shape.initial_weights())
    start_pct = 0
    for round_pct, learning_rate in TRAINING_SCHEDULE:
        round_df = train_df.filter(
            col("percentile").between(start_pct, start_pct + round_pct - 1)
        )
        model = _train_round(round_df, model, learning_rate)
        start_pct = start_pct + round_pct
    return model


def log_probability(ids: Column | str, model: AttentionModel) -> Column:
    """Return a struct of ``n_subwords`` and ``score`` for a column of :func:`subword_ids`."""
    model_bc = broadcast(model)

    def score(encoded: pa.Array) -> pa.StructArray:
        documents = to_byte_rows(encoded, _id_dtype(model_bc.value.vocabulary.end))
        scores = model_bc.value.log10_probabilities(documents)
        return make_struct_array(n_subwords=documents.sizes + 1, score=scores)

    return chunked_arrow_udf(score, "n_subwords long, score double")(ids)


def _id_dtype(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 2**16 else "<u4"


def _count_ids(train_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id. The last entry is the EOS count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                to_byte_rows(batch["ids"], _id_dtype(vocab_size)).values,
                None,
                vocab_size + 1,
            )
            counts[vocab_size] += len(batch)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_chunks(
        train_df.select("ids"), count_partition, "id long, uses long"
    )
    ids, totals = partial_counts.groupBy("id").sum("uses").toArrow().columns
    return np.bincount(ids.to_numpy(), totals.to_numpy(), vocab_size + 1)


def _to_padded_matrix(weights: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-padded copy of the weights, reshaped so that each embedding is one row."""
    return np.pad(weights, (0, -len(weights) % width)).reshape(-1, width)


def _train_round(
    train_df: DataFrame, model: AttentionModel, learning_rate: float
) -> AttentionModel:
    model_bc = broadcast(model)
    id_dtype = _id_dtype(model.vocabulary.end)
    width = model.shape.width
    weight_cols = [f"weight_{i}" for i in range(width)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (to_byte_rows(batch["ids"], id_dtype) for batch in batches)
        weights, n_tokens = model_bc.value.trained_on(documents, learning_rate)
        if n_tokens:
            updated_rows = np.flatnonzero(
                _to_padded_matrix(weights != model_bc.value.weights, width).any(axis=1)
            )
            columns = [updated_rows, np.full(len(updated_rows), float(n_tokens))]
            columns += list(_to_padded_matrix(weights, width)[updated_rows].T)
            yield pa.record_batch(columns, ["number", "tokens", *weight_cols])

    schema = ", ".join(
        ["number long", "tokens double", *(f"{name} float" for name in weight_cols)]
    )
    averaged = (
        map_chunks(train_df.select("ids"), train_partition, schema)
        .groupBy("number")
        .agg(
            *(
                expr(f"float(sum({name} * tokens) / sum(tokens)) AS {name}")
                for name in weight_cols
            )
        )
        .toArrow()
    )
    weight_matrix = _to_padded_matrix(model.weights, width)
    for i, name in enumerate(weight_cols):
        weight_matrix[averaged["number"].to_numpy(), i] = averaged[name].to_numpy()
    return replace(model, weights=weight_matrix.ravel()[: len(model.weights)])
