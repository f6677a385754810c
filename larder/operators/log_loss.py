"""Logistic regression log loss and its derivatives, summed over all examples.

Each task computes partial sums per pair of weights, one block at a time; Spark then merges them.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Pickle this module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A slot (index into the weight vector) and the feature value that multiplies that weight.
Term = tuple[Column, Column]

_ROWS_PER_BLOCK = 2**16
_PAIR_COLUMNS = ("row", "column")
_SUM_COLUMNS = ("loss", "slope", "curvature")


def aggregate_log_loss(
    examples: DataFrame, terms: Sequence[Term], label_col: str, weights: np.ndarray
) -> DataFrame:
    """Sum the loss and its derivatives per pair of co-occurring slots, with ``row`` <= ``column``.

    ``curvature`` is the Hessian entry for the two weights. The first term must be the intercept, in
    slot 0: row 0 holds the negative gradient in ``slope``, and cell (0, 0) the total ``loss``.
    """
    term_count = len(terms)
    features_df = examples.select(
        col(label_col).cast("double").alias("label"),
        *(slot.alias(f"slot_{n}") for n, (slot, _) in enumerate(terms)),
        *(value.alias(f"value_{n}") for n, (_, value) in enumerate(terms)),
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield _aggregate_block(block, term_count, weights)

    schema = "row long, column long, loss double, slope double, curvature double"
    partial_sums = features_df.filter("label IS NOT NULL").mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums.groupBy(*_PAIR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _aggregate_block(
    block: pa.Table, term_count: int, weights: np.ndarray
) -> pa.RecordBatch:
    label = block["label"].to_numpy()
    slots = [block[f"slot_{n}"].to_numpy().astype(np.int64) for n in range(term_count)]
    values = [block[f"value_{n}"].to_numpy() for n in range(term_count)]
    logit = sum(weights[slot] * value for slot, value in zip(slots, values))
    softplus = np.logaddexp(0, logit)
    prob = np.exp(logit - softplus)
    loss = softplus - label * logit
    residual = label - prob
    variance = prob * (1 - prob)

    partial_sums = []
    for i, j in combinations_with_replacement(range(term_count), 2):
        pairs = pa.array(slots[i] * len(weights) + slots[j]).dictionary_encode()
        pair_indices = pairs.indices.to_numpy()
        rows, columns = np.sort(
            np.divmod(pairs.dictionary.to_numpy(), len(weights)), axis=0
        )
        zeros = np.zeros(len(rows))
        losses = np.bincount(pair_indices, loss) if j == 0 else zeros
        neg_gradient = (
            np.bincount(pair_indices, residual * values[j]) if i == 0 else zeros
        )
        hessian = np.bincount(pair_indices, variance * values[i] * values[j])
        if i != j:
            # When two terms hash to the same slot, both (i, j) and (j, i) add to the diagonal.
            hessian[rows == columns] *= 2
        partial_sums.append((rows, columns, losses, neg_gradient, hessian))
    return pa.record_batch(
        list(map(np.concatenate, zip(*partial_sums))),
        names=[*_PAIR_COLUMNS, *_SUM_COLUMNS],
    )
