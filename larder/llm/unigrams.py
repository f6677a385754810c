"""Word unigram model with add-one (Laplace) smoothing, an exact baseline for other language models.

The vocabulary grows with the corpus, so it is never collected. Frequent words, which account for
most tokens and would skew a join, use a size-bounded broadcast hash table. The rest are joined.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by

from larder.llm.arrays import Rows, to_byte_rows, make_struct_array, hash_words
from larder.llm.documents import ROW_KEY, select_keyed_texts, text_or_empty
from larder.llm.workers import broadcast, map_chunks, chunked_arrow_udf
from larder.operators.frames import first_row_per_key
from larder.runtime import checkpoint

# Each slot takes 16 bytes.
MAX_TABLE_SLOTS = 2**21

_TOKENS_PER_BATCH = 2**22


def unigram_scores(documents: DataFrame, train_filter: Column) -> DataFrame:
    """Score each distinct row, by row key, with a model trained on rows matching ``train_filter``.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are
    identified by 64-bit hashes. A null or empty text has only the end token. Returns ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the sum of
    ``log10((count + 1) / (train_tokens + distinct tokens + 1))``.
    """
    vocabulary = checkpoint(_count_words(documents.filter(train_filter)))
    vocab_size, train_tokens, end_count = vocabulary.selectExpr(
        "count(*)", "nvl(sum(uses), 0)", "nvl(sum(uses) FILTER (WHERE word IS NULL), 0)"
    ).first()
    words = vocabulary.dropna()

    lookup_udf = _make_table_lookup(
        words, min(2 ** (2 * vocab_size).bit_length(), MAX_TABLE_SLOTS)
    )
    partial_scores = select_keyed_texts(documents).select(
        ROW_KEY, lookup_udf("text").alias("found")
    )
    partial_scores = checkpoint(
        first_row_per_key(
            partial_scores.select(ROW_KEY, "found.*"), [ROW_KEY], "n_words"
        )
    )
    rare_word_scores = (
        partial_scores.select(ROW_KEY, explode("missed").alias("word"))
        .join(words, "word")
        .selectExpr(
            ROW_KEY, "0L AS n_words", "1L AS n_known", "log10(uses + 1) AS log_counts"
        )
    )
    n_tokens = F.sum("n_words") + 1
    log_counts = F.sum("log_counts") + math.log10(end_count + 1)
    return (
        partial_scores.drop("missed")
        .unionByName(rare_word_scores)
        .groupBy(ROW_KEY)
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(end_count > 0)).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
    )


def _hash_tokens(texts: pa.Array) -> Rows:
    hashes, bounds = hash_words(to_byte_rows(pc.ascii_lower(texts)))
    return Rows(hashes.view(np.int64), bounds)


def _count_words(documents: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) of each ``word``. A null word represents the end token."""

    def aggregate_counts(buffer: list[Rows]) -> pa.RecordBatch:
        tokens = np.concatenate([rows.values for rows in buffer])
        words, counts = np.unique(tokens, return_counts=True)
        end_count = sum(len(rows.sizes) for rows in buffer)
        words_with_end = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        return pa.record_batch(
            {"word": words_with_end, "uses": np.append(counts, end_count)}
        )

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks:
            buffer.append(_hash_tokens(chunk["text"]))
            if sum(len(rows.values) for rows in buffer) >= _TOKENS_PER_BATCH:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = map_chunks(texts, count_partition, "word long, uses long")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _make_table_lookup(words: DataFrame, num_slots: int) -> Callable[..., Column]:
    """Build a UDF that scores text against a hash table of the most frequent word per slot."""
    top_words = (
        words.groupBy(col("word").bitwiseAND(num_slots - 1))
        .agg(max_by("word", "uses").alias("word"), F.max("uses").alias("uses"))
        .select("word", "uses")
        .toArrow()
    )
    table = np.zeros((num_slots, 2), np.int64)
    table[top_words["word"].to_numpy() & (num_slots - 1)] = np.column_stack(
        top_words.columns
    )
    broadcast_table = broadcast(table)

    def look_up_tokens(texts: pa.Array) -> pa.StructArray:
        tokens = _hash_tokens(texts)
        stored_hashes, counts = broadcast_table.value.take(
            tokens.values & (num_slots - 1), axis=0
        ).T
        is_hit = stored_hashes == tokens.values
        miss_indices = np.flatnonzero(~is_hit)
        missed_tokens = Rows(
            tokens.values[miss_indices], np.searchsorted(miss_indices, tokens.bounds)
        )
        log_counts = np.bincount(
            tokens.owners, np.log10(counts * is_hit + 1.0), len(texts)
        )
        return make_struct_array(
            n_words=tokens.sizes,
            n_known=tokens.sizes - missed_tokens.sizes,
            log_counts=log_counts.astype(float),
            missed=missed_tokens.to_lists(),
        )

    result_schema = "n_words long, n_known long, log_counts double, missed array<long>"
    return chunked_arrow_udf(look_up_tokens, result_schema)
