"""Pack documents into sequences of bounded length using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the bin packing is planned on the length histogram,
which has at most ``capacity`` entries regardless of corpus size. The plan is a list of packing
patterns, each with a repeat count. A piece is then assigned a position by its rank among pieces of
the same length. The result equals one best-two-fit run over the whole corpus, regardless of
partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import Rows, ragged_arange
from larder.llm.documents import text_or_empty
from larder.llm.subwords import SharedTokenizer, load_tokenizer_definition
from larder.llm.workers import broadcast, map_chunks, get_shuffle_partitions
from larder.runtime import checkpoint

CAPACITY = 4096
END_ID = 1

_SLOT_FIELDS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def pack_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as possible.

    ``eos_id`` is appended to every document, so a null or empty text is one token long. Only
    documents longer than a sequence are split, into full-length pieces and a remainder. Each row is
    treated as a separate document, even if its id is null or duplicated; other columns are ignored.

    Returns one row per piece: ``doc_id``, ``piece``, its ``start`` in the document, ``length``,
    ``ids`` (little-endian 32-bit), ``sequence_id`` and its ``offset`` in that sequence.
    """
    return assign_sequences(
        split_into_pieces(documents, capacity, eos_id, tokenizer_path), capacity
    )


def split_into_pieces(
    documents: DataFrame, capacity: int, eos_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.
    """
    tokenizer_bc = broadcast(SharedTokenizer(load_tokenizer_definition(tokenizer_path)))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = tokenizer_bc.value.encoder.encode(batch["text"])
            doc_lengths = encoded.sizes + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = ragged_arange(piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            ids = Rows.of_sizes(
                np.insert(encoded.values, encoded.bounds[1:], eos_id), piece_lengths
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": ids.to_binary(),
                }
            )

    return map_chunks(
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any DataFrame with a ``length`` column."""
    spark = pieces.sparkSession
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"the length of every piece must be between 1 and {capacity}")

    # One length may account for most pieces or tokens, so salt the ranking window to handle skew.
    loads = list(histogram.values()), [
        length * count for length, count in histogram.items()
    ]
    max_load_fraction = max(max(load) / sum(load) for load in loads) if histogram else 0
    n_buckets = 1 + int(4 * max_load_fraction * get_shuffle_partitions(spark))
    salted = pieces.select(
        struct("*").alias("row"),
        "length",
        pmod(xxhash64("*"), lit(n_buckets)).alias("lane"),
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", (cumulative_count - col("count")).alias("lane_start"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("row")
    ranked = (
        salted.withColumn("place", row_number().over(bucket_window) - 1)
        .join(bucket_offsets, ["length", "lane"])
        .select("row", (col("lane_start") + col("place")).alias("rank"))
    )

    # Safe to broadcast: the number of slots is bounded by capacity alone (see plan_best_two_fit).
    slot_array = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_FIELDS)
    )
    slots = F.broadcast(
        spark.createDataFrame(pa.table(list(slot_array.T), _SLOT_FIELDS))
    )
    join_condition = expr(
        "row.length = length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(slots, join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            expr("aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences that use it.

    A sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
    replaced by the best-fitting pair of unpacked pieces, if that leaves less free space. A pattern
    is repeated until too few pieces of one of its lengths remain, which happens only a few times
    per length.
    """
    unpacked_counts = np.zeros(capacity + 1, np.int64)
    unpacked_counts[list(histogram)] = list(histogram.values())
    while unpacked_counts.any():
        remaining, free_space, greedy = unpacked_counts.copy(), capacity, Counter()
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            greedy[length] = int(min(remaining[length], free_space // length))
            remaining[length] -= greedy[length]
            free_space -= greedy[length] * length

        shortest, pattern = min(greedy), greedy
        pair = _best_fit_pair(remaining, free_space + shortest)
        if sum(pair) > shortest:
            pattern = greedy - Counter([shortest]) + Counter(pair)

        surplus = {
            length: unpacked_counts[length] - count
            for length, count in (pattern | greedy).items()
        }
        repeats = 1 + int(
            min(surplus[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            unpacked_counts[length] -= repeats * count
        yield pattern, repeats


def _best_fit_pair(unpacked_counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum within ``free_space``, or ``()`` if no pair fits.

    Ties go to the pair whose lengths are closest.
    """
    lengths = np.flatnonzero(unpacked_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where(
        (longer > shorter) | (unpacked_counts[shorter] > 1), shorter + longer, 0
    )
    if not sums.any():
        return ()
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best_index]), int(shorter[best_index])


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield the rank range of its pieces and their placement."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
