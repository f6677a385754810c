"""Finding documents that contain benchmark items, even in pieces or in another order.

A *seed* is a run of ``min_match`` words. Every tile consists of seeds that a document shares with
an item, so a document is first reduced to its *excerpt*: the words in seeds that a Bloom filter of
the benchmark lets through. A join on the seeds names the items that an excerpt could cover well
enough, and greedy string tiling measures those. The benchmark is never broadcast or collected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    md5,
    posexplode,
    row_number,
    sort_array,
    struct,
    unhex,
)

from larder.llm.arrays import (
    Rows,
    to_byte_rows,
    to_normalized_bytes,
    make_struct_array,
    rolling_hashes,
    hash_words,
)
from larder.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    unused_column_name,
    text_or_empty,
    join_on_row_key,
)
from larder.llm.joins import join_aggregate
from larder.llm.key_filter import KeyFilter
from larder.llm.tiling import greedy_string_tiling
from larder.llm.workers import broadcast, map_chunks, chunked_arrow_udf
from larder.runtime import checkpoint

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Placeholder for a run of words omitted from an excerpt.
_GAP_TOKEN = 0


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the items whose coverage reaches ``min_coverage``.

    Words are case-insensitive runs of letters and digits. Coverage is the fraction of an item's
    words in tiles of at least ``min_match`` words. Each leak has an ``item_id``, ``coverage`` and
    ``n_tiles``. Leaks are sorted by descending coverage, then ascending id.

    Null and empty texts are never flagged. Items with fewer than ``min_match`` words are too short
    to indicate contamination and never match. Items with identical words are deduplicated, keeping
    the smallest id. Every document row gets its own result, even if its id is null or duplicated.
    """
    leaks = _leaks(documents, benchmark, min_match, min_coverage)
    return (
        join_on_row_key(documents, leaks)
        .withColumn("contaminated", col("leaks").isNotNull())
        .withColumn("leaks", coalesce("leaks", array()))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    leaks_col = unused_column_name(documents, "_leaks")
    leaks = _leaks(documents, benchmark, min_match, min_coverage).withColumnRenamed(
        "leaks", leaks_col
    )
    return (
        join_on_row_key(documents, leaks)
        .filter(col(leaks_col).isNull())
        .drop(leaks_col)
    )


def _leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = checkpoint(_prepare_benchmark_items(benchmark, min_match))
    item_seeds = items.select(
        "item", "n_words", posexplode("seeds").alias("place", "seed")
    )
    excerpts = checkpoint(
        _extract_excerpts(documents, KeyFilter.of(item_seeds, "seed"), min_match)
    )
    # Deduplicate excerpts so that repeated passages are tiled only once.
    unique_excerpts = checkpoint(excerpts.drop(ROW_KEY).dropDuplicates(["excerpt"]))

    # Each matched seed covers at most min_match additional words.
    coverage_upper_bound = (
        min_match * (count("*") + first("unjoined")) / first("n_words")
    )
    candidates = (
        unique_excerpts.select("excerpt", explode("seeds").alias("seed"))
        .join(_select_join_seeds(item_seeds, min_match, min_coverage), "seed")
        .groupBy("excerpt", "item")
        .agg(coverage_upper_bound.alias("most_covered"))
        .filter(col("most_covered") >= min_coverage)
    )
    tiling_udf = chunked_arrow_udf(
        partial(_compute_tile_coverage, min_match), "covered long, n_tiles long"
    )
    coverage = col("tiling.covered") / col("n_words")
    leak = struct("item_id", coverage.alias("coverage"), "tiling.n_tiles")
    sorted_leaks = sort_array(collect_list(struct(-coverage, leak.alias("leak"))))
    leaks = (
        candidates.join(
            unique_excerpts.select("excerpt", col("words").alias("found")), "excerpt"
        )
        .join(items, "item")
        .select(
            "excerpt",
            "item_id",
            "n_words",
            tiling_udf("found", "words").alias("tiling"),
        )
        .filter(coverage >= min_coverage)
        .groupBy("excerpt")
        .agg(sorted_leaks["leak"].alias("leaks"))
    )
    return (
        excerpts.join(checkpoint(leaks), "excerpt")
        .select(ROW_KEY, "leaks")
        .dropDuplicates([ROW_KEY])
    )


def _hash_normalized_words(texts: pa.Array) -> Rows:
    return hash_words(to_normalized_bytes(texts, digits=True))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.StructArray:
        words = _hash_normalized_words(texts)
        seeds = [
            rolling_hashes(item, min_match).view(np.int64) for item in words.each()
        ]
        return make_struct_array(
            words=words.to_binary(),
            n_words=words.sizes,
            seeds=pa.array(seeds, pa.list_(pa.int64())),
        )

    tokenize_udf = chunked_arrow_udf(
        tokenize, "words binary, n_words long, seeds array<long>"
    )
    return (
        benchmark.select("item_id", tokenize_udf(text_or_empty()).alias("parts"))
        .groupBy(unhex(md5("parts.words")).alias("item"))
        .agg(F.min("item_id").alias("item_id"), first("parts").alias("parts"))
        .select("item", "item_id", "parts.*")
    )


def _select_join_seeds(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys, counting each item's excluded seeds in ``unjoined``.

    A seed shared by many items would pair each of them with every document that contains it. To
    limit this fan-out, shared seeds are excluded, most frequent first, as long as the excluded
    seeds alone cannot reach ``min_coverage`` for the item.
    """
    seed_counts = item_seeds.groupBy("seed").agg(count("*").alias("uses"))
    item_window = Window.partitionBy("item")
    rank = row_number().over(item_window.orderBy(desc("uses"), "place"))
    is_excluded = (col("uses") > 1) & (rank * min_match / col("n_words") < min_coverage)
    return (
        join_aggregate(item_seeds, seed_counts, ["seed"])
        .withColumn("stays_out", is_excluded)
        .withColumn("unjoined", count_if("stays_out").over(item_window))
        .filter("NOT stays_out")
        .select("seed", "item", "n_words", "unjoined")
    )


def _extract_excerpts(
    documents: DataFrame, seed_filter: KeyFilter, min_match: int
) -> DataFrame:
    broadcast_filter = broadcast(seed_filter)

    def extract(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            words, bounds = _hash_normalized_words(chunk["text"])
            seeds = rolling_hashes(words, min_match)
            hits = np.flatnonzero(broadcast_filter.value.may_contain(seeds))
            hit_rows = np.searchsorted(bounds, hits, "right") - 1
            within_text = hits + min_match <= bounds[hit_rows + 1]
            rows, counts = np.unique(hit_rows[within_text], return_counts=True)
            matched_seeds, excerpts = [], []
            for starts in Rows.of_sizes(hits[within_text], counts).each():
                word_indices = np.unique(starts[:, None] + np.arange(min_match))
                gaps = np.flatnonzero(np.diff(word_indices) > 1) + 1
                excerpts.append(
                    np.insert(words[word_indices], gaps, _GAP_TOKEN).tobytes()
                )
                matched_seeds.append(np.unique(seeds[starts]).view(np.int64))
            yield pa.record_batch(
                {
                    ROW_KEY: chunk[ROW_KEY].take(rows),
                    "words": pa.array(excerpts, pa.binary()),
                    "seeds": pa.array(matched_seeds, pa.list_(pa.int64())),
                }
            )

    schema = f"{ROW_KEY} binary, words binary, seeds array<long>"
    excerpts = map_chunks(select_keyed_texts(documents), extract, schema)
    return excerpts.withColumn("excerpt", unhex(md5("words")))


def _compute_tile_coverage(
    min_match: int, excerpts: pa.Array, items: pa.Array
) -> pa.StructArray:
    tilings = [
        greedy_string_tiling(item.tolist(), excerpt.tolist(), min_match)
        for excerpt, item in zip(
            to_byte_rows(excerpts, "u8").each(), to_byte_rows(items, "u8").each()
        )
    ]
    return make_struct_array(
        covered=pa.array(
            [sum(tile.length for tile in tiles) for tiles in tilings], pa.int64()
        ),
        n_tiles=pa.array(map(len, tilings), pa.int64()),
    )
