"""Globally ordered word shingle sets, and a prefix filter that finds near-duplicate candidates.

Shingles are 59-bit hashes. They are sorted by ascending frequency, so two similar sets must overlap
in their first shingles, their *prefixes*, while boilerplate sorts last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from larder.llm.arrays import (
    Rows,
    to_byte_rows,
    mix64,
    make_struct_array,
    rolling_hashes,
    hash_words,
)
from larder.llm.documents import ROW_KEY, row_key, text_or_empty, with_struct_fields
from larder.llm.key_filter import KeyFilter
from larder.llm.workers import (
    broadcast,
    map_chunks,
    get_shuffle_partitions,
    chunked_arrow_udf,
)
from larder.operators.frames import first_row_per_key
from larder.runtime import checkpoint

SKETCH_CELLS = 2**21
POSTINGS_PER_BUCKET = 2**20
MIN_HASHES = 4

_SKETCH_SLICES = 256
_HASH_BITS = 59
_MAX_MISSING = 255
# The low bits of a tag store the log of the set size, quantized to _SIZE_STEPS steps per unit.
_SIZE_MASK, _SIZE_STEPS = 0xFFF, 128
_POSTING = np.dtype([("shingle", "<u4"), ("lacking", "u1"), ("tag", "<i8")])


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity of a match in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage from 51 to 100"
            )

    def least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def witnesses(self, size: int) -> int:
        """Return how many shingles shared with any matching set the prefix must contain."""
        return 2 + size // 20

    def prefix_length(self, size: int) -> int:
        return min(size - self.least_overlap(size) + self.witnesses(size), size)


def build_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles, with any frequency level in the high bits."""
    words = hash_words(to_byte_rows(pc.ascii_lower(texts)))
    padding = np.maximum(width - words.sizes, 0) * (words.sizes > 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    shingles = (mix64(rolling_hashes(padded, width)) >> (64 - _HASH_BITS)).view(
        np.int64
    )
    if levels is not None:
        shingles |= (
            levels.take(shingles & (SKETCH_CELLS - 1)).astype(np.int64) << _HASH_BITS
        )

    sets, start = [], 0
    for size in (words.sizes + padding).tolist():
        ordered = np.sort(shingles[start : start + max(size - width + 1, 0)])
        duplicates = (ordered[1:] == ordered[:-1]).nonzero()[0]
        sets.append(np.delete(ordered, duplicates) if len(duplicates) else ordered)
        start += size
    return sets


def prefilter_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of each document's shingle set, and the distinct candidate sets.

    The summaries have ``doc_id``, the row key, ``size`` and a 128-bit ``set_id``. The candidates
    have a ``node`` id, ``set_id``, ``size``, ``prefix``, ``witnesses``, a few ``min_hashes``, and
    ``commonness``, the mean frequency level of the prefix. The full set is stored as compressed
    text in ``packed``, which is a third of the size of its hashes.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        row_key().alias(ROW_KEY),
        text_or_empty().alias("text"),
    )
    counts = _build_count_sketch(texts, similarity.width)
    levels = broadcast(_frequency_levels(counts))
    candidate_tags = checkpoint(
        _find_candidate_tags(texts, similarity, levels, int(counts.sum()))
    )
    tag_filter = broadcast(KeyFilter.of(candidate_tags, "tag"))

    def summarize_sets(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for chunk in chunks:
            sets = build_shingle_sets(chunk["text"], similarity.width, levels.value)
            tags = _compute_set_tags(sets)
            sizes = np.array(list(map(len, sets)))
            flagged = zip(
                to_byte_rows(chunk["text"]).each(), tag_filter.value.may_contain(tags)
            )
            compressed = [
                compress(text) if is_candidate else None
                for text, is_candidate in flagged
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    ROW_KEY: chunk[ROW_KEY],
                    "size": sizes,
                    "set_id": list(map(xxhash.xxh3_128_digest, sets)),
                    "tag": tags,
                    "packed": pa.array(compressed, pa.binary()),
                }
            )

    def compute_signatures(compressed: pa.Array) -> pa.StructArray:
        sets = _unpack_sets(compressed, similarity.width, levels.value)
        prefixes = [
            shingles[: similarity.prefix_length(len(shingles))] for shingles in sets
        ]
        min_hashes = [
            np.sort(shingles % 2**_HASH_BITS)[:MIN_HASHES] for shingles in sets
        ]
        return make_struct_array(
            prefix=pa.array(prefixes, pa.list_(pa.int64())),
            min_hashes=pa.array(min_hashes, pa.list_(pa.int64())),
            witnesses=[similarity.witnesses(len(shingles)) for shingles in sets],
            commonness=[np.mean(prefix >> _HASH_BITS) for prefix in prefixes],
        )

    schema = f"doc_id long, {ROW_KEY} binary, size long, set_id binary, tag long, packed binary"
    summaries = checkpoint(map_chunks(texts, summarize_sets, schema))
    packed_sets = summaries.filter("packed IS NOT NULL AND size > 0").drop(
        "doc_id", ROW_KEY
    )
    candidates = (
        first_row_per_key(packed_sets, ["set_id"], "size")
        .join(candidate_tags, "tag", "left_semi")
        .drop("tag")
    )
    fields = (
        "prefix array<long>, min_hashes array<long>, witnesses long, commonness double"
    )
    sets = with_struct_fields(
        candidates, chunked_arrow_udf(compute_signatures, fields)("packed")
    )
    nodes = sets.withColumn("node", monotonically_increasing_id())
    return summaries.drop("tag", "packed"), checkpoint(nodes)


def meets_jaccard_threshold(
    left_col: str, right_col: str, similarity: SimilarityConfig
) -> Column:
    """Check whether the full sets in two ``packed`` columns meet the Jaccard threshold."""

    def is_similar(*columns: pa.Array) -> pa.Array:
        pairs = list(
            zip(*(_unpack_sets(column, similarity.width) for column in columns))
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union_sizes = np.array([sum(map(len, pair)) for pair in pairs]) - overlaps
        return pa.array(100 * overlaps >= similarity.percent * union_sizes)

    return chunked_arrow_udf(is_similar, "boolean")(left_col, right_col)


def _unpack_sets(
    compressed: pa.Array, width: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    encoded = compressed.dictionary_encode()
    texts = map(zstandard.ZstdDecompressor().decompress, encoded.dictionary.to_pylist())
    sets = build_shingle_sets(pa.array(texts, pa.large_string()), width, levels)
    return [sets[index] for index in encoded.indices.to_numpy()]


def _compute_set_tags(sets: list[np.ndarray]) -> np.ndarray:
    """Compute each set's prefilter tag, a 64-bit hash that also encodes its approximate size."""
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, sets)), np.uint64).view(
        np.int64
    )
    log_sizes = np.log([max(len(shingles), 1) for shingles in sets]) * _SIZE_STEPS
    return hashes & ~_SIZE_MASK | log_sizes.astype(np.int64)


def _build_count_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """Count the shingles of all sets that hash to each cell of a fixed-size sketch."""

    def serialize_slices(counts: np.ndarray) -> pa.RecordBatch:
        slices = counts.reshape(_SKETCH_SLICES, -1)
        slice_ids = np.flatnonzero(slices.any(axis=1))
        compressed = [
            zstandard.compress(slices[slice_id].tobytes(), 1) for slice_id in slice_ids
        ]
        return pa.record_batch(
            {"slice": slice_ids, "counts": pa.array(compressed, pa.binary())}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        slices = np.zeros((_SKETCH_SLICES, SKETCH_CELLS // _SKETCH_SLICES), np.int64)
        for batch in batches:
            for slice_id, compressed in zip(*batch.to_pydict().values()):
                slices[slice_id] += np.frombuffer(
                    zstandard.decompress(compressed), np.int64
                )
        return slices.ravel()

    def count_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_CELLS, np.int64)
        for chunk in chunks:
            shingles = np.concatenate(build_shingle_sets(chunk["text"], width))
            np.add.at(counts, shingles & (SKETCH_CELLS - 1), 1)
        yield serialize_slices(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_slices(sum_slices(batches))

    schema = "slice long, counts binary"
    partial_counts = map_chunks(texts.select("text"), count_shingles, schema)
    return sum_slices(
        partial_counts.repartition("slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )


def _frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Map cell counts to log-scale levels: 0 for only rare shingles, plus 1 for each doubling."""
    median = np.median(counts)
    excess = np.maximum(counts - median, 0) / (4 * math.sqrt(median) + 8)
    return np.minimum(np.log2(1 + excess), 15).astype(np.uint8)


def _find_candidate_tags(
    texts: DataFrame,
    similarity: SimilarityConfig,
    levels: Broadcast,
    total_shingles: int,
) -> DataFrame:
    """Return the tags of sets whose prefix overlaps other prefixes enough to allow a match.

    Nearly all shingles occur in only one set, so they are shuffled as packed 13-byte postings, and
    most sets are pruned here. Frequent shingles count as shared without being shuffled, which
    avoids hot buckets. A posting's ``lacking`` field is the number of additional shared shingles
    its set needs. A set that needs none still emits its rare shingles, which a matching set may
    need, and its tag in case it has no rare shingles.
    """
    estimated_postings = total_shingles * similarity.prefix_length(100) // 100
    min_buckets = min(
        4 * get_shuffle_partitions(texts.sparkSession), 1 + estimated_postings // 2**12
    )
    num_buckets = max(estimated_postings // POSTINGS_PER_BUCKET, min_buckets)

    def build_postings(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = build_shingle_sets(chunk["text"], similarity.width, levels.value)
        tags = _compute_set_tags(sets)
        emitted = []
        missing_counts = []
        for row, shingle_set in enumerate(sets):
            prefix = shingle_set[: similarity.prefix_length(len(shingle_set))]
            rare = prefix[: prefix.searchsorted(1 << _HASH_BITS)]
            required = similarity.witnesses(similarity.least_overlap(len(shingle_set)))
            missing_counts.append(
                min(max(required - len(prefix) + len(rare), 0), _MAX_MISSING)
            )
            emitted.append(rare if missing_counts[-1] else np.append(rare, tags[row]))
        unique_rows = np.unique(tags, return_index=True)[1]
        sizes = [len(emitted[row]) for row in unique_rows]
        shingles = np.concatenate([emitted[row] for row in unique_rows])
        postings = np.empty(len(shingles), _POSTING)
        postings["shingle"], bucket_ids = np.divmod(shingles, num_buckets)
        postings["lacking"] = np.repeat(np.take(missing_counts, unique_rows), sizes)
        postings["tag"] = np.repeat(tags[unique_rows], sizes)
        return postings, bucket_ids

    def pack_postings(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        postings, bucket_ids = map(np.concatenate, zip(*buffer))
        unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        blocks = Rows.of_sizes(
            postings.take(np.argsort(bucket_ids, kind="stable")), sizes
        )
        return pa.record_batch(
            {"bucket": unique_buckets, "postings": blocks.to_binary()}
        )

    def emit_postings(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks:
            buffer.append(build_postings(chunk))
            if sum(len(bucket_ids) for _, bucket_ids in buffer) >= POSTINGS_PER_BUCKET:
                yield pack_postings(buffer)
                buffer = []
        if buffer:
            yield pack_postings(buffer)

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        return _filter_shared_postings(bucket, similarity)

    return (
        map_chunks(texts.select("text"), emit_postings, "bucket long, postings binary")
        .groupBy("bucket")
        .applyInArrow(filter_bucket, "tag long, lacking long")
        .groupBy("tag")
        .agg((count("*") >= F.min("lacking")).alias("is_suspect"))
        .filter("is_suspect")
        .select("tag")
    )


def _filter_shared_postings(bucket: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Keep postings shared with another set of compatible size, or whose ``lacking`` is 0."""
    postings = to_byte_rows(bucket["postings"].combine_chunks(), _POSTING).values
    # Sort by shingle, then size, so the sets closest in size are adjacent in each posting list.
    sort_keys = (
        postings["shingle"].astype(np.int64) << 16 | postings["tag"] & _SIZE_MASK
    )
    order = np.argsort(sort_keys)
    postings = postings.take(order)
    is_compatible = (
        np.diff(sort_keys[order])
        <= math.log(100 / similarity.percent) * _SIZE_STEPS + 1
    )
    matches_next = is_compatible & (np.diff(postings["tag"]) != 0)
    is_shared = np.append(matches_next, False) | np.append(False, matches_next)
    candidates = postings[is_shared | (postings["lacking"] == 0)]
    return pa.table(
        {field: candidates[field].astype(np.int64) for field in ("tag", "lacking")}
    )
