"""Exact substring deduplication using a distributed merge sort of suffixes.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the position, among
its first ``reach`` bytes, where the hash of the following bytes is smallest. Equal windows have
their anchors at the same offset, so sorting only the suffixes at anchors still groups all equal
windows together.

Map tasks sort runs of these suffixes, range-partition them on sampled splitters and shuffle them
front-coded (Bingmann, Sanders and Schimek, 2020). Reduce tasks merge the runs of their range into
part of the sparse suffix array with its longest common prefix (LCP) lengths, and scan that for
duplicates.

A hot prefix, one too frequent for a single range, is excluded from the runs. Its windows are sorted
again with a shorter reach, which distinguishes them by a longer prefix. At reach 1 only equal
windows need to be colocated, and each run emits just one copy of those.
"""

import math
import zlib
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, length, rand, struct, when

from larder.llm.arrays import GOLDEN_GAMMA, sliding_uint64, make_struct_array
from larder.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    text_or_empty,
    with_struct_fields,
    join_on_row_key,
)
from larder.llm.suffix_runs import (
    Run,
    Suffix,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from larder.llm.workers import (
    broadcast,
    map_chunks,
    get_shuffle_partitions,
    chunked_arrow_udf,
)
from larder.operators.frames import union_all
from larder.runtime import checkpoint

MIN_LENGTH = 400
RUN_BYTES = 32 * 2**20
MAX_RANGES = 2**14
SAMPLES_PER_RANGE = 32

_TILE_WINDOWS = 2**16
_SUFFIX_OVERHEAD = 100
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# A message is a run (null key), a duplicate span (null content) or a segment to re-sort (null end).
_MESSAGE_SCHEMA = f"bucket int, {ROW_KEY} binary, start long, end long, content binary"
_ARROW_MESSAGE_TYPE = pa.struct(
    {
        "bucket": pa.int32(),
        ROW_KEY: pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "content": pa.binary(),
    }
)

Span = tuple[bytes, int, int]


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = 48 * 2**20
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Texts are treated as UTF-8 bytes. All occurrences are removed, including overlapping ones in the
    same document. Matches never cross documents and are computed on the original input. A reduce
    task merges about ``bucket_bytes`` of suffixes at a time.

    Adds ``removed``, the ``start`` and ``end`` of each maximal removed byte range, and ``kept``,
    the remaining bytes, which may contain partial characters. Null text is treated as empty.
    Identical rows count as duplicates like any others, and null ids do not affect the result.
    """
    spans = (
        find_duplicate_spans(documents, min_length, bucket_bytes)
        .groupBy(ROW_KEY)
        .agg(collect_list(struct("start", "end")).alias("removed"))
    )
    remove_udf = chunked_arrow_udf(_remove_spans, f"removed {_SPANS_TYPE}, kept binary")
    return with_struct_fields(
        join_on_row_key(documents, spans),
        remove_udf(text_or_empty().cast("binary"), "removed"),
    )


def find_duplicate_spans(
    documents: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans, by row key, that cover exactly the duplicate windows."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    stretches = select_keyed_texts(documents).selectExpr(
        ROW_KEY, "0L AS start", "binary(text) AS content"
    )
    anchoring = AnchorSampler(min_length, reach=min_length - min_length // 12)
    span_dfs = []
    while True:
        partitioner = _choose_ranges(stretches, anchoring, bucket_bytes)
        partitioner_bc = broadcast(partitioner)
        # Fix the row order so that a retried task produces the same runs as its first attempt.
        sorted_df = stretches.sortWithinPartitions(ROW_KEY, "start")
        messages = checkpoint(
            map_chunks(
                sorted_df,
                partial(_emit_sorted_runs, anchoring, partitioner_bc),
                _MESSAGE_SCHEMA,
            )
            .repartitionById(partitioner.buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(_make_bucket_merger(anchoring), _MESSAGE_SCHEMA)
        )
        span_dfs.append(
            messages.filter("content IS NULL").select(ROW_KEY, "start", "end")
        )
        if not partitioner.crowded:
            return union_all(span_dfs)
        stretches = messages.filter("content IS NOT NULL").select(
            ROW_KEY, "start", "content"
        )
        anchoring = AnchorSampler(min_length, max(anchoring.reach // 7, 1))


@dataclass(frozen=True)
class AnchorSampler:
    min_length: int
    reach: int

    @property
    def min_shared(self) -> int:
        """The minimum LCP length of the suffixes at the anchors of two equal windows."""
        return self.min_length - self.reach + 1

    def suffixes(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[Suffix]:
        """Yield one suffix per anchor, truncated to the windows that selected that anchor."""
        for chunk in chunks:
            for key, start, content in zip(*chunk.to_pydict().values()):
                for offset in range(
                    0, len(content) - self.min_length + 1, _TILE_WINDOWS
                ):
                    tile = content[
                        offset : offset + _TILE_WINDOWS + self.min_length - 1
                    ]
                    for window_start, anchor, end in self._anchors(tile):
                        position = start + offset + anchor
                        yield Suffix(
                            tile[anchor:end], tile[window_start:anchor], key, position
                        )

    def _anchors(self, tile: bytes) -> Iterator[tuple[int, int, int]]:
        """Return (first window start, anchor position, last window end) for each anchor."""
        ngrams = sliding_uint64(tile)[: len(tile) - self.min_shared + 1]
        if self.min_shared < 8:
            ngrams = ngrams & (256**self.min_shared - 1)
        minimizers = (ngrams * GOLDEN_GAMMA >> 32 << 32) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts = [0, *((minimizers[1:] != minimizers[:-1]).nonzero()[0] + 1).tolist()]
        ends = [start + self.min_length - 1 for start in starts[1:]] + [len(tile)]
        return zip(starts, (minimizers[starts] & 0xFFFFFFFF).tolist(), ends)


@dataclass(frozen=True)
class SuffixPartitioner:
    """Range partitioner for suffixes. With too few ranges, each is hash-split into ``lanes``."""

    splitters: Sequence[bytes] = ()
    lanes: int = 1
    crowded: frozenset[bytes] = frozenset()

    @property
    def buckets(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def bucket(self, prefix: bytes) -> int:
        return (
            bisect(self.splitters, prefix) * self.lanes
            + zlib.crc32(prefix) % self.lanes
        )

    def any_bucket(self, key: bytes, start: int) -> int:
        """Return a hash bucket for a message that passes through the reduce tasks unchanged."""
        return zlib.crc32(key, start) % self.buckets


def _choose_ranges(
    stretches: DataFrame, anchoring: AnchorSampler, bucket_bytes: int
) -> SuffixPartitioner:
    """Choose splitters from a bounded sample. They balance the load and never affect the result."""
    num_windows = length("content") - anchoring.min_length + 1
    expected_anchors = when(
        num_windows > 0, 1 + (num_windows - 1) * 2.0 / (anchoring.reach + 1)
    )
    estimated_suffixes = stretches.agg(F.sum(expected_anchors)).first()[0] or 0
    full_buckets = (
        estimated_suffixes * (anchoring.min_length + anchoring.reach / 2) / bucket_bytes
    )
    min_buckets = min(get_shuffle_partitions(stretches.sparkSession), 32 * full_buckets)
    num_buckets = math.ceil(max(full_buckets, min_buckets))
    if num_buckets <= 1:
        return SuffixPartitioner()

    num_ranges = min(num_buckets, MAX_RANGES)
    sample_size = num_ranges * SAMPLES_PER_RANGE
    # Take a few suffixes from each of many documents so that long documents do not bias the sample.
    row_interval = max(int(estimated_suffixes / sample_size / 128), 1)
    suffix_interval = max(int(estimated_suffixes / sample_size / row_interval), 1)

    def sample_prefixes(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            offset = zlib.crc32(chunk[ROW_KEY][0].as_py()) % suffix_interval
            sampled = islice(anchoring.suffixes([chunk]), offset, None, suffix_interval)
            prefixes = [suffix.text[: anchoring.min_shared] for suffix in sampled]
            yield pa.record_batch({"prefix": pa.array(prefixes, pa.binary())})

    sample_df = map_chunks(
        stretches.sample(1 / row_interval, seed=0), sample_prefixes, "prefix binary"
    )
    sample = sorted(
        sample_df.orderBy(rand(0)).limit(sample_size).toArrow()["prefix"].to_pylist()
    )
    per_range = max(math.ceil(len(sample) / num_ranges), 1)
    # A prefix is hot if it would fill a range by itself, unless ranges are well below capacity.
    hot_threshold = (
        max(per_range, len(sample) / full_buckets / 16)
        if anchoring.reach > 1
        else math.inf
    )
    hot_prefixes = frozenset(
        prefix for prefix, count in Counter(sample).items() if count > hot_threshold
    )
    regular_prefixes = [prefix for prefix in sample if prefix not in hot_prefixes]
    splitters = sorted(set(regular_prefixes[per_range::per_range]))
    return SuffixPartitioner(
        splitters, round(num_buckets / (len(splitters) + 1)), hot_prefixes
    )


def _emit_sorted_runs(
    anchoring: AnchorSampler, shared_ranges: Broadcast, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitioner = shared_ranges.value
    suffixes = anchoring.suffixes(chunks)
    run_size = RUN_BYTES // (anchoring.min_length + _SUFFIX_OVERHEAD) + 1
    min_shared = anchoring.min_shared
    while run := sorted(islice(suffixes, run_size)):
        by_bucket, duplicate_spans, messages, first = defaultdict(list), [], [], None
        for suffix in run:
            text, before, key, position = suffix
            if first and text == first.text and before == first.before:
                duplicate_spans += (
                    _span_around(occurrence, len(before), len(text))
                    for occurrence in (first, suffix)
                )
                continue
            first, prefix, start = suffix, text[:min_shared], position - len(before)
            if prefix in partitioner.crowded:
                messages.append(
                    (
                        partitioner.any_bucket(key, start),
                        key,
                        start,
                        None,
                        before + text,
                    )
                )
            else:
                by_bucket[partitioner.bucket(prefix)].append(suffix)

        messages += (
            (partitioner.any_bucket(*span[:2]), *span, None)
            for span in _merge_spans(duplicate_spans)
        )
        messages += (
            (bucket, None, None, None, encode_run(by_bucket[bucket]))
            for bucket in by_bucket
        )
        yield _to_message_batch(messages)


def _make_bucket_merger(anchoring: AnchorSampler) -> Callable[[pa.Table], pa.Table]:
    def merge_bucket(messages: pa.Table) -> pa.Table:
        runs = messages["content"].filter(messages[ROW_KEY].is_null())
        merged = merge_runs([decode_run(run.as_buffer()) for run in runs])
        spans = _to_message_batch(
            [
                (0, *span, None)
                for span in _merge_spans(_find_shared_spans(merged, anchoring))
            ]
        )
        passthrough = messages.filter(messages[ROW_KEY].is_valid()).cast(spans.schema)
        return pa.concat_tables([pa.table(spans), passthrough])

    return merge_bucket


def _to_message_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_MESSAGE_TYPE))


def _find_shared_spans(merged: Run, anchoring: AnchorSampler) -> Iterator[Span]:
    """Yield the spans around anchors where two suffixes match for at least ``min_length`` bytes.

    Adjacent groups of the suffix array are merged in descending LCP order. Each group is sorted by
    reversed left context, so the suffix that extends a match furthest to the left is always an
    immediate neighbour. No other pair needs to be compared.
    """
    stack: list[tuple[int, list[Suffix]]] = []
    group: list[Suffix] = []
    min_shared = anchoring.min_shared
    for lcp, next_suffix in chain(merged, [(0, None)]):
        while stack and stack[-1][0] >= lcp:
            right_length, previous_group = stack.pop()
            smaller_group, group = sorted([previous_group, group], key=len)
            for suffix in smaller_group:
                index = bisect(
                    group, _reversed_left_context(suffix), key=_reversed_left_context
                )
                for neighbour in group[max(index - 1, 0) : index + 1]:
                    left_length = common_prefix(
                        _reversed_left_context(suffix),
                        _reversed_left_context(neighbour),
                    )
                    if left_length + right_length >= anchoring.min_length:
                        yield _span_around(suffix, left_length, right_length)
                        yield _span_around(neighbour, left_length, right_length)
                group.insert(index, suffix)
        if lcp >= min_shared:
            stack.append((lcp, group))
        group = [next_suffix]


def _reversed_left_context(suffix: Suffix) -> bytes:
    return suffix.before[::-1]


def _span_around(suffix: Suffix, left_length: int, right_length: int) -> Span:
    return suffix.key, suffix.position - left_length, suffix.position + right_length


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans within each document."""
    merged = []
    for key, start, end in sorted(spans):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1] = key, merged[-1][1], max(merged[-1][2], end)
        else:
            merged.append((key, start, end))
    return merged


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.StructArray:
    spans = zip(*(field.to_numpy().tolist() for field in found.flatten().flatten()))
    removed, remaining = [], []
    for text, count in zip(
        texts.to_pylist(), found.value_lengths().fill_null(0).to_pylist()
    ):
        merged = [
            span[1:]
            for span in _merge_spans((b"", *span) for span in islice(spans, count))
        ]
        bounds = [0, *chain.from_iterable(merged), len(text)]
        removed.append(merged)
        remaining.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return make_struct_array(
        removed=pa.array(removed, _ARROW_SPANS_TYPE),
        kept=pa.array(remaining, pa.binary()),
    )
