"""Fingerprints and span comparisons using polynomial prefix hashes (Karp and Rabin, 1987).

A single pass over a text computes the modular hashes of all its prefixes. Any span hash can be
derived from two prefix hashes, so spans are compared in constant time, and the longest common
extension of two positions is found by binary search. Positions are zero-based code point offsets,
and null text is treated as empty. The collision probability is about 1 in 2**62 per comparison; the
hashes are not safe against adversarial input.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    split_part,
    struct,
    try_divide,
    when,
)

from larder.llm.arrays import Rows, to_code_points, ragged_arange
from larder.llm.documents import text_or_empty
from larder.llm.workers import chunked_arrow_udf

# (prime, base) pairs. Each prime is below 2**31 and each base exceeds the largest code point.
HASH_PARAMS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 911_382_323))

# The span lengths that a fingerprint records: every length up to 16, then eight per doubling.
SPAN_LENGTHS = np.unique(
    [step << shift for shift in range(28) for step in range(1, 16)]
)

_HASH_DIGITS = 16


class PrefixHashes:
    """Modular prefix hash arrays over a batch of concatenated texts."""

    def __init__(self, texts: pa.Array):
        code_points = to_code_points(texts)
        self.lengths = code_points.sizes
        self._firsts = code_points.bounds[:-1]
        self._table_size = 2 ** max(len(code_points.values).bit_length(), 21)
        self._prefixes = []
        for prime, base in HASH_PARAMS:
            powers = _modular_powers(base, prime, self._table_size)[
                : len(code_points.values)
            ]
            terms = np.multiply(code_points.values + 1, powers, dtype=np.uint64)
            terms -= terms // prime * prime
            self._prefixes.append(
                np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
            )

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the position-independent hash of each span."""
        offsets = self._firsts[rows] + starts
        hashes = np.zeros(len(rows), np.uint64)
        for (prime, base), prefixes in zip(HASH_PARAMS, self._prefixes):
            inverse_powers = _modular_powers(
                pow(base, -1, prime), prime, self._table_size
            )[offsets]
            shifted = (prefixes[offsets + lengths] - prefixes[offsets]) % prime
            hashes = (hashes << 32) | (shifted * inverse_powers % prime)
        return hashes


@lru_cache(maxsize=2 * len(HASH_PARAMS))
def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers.astype(np.uint32)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. Each row is processed independently, regardless of its id."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Return a fingerprint of the text, formatted as ``length:prefix_hashes:suffix_hashes``.

    The hashes cover prefixes and suffixes of increasing length, up to the whole text. Equal texts
    have equal fingerprints, and fingerprint size is logarithmic in the text length.
    """
    return chunked_arrow_udf(_compute_fingerprints, "string")(text_or_empty(text))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    counts = np.searchsorted(SPAN_LENGTHS, hashes.lengths) + (hashes.lengths > 0)
    span_lengths = Rows.of_sizes(SPAN_LENGTHS[ragged_arange(counts)], counts)
    rows = span_lengths.owners
    lengths = np.minimum(span_lengths.values, hashes.lengths[rows])
    prefix_hashes, suffix_hashes = (
        Rows(
            hashes.spans(rows, starts, lengths).astype(">u8"), span_lengths.bounds
        ).each()
        for starts in (0, hashes.lengths[rows] - lengths)
    )
    fingerprints = [
        f"{length}:{prefixes.tobytes().hex()}:{suffixes.tobytes().hex()}"
        for length, prefixes, suffixes in zip(
            hashes.lengths, prefix_hashes, suffix_hashes
        )
    ]
    return pa.array(fingerprints, pa.string())


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of the longer text covered by the common prefix and suffix.

    Takes two fingerprints and returns 1 only for equal texts, including two empty texts. The prefix
    and suffix lengths are found by binary search over the recorded spans, and each is
    underestimated by less than 1/9. Returns null if either fingerprint is null.
    """

    def get_parts(part_num: int) -> list[Column]:
        return [split_part(side, lit(":"), lit(part_num)) for side in (left, right)]

    lengths = [part.cast("long") for part in get_parts(1)]
    min_length = least(*lengths)
    max_length = greatest(*lengths)
    common_length = least(
        _longest_match_length(*get_parts(2)) + _longest_match_length(*get_parts(3)),
        min_length,
    )
    both_non_null = lengths[0].isNotNull() & lengths[1].isNotNull()
    return when(
        both_non_null, coalesce(try_divide(common_length, max_length), lit(1.0))
    )


def _longest_match_length(left: Column, right: Column) -> Column:
    """Binary search two hash sequences for the longest span length at which they match."""

    def search_step(acc: Column, stride: Column) -> Column:
        start = (acc.rungs + stride - 1) * _HASH_DIGITS + 1
        size = lit(_HASH_DIGITS)
        left_hash = acc.ours.substr(start, size)
        right_hash = acc.theirs.substr(start, size)
        advanced = acc.withField("rungs", acc.rungs + stride)
        return when((left_hash != "") & (left_hash == right_hash), advanced).otherwise(
            acc
        )

    strides = [2**bit for bit in reversed(range(len(SPAN_LENGTHS).bit_length()))]
    lengths = expr(f"array(0L, {', '.join(map(str, SPAN_LENGTHS))})")
    initial_state = struct(
        lit(0).alias("rungs"), left.alias("ours"), right.alias("theirs")
    )
    return lengths[aggregate(lit(strides), initial_state, search_step).rungs]


def span_hashes(
    text: Column | str, starts: Column | str, lengths: Column | str
) -> Column:
    """Return one hash per span, given equal-length arrays of starts and lengths.

    Equal hashes indicate equal spans, even across texts, so they can be used as grouping or join
    keys. Out-of-bounds spans yield null, and null arrays are treated as empty.
    """

    def compute(
        texts: pa.Array, start_lists: pa.Array, length_lists: pa.Array
    ) -> pa.Array:
        hashes = PrefixHashes(texts)
        start, length = (
            _to_positions(lists.flatten()) for lists in (start_lists, length_lists)
        )
        counts = start_lists.value_lengths().fill_null(0)
        if not counts.equals(length_lists.value_lengths().fill_null(0)):
            raise ValueError("every span needs a start and a length")
        spans = Rows.of_sizes(start, counts.to_numpy())
        in_bounds = (
            (start >= 0)
            & (length >= 0)
            & (start + length <= hashes.lengths[spans.owners])
        )
        values = hashes.spans(spans.owners, start * in_bounds, length * in_bounds).view(
            np.int64
        )
        return Rows(np.ma.masked_array(values, ~in_bounds), spans.bounds).to_lists()

    return chunked_arrow_udf(compute, "array<long>")(
        text_or_empty(text), starts, lengths
    )


def longest_common_extension(
    left: Column | str,
    right: Column | str,
    left_start: Column | int = 0,
    right_start: Column | int = 0,
) -> Column:
    """Return the length of the longest match between two texts starting at the given positions.

    Returns 0 if either position is null or out of bounds.
    """

    def compute(
        left_texts: pa.Array, right_texts: pa.Array, *starts: pa.Array
    ) -> pa.Array:
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        left_pos, right_pos = map(_to_positions, starts)
        low = np.zeros(len(left_texts), np.int64)
        high = (
            np.minimum(left_hashes.lengths - left_pos, right_hashes.lengths - right_pos)
            * (left_pos >= 0)
            * (right_pos >= 0)
        )
        while len(rows := np.flatnonzero(low < high)):
            mid = (low[rows] + high[rows] + 1) // 2
            equal = left_hashes.spans(rows, left_pos[rows], mid) == right_hashes.spans(
                rows, right_pos[rows], mid
            )
            low[rows[equal]], high[rows[~equal]] = mid[equal], mid[~equal] - 1
        return pa.array(low)

    return chunked_arrow_udf(compute, "long")(
        text_or_empty(left), text_or_empty(right), lit(left_start), lit(right_start)
    )


def _to_positions(numbers: pa.Array) -> np.ndarray:
    return numbers.cast(pa.int64()).fill_null(-1).to_numpy()
