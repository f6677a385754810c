"""Vectorized text processing on flat NumPy arrays of bytes, code points or word hashes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Rows(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Rows":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def each(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def to_byte_rows(values: pa.Array, dtype: np.dtype | str = "u1") -> Rows:
    """Reinterpret a string or binary array as rows of ``dtype``. The array must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
    return Rows(items, (bounds - bounds[0]) // items.itemsize)


def to_code_points(texts: pa.Array) -> Rows:
    decoded = str(to_byte_rows(texts).values.data, "utf-8")
    code_points = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    return Rows.of_sizes(code_points, pc.utf8_length(texts).to_numpy())


def to_normalized_bytes(texts: pa.Array, digits: bool) -> Rows:
    """Normalize texts to lowercase UTF-8 bytes.

    Everything except letters, combining marks and, if ``digits`` is set, digits becomes a space.
    """
    non_ascii_separator = r"[^\x00-\x7F\pL\pM" + (r"\pN]" if digits else "]")
    lowered = to_byte_rows(
        pc.replace_substring_regex(pc.utf8_lower(texts), non_ascii_separator, " ")
    )
    is_allowed = bytes.isalnum if digits else bytes.isalpha
    table = bytes(
        byte if byte > 0x7F or is_allowed(bytes([byte])) else SPACE
        for byte in range(256)
    )
    return Rows(
        np.frombuffer(lowered.values.tobytes().translate(table), np.uint8),
        lowered.bounds,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes | np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", b"".join([data, bytes(8)]), strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in 8-byte blocks, vectorized across spans."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first_block + sizes.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        next_block = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def find_true_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[Rows, np.ndarray]:
    """Return the starts (grouped by row) and ends of the maximal runs of True within each row."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        Rows(starts, np.searchsorted(starts, bounds)),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_word_spans(texts: Rows) -> tuple[Rows, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    data = texts.values
    return find_true_runs(
        (data != SPACE) & ((data < 0x09) | (data > 0x0D)), texts.bounds
    )


def hash_words(texts: Rows) -> Rows:
    starts, ends = find_word_spans(texts)
    return Rows(hash_spans(texts.values, starts.values, ends), starts.bounds)


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of word hashes, modulo 2**64."""
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size if n_windows else 0):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_windows]
    return hashes
