"""Front coding and LCP-aware merging of sorted suffix runs.

A run is a sequence of ``(lcp, suffix)`` pairs, where ``lcp`` is the length of the longest common
prefix (LCP) with the previous suffix, in bytes. The merge follows Ng and Kakehi (2008).
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import zstandard

_HEADER = struct.Struct("<IIIq16s")
_INITIAL_COMPARE_BYTES = 24


class Suffix(NamedTuple):
    """A document suffix and its left context, both truncated to the bytes needed for matching."""

    text: bytes
    before: bytes
    key: bytes
    position: int


Run = Iterator[tuple[int, Suffix]]


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes are equal."""
    size = min(len(left), len(right))
    for end in (min(known + _INITIAL_COMPARE_BYTES, size), size):
        left_slice = left[known:end]
        right_slice = right[known:end]
        if left_slice != right_slice:
            return (
                end
                - (
                    (
                        int.from_bytes(left_slice) ^ int.from_bytes(right_slice)
                    ).bit_length()
                    + 7
                )
                // 8
            )
        known = end
    return size


def encode_run(suffixes: Iterable[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix shared with each predecessor."""
    parts, previous = [], b""
    for text, before, key, position in suffixes:
        lcp = common_prefix(previous, text)
        header = _HEADER.pack(lcp, len(before), len(text) - lcp, position, key)
        parts += header, before, text[lcp:]
        previous = text
    return zstandard.compress(b"".join(parts), level=1)


def decode_run(block: bytes) -> Run:
    content = zstandard.decompress(block)
    offset = 0
    text = b""
    while offset < len(content):
        lcp, before_size, tail_size, position, key = _HEADER.unpack_from(
            content, offset
        )
        tail_start = offset + _HEADER.size + before_size
        offset = tail_start + tail_size
        text = text[:lcp] + content[tail_start:offset]
        yield lcp, Suffix(
            text, content[tail_start - before_size : tail_start], key, position
        )


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs into one using an LCP-aware loser tree.

    Each node stores the run that lost there, and ``lcps`` holds the LCP of that run's head with the
    head that beat it. Along the latest winner's path, all these LCPs are relative to that winner,
    as is the LCP of its successor. The head with the longer LCP therefore sorts first, with no byte
    comparison. If the LCPs are equal, comparison starts at that offset.
    """
    num_runs, sentinel = len(runs), (-1, None)
    lcps: list[int] = [0] * num_runs
    heads: list[Suffix | None] = [None] * num_runs
    losers: list[int | None] = [None] * num_runs

    def advance(run: int) -> int | None:
        lcps[run], heads[run] = next(runs[run], sentinel)
        node = (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node] = run
                return None
            if lcps[other_run] > lcps[run]:
                losers[node], run = run, other_run
            elif lcps[other_run] == lcps[run] >= 0:
                text = heads[run].text
                other_text = heads[other_run].text
                lcp = common_prefix(text, other_text, lcps[run])
                if other_text[lcp : lcp + 1] < text[lcp : lcp + 1]:
                    losers[node], run = run, other_run
                lcps[losers[node]] = lcp
            node >>= 1
        return run

    winner = None
    for run in range(num_runs):
        winner = advance(run)
    while winner is not None and heads[winner] is not None:
        yield lcps[winner], heads[winner]
        winner = advance(winner)
