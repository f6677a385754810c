"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap and may appear in any order. Ties in length are broken by the earliest
    position in the pattern, then in the text. Each pass finds matches of at least the current
    search length, which is halved after each pass.
    """
    tiles: list[Tile] = []
    pattern_marks = bytearray(len(pattern))
    text_marks = bytearray(len(text))
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        heap = list(
            _find_maximal_matches(
                pattern, pattern_marks, text, text_marks, search_length
            )
        )
        heapq.heapify(heap)
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            marks = zip(
                pattern_marks[pattern_pos : pattern_pos + length],
                text_marks[text_pos : text_pos + length],
            )
            unmarked_runs = bytes(
                pattern_mark | text_mark for pattern_mark, text_mark in marks
            ).split(b"\1")
            if len(unmarked_runs) == 1:
                tiles.append(Tile(pattern_pos, text_pos, length))
                pattern_marks[pattern_pos : pattern_pos + length] = text_marks[
                    text_pos : text_pos + length
                ] = (b"\1" * length)
                if bytes(search_length) not in pattern_marks:
                    break
                continue
            # Earlier tiles overlap this match, so requeue its unmarked runs.
            for run in unmarked_runs:
                if len(run) >= search_length:
                    heapq.heappush(heap, (-len(run), pattern_pos, text_pos))
                pattern_pos = pattern_pos + len(run) + 1
                text_pos = text_pos + len(run) + 1
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: Sequence[int],
    pattern_marks: bytearray,
    text: Sequence[int],
    text_marks: bytearray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_pos, text_pos)`` for each maximal match of unmarked tokens."""

    def is_unmarked_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] == text[text_pos]
            and not (pattern_marks[pattern_pos] or text_marks[text_pos])
        )

    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(
        pattern, pattern_marks, search_length
    ):
        starts_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in (
        _rolling_hashes(text, text_marks, search_length) if starts_by_hash else ()
    ):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if is_unmarked_match(pattern_pos - 1, text_pos - 1):
                continue
            length = 0
            while is_unmarked_match(pattern_pos + length, text_pos + length):
                length += 1
            if length >= search_length:
                yield -length, pattern_pos, text_pos


def _rolling_hashes(
    tokens: Sequence[int], marks: bytearray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of ``width`` consecutive unmarked tokens."""
    base_power = pow(_HASH_BASE, width, _HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if marks[index]:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = tokens[index - width] * base_power if run_length > width else 0
        window_hash = (window_hash * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if run_length >= width:
            yield index - width + 1, window_hash
