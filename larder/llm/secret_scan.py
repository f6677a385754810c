"""Detect credentials in text by known patterns and by entropy, using only Spark SQL functions.

Each row is processed independently, so a scan needs no shuffle and no Python worker.
"""

import math
import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from larder.llm.documents import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"

# Characters allowed in entropy candidates: the standard and URL-safe Base64 alphabets.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_ALPHABET_CLASS = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class EntropyRules:
    """Rules for flagging a run of at least ``window`` characters from ``ALPHABET`` as a secret.

    ``classes`` pairs character classes with thresholds in bits per character. The first class
    that matches a whole candidate sets the entropy that one of its windows must reach;
    ``other_bits`` applies if none does. Candidates that match a pattern in ``allowed`` are
    suppressed.
    """

    window: int = 20
    classes: Sequence[tuple[str, float]] = (
        ("0-9a-f", 3.0),
        ("0-9A-F", 3.0),
        ("0-9a-z", 3.6),
        ("0-9A-Z", 3.6),
    )
    other_bits: float = 3.8
    allowed: Sequence[str] = (
        # Words and numbers, alone or joined as in identifiers, paths and dates.
        r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+(?:[+/_-]++|$))++$",
        r"^(?:[A-Z]{0,5}[a-z]{2,}+[0-9]{0,4}+[+/_-]*+)++$",
        # UUIDs.
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        # Placeholders and sequential characters.
        r"(?i)example|placeholder|changeme|dummy|sample|xxxxx|abcdefgh|12345678",
    )


def scan_secrets(
    documents: DataFrame,
    rules: EntropyRules = EntropyRules(),
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end``, sorted by start, then kind.

    Offsets are zero-based code points, and ends are exclusive. The kinds are ``assign`` (a value
    of eight or more characters assigned to a key such as password), ``access`` (an access key id),
    ``hex`` (32 or more lower-case hex digits) and ``entropy`` (see :class:`EntropyRules`). Only
    ``entropy`` findings are suppressed when allow-listed or contained in another finding. A null or
    empty text has no findings. Rows are scanned independently, regardless of id.

    An ``assign`` span covers only the value or, with ``whole_assignments``, starts at the key name.
    """
    return documents.withColumn(
        "secrets", find_secret_spans(text_or_empty(), rules, whole_assignments)
    )


def redact_secrets(
    documents: DataFrame, marker: str = "[SECRET]", rules: EntropyRules = EntropyRules()
) -> DataFrame:
    """Replace each finding in ``text`` with ``marker``, merging overlaps. Nulls are preserved."""
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans, marker)).otherwise(text)

    return documents.withColumn(
        "text", _let(find_secret_spans(text_or_empty(), rules), redact)
    )


def find_secret_spans(
    text: Column, rules: EntropyRules, whole_assignments: bool = False
) -> Column:
    def get_assignment_length(match: Column) -> Column:
        value_length = length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        span_length = length(match) if whole_assignments else value_length
        return when(value_length >= MIN_ASSIGNED_LENGTH, span_length)

    def get_high_entropy_length(match: Column) -> Column:
        return when(_is_high_entropy(match, rules), length(match))

    findings = concat(
        _find_pattern_spans(text, 0, ASSIGNMENT_PATTERN, get_assignment_length),
        _find_pattern_spans(text, 1, ACCESS_KEY_PATTERN, length),
        _find_pattern_spans(text, 2, HEX_KEY_PATTERN, length),
        _find_pattern_spans(
            text, 3, f"{_ALPHABET_CLASS}{{{rules.window},}}", get_high_entropy_length
        ),
    )
    kind_names = lit([*PATTERN_KINDS, ENTROPY_KIND])

    def resolve_kind_name(span: Column) -> Column:
        return struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    def drop_redundant(spans: Column) -> Column:
        return _let(
            _max_preceding_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span.kind != ENTROPY_KIND) | (span.end > max_ends[i]),
            ),
        )

    return _let(transform(sort_array(findings), resolve_kind_name), drop_redundant)


def max_window_entropy(candidate: Column, window_size: int) -> Column:
    """Return the maximum Shannon entropy (bits per character) over a candidate's sliding windows.

    A window's entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over its character
    counts. Each slide changes two counts, so the sum is updated incrementally, not recomputed.
    """
    entropy_terms = lit(
        [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = element_at(state.counts, symbol)
        counts = concat(
            F.slice(state.counts, 1, symbol - 1),
            array(count + delta),
            F.slice(state.counts, symbol + 1, len(ALPHABET)),
        )
        return _window_state(
            counts,
            state.weight + entropy_terms[count + delta] - entropy_terms[count],
            state.lowest,
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            def update_minimum(new_state: Column) -> Column:
                min_term_sum = least(
                    new_state.lowest, when(i >= window_size - 1, new_state.weight)
                )
                return _window_state(new_state.counts, new_state.weight, min_term_sum)

            after_eviction = when(
                i >= window_size, update_count(state, symbols[i - window_size], -1)
            ).otherwise(state)
            return _let(
                _let(after_eviction, lambda acc: update_count(acc, symbols[i], 1)),
                update_minimum,
            )

        initial_state = _window_state(
            array_repeat(lit(0), len(ALPHABET)), lit(0.0), entropy_terms[window_size]
        )
        return aggregate(
            transform(symbols, lambda _, i: i),
            initial_state,
            slide_window,
            lambda state: math.log2(window_size) - state.lowest / window_size,
        )

    symbols = transform(split(candidate, ""), lambda char: instr(lit(ALPHABET), char))
    return _let(symbols, scan_windows)


def _window_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
    return struct(
        counts.alias("counts"), term_sum.alias("weight"), min_term_sum.alias("lowest")
    )


def _is_high_entropy(candidate: Column, rules: EntropyRules) -> Column:
    threshold = coalesce(
        *(
            when(candidate.rlike(f"^[{char_class}]+$"), bits)
            for char_class, bits in rules.classes
        ),
        lit(rules.other_bits),
    )
    is_allowed = lit(False)
    for pattern in rules.allowed:
        is_allowed |= candidate.rlike(pattern)
    return ~is_allowed & (max_window_entropy(candidate, rules.window) >= threshold)


def _find_pattern_spans(
    text: Column, kind: int, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans of the secrets in the leftmost non-overlapping matches of ``pattern``.

    Offsets are derived from the lengths of the matches and the gaps between them.
    ``get_secret_length`` returns the length of the secret at the end of a match, or null if the
    match contains none.
    """

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def make_span(match: Column, end: Column) -> Column:
            start = end - get_secret_length(match)
            return struct(
                start.alias("start"), lit(kind).alias("kind"), end.alias("end")
            )

        spans = zip_with(matches, _prefix_scan(offset_deltas, operator.add), make_span)
        valid_spans = F.filter(spans, lambda span: span.start.isNotNull())
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_spans)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            is_disjoint = span.start >= max_ends[i]
            return when(
                is_disjoint, concat(slice_text(max_ends[i], span.start), lit(marker))
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_segment), ""), tail)

    # A character array supports random access, whereas slicing a string scans it from the start.
    return _let(
        split(text, ""),
        lambda characters: _let(
            _max_preceding_ends(spans),
            lambda max_ends: build_redacted_text(characters, max_ends),
        ),
    )


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return _prefix_scan(array_prepend(spans.end, 0), greatest)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return _let(numbers.cast("array<int>"), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that references it several times."""
    return transform(array(value), lambda bound: body(bound))[0]
