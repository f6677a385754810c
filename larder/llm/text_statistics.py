"""Document-level quality statistics for any language that separates words with spaces."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from larder.llm.arrays import (
    to_byte_rows,
    to_code_points,
    hash_spans,
    make_struct_array,
    rolling_hashes,
    find_true_runs,
    find_word_spans,
)
from larder.llm.documents import text_or_empty
from larder.llm.workers import chunked_arrow_udf

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "closed_line_share",
)

SENTENCE_PUNCTUATION = ".,;:?'\"()"
LINE_END_PUNCTUATION = b".!?\"'"
SHORT_WORD_BYTES = (2, 3)

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL = _CLASSES = range(6)
_HASH_BITS = 40


def text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` as a struct of doubles, all 0 for null or empty text."""
    fields = ", ".join(f"{name} double" for name in STATISTICS)
    return chunked_arrow_udf(measure, fields)(text_or_empty(text))


def measure(texts: pa.Array) -> pa.StructArray:
    num_texts = len(texts)
    code_points = to_code_points(texts)
    bins = code_points.owners * len(_CLASSES) + _character_classes()[code_points.values]
    class_counts = (
        np.bincount(bins, minlength=num_texts * len(_CLASSES))
        .reshape(num_texts, len(_CLASSES))
        .T
    )
    non_space_counts = code_points.sizes - class_counts[_SPACE]

    content = to_byte_rows(pc.ascii_lower(texts))
    words, word_ends = find_word_spans(content)
    row_indices = words.owners
    word_hashes = hash_spans(content.values, words.values, word_ends)
    is_short = np.isin(word_ends - words.values, SHORT_WORD_BYTES)
    repeated_words, top_word_counts = _count_repeats(
        word_hashes, row_indices, num_texts
    )
    in_same_text = row_indices[:-2] == row_indices[2:]
    trigrams = rolling_hashes(word_hashes, 3)[in_same_text]
    repeated_trigrams, _ = _count_repeats(
        trigrams, row_indices[2:][in_same_text], num_texts
    )

    lines, line_ends = find_true_runs(
        (content.values != 0x0A) & (content.values != 0x0D), content.bounds
    )
    line_hashes = hash_spans(content.values, lines.values, line_ends)
    repeated_lines, _ = _count_repeats(line_hashes, lines.owners, num_texts)
    has_end_punctuation = np.isin(
        content.values[line_ends - 1], list(LINE_END_PUNCTUATION)
    )

    return make_struct_array(
        words=words.sizes.astype(float),
        word_length=_safe_ratio(non_space_counts, words.sizes),
        words_per_line=_safe_ratio(words.sizes, lines.sizes),
        upper_share=_safe_ratio(
            class_counts[_UPPER], class_counts[_UPPER] + class_counts[_LOWER]
        ),
        digit_share=_safe_ratio(class_counts[_DIGIT], non_space_counts),
        stop_share=_safe_ratio(class_counts[_STOP], non_space_counts),
        symbol_share=_safe_ratio(class_counts[_SYMBOL], non_space_counts),
        short_word_share=_safe_ratio(
            np.bincount(row_indices, is_short, num_texts), words.sizes
        ),
        repeated_word_share=_safe_ratio(repeated_words, words.sizes),
        top_word_share=_safe_ratio(top_word_counts, words.sizes),
        repeated_trigram_share=_safe_ratio(repeated_trigrams, words.sizes - 2),
        repeated_line_share=_safe_ratio(repeated_lines, lines.sizes),
        closed_line_share=_safe_ratio(
            np.bincount(lines.owners, has_end_punctuation, num_texts), lines.sizes
        ),
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_repeats(
    hashes: np.ndarray, row_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate items and the count of its most frequent item."""
    keys = (row_indices << _HASH_BITS) | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, unique_keys >> _HASH_BITS, counts)
    return np.bincount(unique_keys >> _HASH_BITS, counts - 1, num_texts), max_counts


@cache
def _character_classes() -> np.ndarray:
    by_category = {"L": _LOWER, "M": _LOWER, "N": _DIGIT}

    def classify(character: str) -> int:
        if character.isupper():
            return _UPPER
        if character.isspace():
            return _SPACE
        if character in SENTENCE_PUNCTUATION:
            return _STOP
        return by_category.get(unicodedata.category(character)[0], _SYMBOL)

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)
