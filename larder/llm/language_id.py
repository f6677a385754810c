"""Language identification using cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text, using
a suffix automaton that takes one step per byte. Each phrase costs the number of bits needed to
encode a position in the reference text. The language with the lowest total cost is predicted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    xxhash64,
)

from larder.errors import LarderError
from larder.llm.arrays import SPACE, Rows, to_normalized_bytes, make_struct_array
from larder.llm.documents import text_or_empty, with_struct_fields
from larder.llm.workers import broadcast, ship_library, chunked_arrow_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 512
# Texts are split into segments of this many bytes, and parsing is vectorized across thousands.
SEGMENT_BYTES = 512

_PARSING_CHUNK_BYTES = 4 * 2**20
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that matches every substring of a reference text, stored in one sparse table.

    The reference text must not contain zero bytes. States are offsets into the table, and the
    initial state is 0. If a state has a transition on a byte, the entry at ``state + byte`` holds
    ``target << 8 | byte``.
    """

    table: np.ndarray
    specimen_bytes: int

    @classmethod
    def of(cls, reference_text: bytes) -> "SuffixAutomaton":
        return cls(
            _pack_transitions(_build_transitions(reference_text)), len(reference_text)
        )

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each zero-padded column of bytes."""
        root = self.table[:_ALPHABET_SIZE]
        root_targets = np.where(
            root & 0xFF == np.arange(_ALPHABET_SIZE), root >> 8, self._dead_end
        )
        states = np.full(segments.shape[1], self._dead_end, np.int32)
        phrase_starts = np.empty(segments.shape, bool)
        for symbols, is_phrase_start in zip(segments, phrase_starts):
            entries = self.table.take(states + symbols)
            np.not_equal(entries.astype(np.uint8), symbols, out=is_phrase_start)
            states = entries >> 8
            states += (root_targets.take(symbols) - states) * is_phrase_start
        return np.count_nonzero(phrase_starts & (segments != 0), axis=0)

    @property
    def _dead_end(self) -> int:
        """A state with no transitions, so that an unknown byte counts as a separate phrase."""
        return len(self.table) - _ALPHABET_SIZE


def _build_transitions(reference_text: bytes) -> list[dict[int, int]]:
    """Build suffix automaton transitions with the online algorithm of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in reference_text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _pack_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack transitions into one table, giving each state the next unique, collision-free offset."""
    occupied, offsets, offset = set(), [], 0
    for symbols in transitions:
        while any(offset + symbol in occupied for symbol in symbols):
            offset += 1
        occupied.update(offset + symbol for symbol in symbols)
        offsets.append(offset)
        offset += 1
    table = np.zeros(offset + 2 * _ALPHABET_SIZE, np.int32)
    for offset, targets in zip(offsets, transitions):
        for symbol, target in targets.items():
            table[offset + symbol] = offsets[target] << 8 | symbol
    return table


def fit_languages(
    labelled: DataFrame, max_passages: int = 256
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each ``lang``, ignoring unlabelled rows and texts without letters.

    Each language's reference text is a sample: one passage of ``PASSAGE_CHARS`` characters from
    each of at most ``max_passages`` distinct texts. This limits an automaton to a few megabytes.
    Raises ``LarderError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    ship_library(labelled.sparkSession)
    text, sample_key = col("text"), col("draw")
    valid_rows = labelled.select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        (xxhash64("doc_id", "text") / 2.0**64).alias("draw"),
    ).filter(col("lang").isNotNull() & text.rlike(r"\p{L}"))
    lang_stats = (
        valid_rows.groupBy("lang")
        .agg(F.count("*"), F.min(sample_key))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise LarderError(f"more than {MAX_LANGUAGES} languages are labelled")
    if not lang_stats:
        return {}

    # Downsample before ranking to keep each language's window partition small.
    sample_thresholds = map_from_arrays(
        lit([lang for lang, _, _ in lang_stats]),
        lit([min_key + 8 * max_passages / count for _, count, min_key in lang_stats]),
    )
    max_start = greatest(length(text) - PASSAGE_CHARS, lit(0))
    start = pmod(xxhash64(text), max_start + 1).cast("int") + 1
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64(text), text))
    passages = (
        valid_rows.filter(sample_key <= sample_thresholds[col("lang")])
        .select("lang", text.substr(start, lit(PASSAGE_CHARS)).alias("text"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_passages)
    )

    def build_automaton(group: pa.Table) -> pa.Table:
        normalized = _normalize_letters(group.sort_by("rank")["text"].combine_chunks())
        automaton = SuffixAutomaton.of(b" ".join(normalized.each()))
        columns = [
            group["lang"][:1],
            [automaton.table.tobytes()],
            [automaton.specimen_bytes],
        ]
        return pa.table(columns, ["lang", "entries", "size"])

    automata_df = passages.groupBy("lang").applyInArrow(
        build_automaton, "lang string, entries binary, size long"
    )
    return {
        lang: SuffixAutomaton(np.frombuffer(entries, np.int32), size)
        for lang, entries, size in sorted(automata_df.collect())
    }


def identify_languages(
    documents: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its confidence as ``score``.

    The score ranges from 1 / n, when all n languages tie, to 1 for an unambiguous match. Case,
    digits and punctuation are ignored, and ties resolve to the first language by name. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if ``automata`` is empty.
    Each row is processed independently, regardless of its id.
    """
    broadcast_automata = broadcast(dict(sorted(automata.items())))

    def predict(texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*broadcast_automata.value, UNDETERMINED])
        label_indices = np.full(len(texts), len(broadcast_automata.value))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if broadcast_automata.value and has_letters.any():
            bits = cross_parsing_bits(texts, broadcast_automata.value)[:, has_letters]
            # Random variation in phrase counts grows with the square root of the count.
            odds = np.exp((bits.min(axis=0) - bits) / np.sqrt(bits.min(axis=0) + 1))
            label_indices[has_letters], scores[has_letters] = bits.argmin(
                axis=0
            ), 1 / odds.sum(axis=0)
        return make_struct_array(lang_pred=labels.take(label_indices), score=scores)

    predict_udf = chunked_arrow_udf(
        predict, "lang_pred string, score double", _PARSING_CHUNK_BYTES
    )
    return with_struct_fields(documents, predict_udf(text_or_empty()))


def cross_parsing_bits(
    texts: pa.Array, automata: Mapping[str, SuffixAutomaton]
) -> np.ndarray:
    """Return the cross-parsing cost in bits, with one row per language and one column per text."""
    normalized = _normalize_letters(texts)
    segment_counts = -(-normalized.sizes // SEGMENT_BYTES)
    padded = b"".join(
        text.tobytes().ljust(count * SEGMENT_BYTES, b"\0")
        for text, count in zip(normalized.each(), segment_counts.tolist())
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)
    return np.array(
        [
            np.bincount(text_indices, automaton.phrases(segments), len(texts))
            * math.log2(automaton.specimen_bytes + _ALPHABET_SIZE)
            for automaton in automata.values()
        ]
    )


def _normalize_letters(texts: pa.Array) -> Rows:
    """Lowercase each text, drop leading separators and collapse other runs of them to one space."""
    content, bounds = to_normalized_bytes(texts, digits=False)
    after_space = np.concatenate([[True], content == SPACE])
    after_space[bounds] = True
    drop_mask = after_space[:-1] & (content == SPACE)
    return Rows(
        content[~drop_mask], bounds - np.searchsorted(np.flatnonzero(drop_mask), bounds)
    )
