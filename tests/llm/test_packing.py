import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import subwords
from larder.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_sequences,
    plan_best_two_fit,
)
from larder.llm.subwords import SubwordEncoder, load_tokenizer_definition
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    definition = load_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return SubwordEncoder(definition), Tokenizer.from_str(definition)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x0c\r\x1c\x85\xa0'sSeΣİ.,1́", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string())).each()
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_WORDS", 64)
    monkeypatch.setattr(subwords, "REMEMBERED_IDS", 100)
    definition = load_tokenizer_definition()
    encoder = SubwordEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder._by_word
    for text in (generate_text(seed, 400) for seed in range(4)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).values.tolist() == ids


def reference_best_two_fit(lengths, capacity):
    """Pack a list of lengths with naive best-two-fit, one sequence at a time."""
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_space = capacity - sum(sequence[:-1])
        pairs = [
            (a + b, b, a) for i, a in enumerate(remaining) for b in remaining[i + 1 :]
        ]
        pair_length, *pair = max(
            (pair for pair in pairs if pair[0] <= free_space), default=[0]
        )
        if pair_length > sequence[-1]:
            remaining_counts = Counter([*remaining, sequence.pop()]) - Counter(pair)
            remaining = sorted(remaining_counts.elements(), reverse=True)
            sequence += pair
        sequences.append(sorted(sequence))
    return sequences


def expand_packing_plan(lengths, capacity):
    plan = plan_best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_histogram_plan_matches_reference_packing(histogram):
    lengths = list(Counter(histogram).elements())
    assert expand_packing_plan(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_plan_stays_compact_for_a_trillion_chunks():
    histogram = {length: 10**10 + length for length in range(1, 101)}
    plan = list(plan_best_two_fit(histogram, 128))
    assert len(plan) < 400
    assert sum(repeats * pattern[7] for pattern, repeats in plan) == histogram[7]


def assert_gapless(chunks, capacity):
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == end_offsets[chunk["sequence_id"]]
        end_offsets[chunk["sequence_id"]] += chunk["length"]
    assert max(end_offsets.values()) <= capacity


def test_edge_case_rows_round_trip_through_packing(spark):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        starts = enumerate(range(0, len(ids), 512))
        expected.update(
            (doc_id, index, start, ids[start : start + 512]) for index, start in starts
        )

    packed_df = pack_documents(make_edge_case_corpus(spark), capacity=512)
    chunks = collect_rows(packed_df)
    assert_gapless(chunks, 512)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_rows(assemble_sequences(packed_df))
    }

    def unpack_chunk(chunk):
        ids = sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        return chunk["doc_id"], chunk["piece"], chunk["start"], tuple(ids)

    assert Counter(map(unpack_chunk, chunks)) == expected


def test_splits_only_documents_exceeding_capacity(spark):
    chunks_df = pack_documents(make_corpus(spark, ["the " * 7, "the " * 8]), capacity=8)
    assert collect_sorted_tuples(chunks_df, "doc_id", "length") == [
        (0, 8),
        (1, 1),
        (1, 8),
    ]


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(
    spark, many_blocks
):
    chunks_df = spark.range(3000).selectExpr(
        "id doc_id", "0 piece", "if(id % 2=0, 7, id % 40) length"
    )
    assignments = collect_rows(assign_sequences(chunks_df, 64).orderBy("doc_id"))
    assert_gapless(assignments, 64)
    assert len(assignments) == 3000
    assert assignments == collect_rows(
        assign_sequences(chunks_df.repartition(5), 64).orderBy("doc_id")
    )


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_sequences(
            spark.range(1).selectExpr("id doc_id", "0 piece", "9L length"), 8
        )


def test_handles_empty_corpus(spark):
    assert pack_documents(make_corpus(spark, [])).count() == 0
