import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.decontamination import drop_contaminated, flag_contamination
from larder.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_text,
    make_dataframe,
    words,
)


def reference_greedy_tiling(pattern, text, min_match):
    """Compute tiles by brute force, repeatedly finding and masking the longest remaining match."""
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        matches = [
            (
                -len(
                    os.path.commonprefix([pattern[pattern_start:], text[text_start:]])
                ),
                pattern_start,
                text_start,
            )
            for pattern_start in range(len(pattern))
            for text_start in range(len(text))
            if pattern[pattern_start] == text[text_start]
        ]
        neg_length, pattern_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, -neg_length))
        pattern[pattern_start : pattern_start - neg_length] = [-1] * -neg_length
        text[text_start : text_start - neg_length] = [-2] * -neg_length


def make_benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


TOKENS = st.lists(st.integers(0, 2), max_size=30)


@settings(deadline=None, max_examples=500)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_flags_verbatim_reordered_and_reformatted_items_but_not_short_excerpts(spark):
    item = words("item", 40)
    parts = [" ".join(item[start : start + 10]) for start in range(0, 40, 10)]
    texts = [
        f"{generate_text(1, 50)} {' '.join(item)} {generate_text(2, 50)}",
        f" {generate_text(3, 30)} ".join(reversed(parts)),
        "“" + "”,\n“".join(item).upper() + "”",
        f"{parts[0]} {generate_text(4, 9)} {parts[2]}",
        " ".join(item[:19]),
        " and ".join([parts[1]] * 6),
        generate_text(5, 300),
    ]
    rows = collect_sorted_by_id(
        flag_contamination(
            make_corpus(spark, texts), make_benchmark(spark, [" ".join(item)])
        )
    )
    actual = [
        [(leak["coverage"], leak["n_tiles"]) for leak in row["leaks"]] for row in rows
    ]
    assert actual == [[(1, 1)], [(1, 4)], [(1, 1)], [(0.5, 2)], [], [], []]
    assert [row["contaminated"] for row in rows] == [True] * 4 + [False] * 3


def test_seed_join_finds_all_pairs_when_items_share_ngrams(spark):
    rng = random.Random(3)
    items = [rng.choices(range(4), k=rng.randint(2, 18)) for _ in range(25)]
    texts = [rng.choices(range(5), k=rng.randint(0, 40)) for _ in range(40)]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item in items:
            covered_tokens = sum(
                length for _, _, length in reference_greedy_tiling(item, text, 3)
            )
            if covered_tokens / len(item) >= 0.6:
                expected[doc_id, items.index(item)] = covered_tokens / len(item)

    def to_texts(token_lists):
        return [" ".join(map(str, tokens)) for tokens in token_lists]

    result_df = flag_contamination(
        make_corpus(spark, to_texts(texts)),
        make_benchmark(spark, to_texts(items)),
        3,
        0.6,
    )
    leaks = (
        (row["doc_id"], leak)
        for row in collect_sorted_by_id(result_df)
        for leak in row["leaks"]
    )
    assert {
        (doc_id, leak["item_id"]): leak["coverage"] for doc_id, leak in leaks
    } == expected
    assert len(expected) > 30


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text("twice", 30)
    rows = [
        (3, leaked_text),
        (2, leaked_text),
        (None, generate_text("no id", 20)),
        (4, None),
        (5, ""),
        (6, "x"),
    ]
    benchmark_df = make_dataframe(spark, rows).withColumnRenamed("doc_id", "item_id")
    flagged_rows = collect_edge_case_results(
        flag_contamination(make_edge_case_corpus(spark), benchmark_df)
    )
    leaks = [
        (row["doc_id"], leak["item_id"])
        for row in flagged_rows
        for leak in row["leaks"]
    ]
    assert sorted(leaks, key=repr) == [(6, 2), (6, 2), (None, None)]
    clean_df = drop_contaminated(make_edge_case_corpus(spark), benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        make_edge_case_corpus(spark).columns,
        len(flagged_rows) - 3,
    )


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, [generate_text(1, 9)]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            make_corpus(spark, []), make_benchmark(spark, [generate_text(1, 9)])
        ).collect()
        == []
    )


def test_rejects_zero_min_coverage(spark):
    with pytest.raises(ValueError, match="min_coverage"):
        flag_contamination(
            make_corpus(spark, []), make_benchmark(spark, []), min_coverage=0
        )
