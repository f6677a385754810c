import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import substring_dedup, suffix_runs
from larder.llm.substring_dedup import remove_duplicate_substrings
from larder.llm.suffix_runs import Suffix, decode_run, encode_run, merge_runs
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_text,
)


def brute_force_dedup(texts, min_length):
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]

    def iter_windows(content):
        return (
            content[start : start + min_length]
            for start in range(len(content) - min_length + 1)
        )

    window_counts = Counter(
        hash(window) for content in encoded_texts for window in iter_windows(content)
    )
    results = []
    for content in encoded_texts:
        duplicate_mask = bytearray(len(content))
        for start, window in enumerate(iter_windows(content)):
            if window_counts[hash(window)] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(rows, min_length):
    expected = brute_force_dedup([row["text"] for row in rows], min_length)
    assert [(row["removed"], row["kept"]) for row in rows] == expected


def round_trip_runs(runs):
    sorted_runs = (
        [Suffix(text, b"left", bytes(16), 7) for text in sorted(run)] for run in runs
    )
    return [decode_run(encode_run(run)) for run in sorted_runs]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=40).map(str.encode), max_size=8), max_size=9
    )
)
def test_merging_front_coded_runs_yields_sorted_suffixes_with_lcp_lengths(runs):
    texts = sorted(sum(runs, []))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    merged = [
        (lcp_length, suffix.text)
        for lcp_length, suffix in merge_runs(round_trip_runs(runs))
    ]
    assert merged == list(zip(lcp_lengths, texts))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    runs = [[b"p" * 300 + rng.randbytes(3) for _ in range(200)] for _ in range(8)]
    decoded_runs = round_trip_runs(runs)
    match_lengths = []
    original_common_prefix = suffix_runs.common_prefix

    def spy_common_prefix(left, right, known_lcp):
        match_lengths.append(original_common_prefix(left, right, known_lcp) - known_lcp)
        return known_lcp + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(decoded_runs))) == 1600
    assert sum(match_lengths) <= 300 * 7 + 3 * 1600


def test_min_duplicate_length_is_byte_exact(spark):
    passage = generate_text("passage", 200)
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"({passage[500:899]})",
        passage[500:899],
    ]
    assert [
        row["kept"]
        for row in collect_sorted_by_id(
            remove_duplicate_substrings(make_corpus(spark, texts))
        )
    ] == [
        b"<>",
        b"[]",
        texts[2].encode(),
        texts[3].encode(),
    ]


@pytest.mark.parametrize("min_length", [1, 9, 13, 60])
def test_deduplicates_spliced_texts_across_range_partitions(spark, min_length):
    rng = random.Random(min_length)
    source = "".join(rng.choices("abé", k=3000))

    def make_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(90)] + "".join(
            rng.choices("abé", k=20)
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(5))) for _ in range(60)
    ]
    result_df = remove_duplicate_substrings(
        make_corpus(spark, texts), min_length, bucket_bytes=4000
    )
    assert_matches_brute_force(collect_sorted_by_id(result_df), min_length)


def test_high_frequency_passage_is_sorted_again_with_shorter_anchor_reach(
    spark, monkeypatch
):
    passage = generate_text("hot", 100)[:395]
    anchor_reaches = []
    original_choose_ranges = substring_dedup._choose_ranges

    def spy_choose_ranges(segments, anchoring, bucket_bytes):
        anchor_reaches.append(anchoring.reach)
        return original_choose_ranges(segments, anchoring, bucket_bytes)

    monkeypatch.setattr(substring_dedup, "_choose_ranges", spy_choose_ranges)
    texts = [
        generate_text(seed, 9) + passage + generate_text(-seed, 9)
        for seed in range(600)
    ]
    assert_matches_brute_force(
        collect_sorted_by_id(
            remove_duplicate_substrings(make_corpus(spark, texts), bucket_bytes=2**17)
        ),
        400,
    )
    assert len(anchor_reaches) > 2


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(
        collect_edge_case_results(
            remove_duplicate_substrings(make_edge_case_corpus(spark))
        ),
        400,
    )


def test_handles_empty_corpus(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).count() == 0
