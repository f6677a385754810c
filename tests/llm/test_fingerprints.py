import os
import random

from pyspark.sql.functions import col, lit

from larder.llm.fingerprints import (
    longest_common_extension,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    span_hashes,
)
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_text,
)
from tests.support import collect_rows


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def test_span_hashes_match_iff_spans_are_equal(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("\0é😀", k=25)) for _ in range(8)]
    spans = [(start, length) for start in range(-1, 27) for length in range(-1, 27)]
    starts, lengths = (lit(list(values)) for values in zip(*spans))
    pairs = set()
    hashed_df = make_corpus(spark, texts).select(
        "text", span_hashes("text", starts, lengths)
    )
    for text, hashes in hashed_df.collect():
        for (start, length), value in zip(spans, hashes, strict=True):
            assert (value is not None) == (0 <= start <= start + length <= 25)
            if value is not None:
                pairs.add((text[start : start + length], value))
    assert (
        len(pairs)
        == len({span for span, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_longest_common_extension_matches_direct_comparison(spark):
    rng = random.Random(2)
    long_text = generate_text("long", 400_000)

    def make_random_text():
        return "".join(rng.choices("a😀", [9, 1], k=rng.randrange(40)))

    cases = [
        (make_random_text(), make_random_text(), rng.randrange(12), rng.randrange(12))
        for _ in range(300)
    ]
    cases += [
        (long_text + "x", "ab" + long_text + "y", 5, 7),
        (None, "a", 0, 0),
        ("a", "a", 5, 5),
    ]
    invalid_offset_cases = [("a", "a", None, 0), ("aa", "aa", -1, -1)]
    pairs_df = spark.createDataFrame(
        cases + invalid_offset_cases, "one string, other string, i int, j int"
    )
    actual = pairs_df.select(
        longest_common_extension("one", "other", col("i"), col("j"))
    ).collect()
    expected = [
        common_prefix_length((left or "")[i:], right[j:]) for left, right, i, j in cases
    ]
    assert [length for (length,) in actual] == [*expected, 0, 0]


def test_similarity_is_tight_lower_bound_on_prefix_and_suffix_overlap(spark):
    rng = random.Random(3)
    text = generate_text("base", 700)
    edit_spans = (sorted(rng.choices(range(len(text)), k=2)) for _ in range(60))
    variants = [
        text[:start] + "#" * rng.randrange(1, 900) + text[end:]
        for start, end in edit_spans
    ]
    variants += [text[:1024], text + "!", generate_text("other", 700), ""]
    similarity = fingerprint_similarity(
        fingerprint(lit(text)), fingerprint("text")
    ).alias("alike")
    for row in collect_rows(make_corpus(spark, variants).select("text", similarity)):
        variant = row["text"]
        overlap = min(
            common_prefix_length(text, variant)
            + common_prefix_length(text[::-1], variant[::-1]),
            len(text),
            len(variant),
        )
        exact_similarity = overlap / max(len(text), len(variant))
        assert exact_similarity * 8 / 9 <= row["alike"] <= exact_similarity < 1


def test_handles_edge_case_rows(spark):
    fingerprinted_df = fingerprint_documents(make_edge_case_corpus(spark)).withColumns(
        {
            "to_itself": fingerprint_similarity("fingerprint", "fingerprint"),
            "to_null": fingerprint_similarity("fingerprint", lit(None)),
        }
    )
    rows = collect_edge_case_results(fingerprinted_df)
    assert {(row["to_itself"], row["to_null"]) for row in rows} == {(1, None)}
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert max(len(value) for _, value in pairs) < 5000


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
