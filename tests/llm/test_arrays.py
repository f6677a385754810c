import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from larder.llm.arrays import to_byte_rows, to_code_points, hash_words
from larder.llm.key_filter import KeyFilter

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "😀", "\0", " ", "\n", "\x0b", "\x1c", " ", "x" * 31]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    hashes = hash_words(to_byte_rows(sliced))
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_code_points_round_trip(texts):
    code_points = to_code_points(pa.array(texts, pa.string()))
    assert ["".join(map(chr, row)) for row in code_points.each()] == texts


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", xxhash64("id").alias("key"))
    matches = KeyFilter.of(keys_df.filter("id < 2000"), "key").may_contain(
        np.array(keys_df.toArrow().sort_by("id")["key"])
    )
    assert matches[:2000].all() and matches[2000:].sum() < 20
