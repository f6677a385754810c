import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, replace, upper, when

from larder.errors import LarderError
from larder.llm.language_id import (
    PASSAGE_CHARS,
    SuffixAutomaton,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_text,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "forward": SYLLABLES,
    "mirror": [syllable[::-1] for syllable in SYLLABLES],
    "cyrillic": "да не ко ст ра ви".split(),
    "han": list("山川日月水火木金土"),
}
LANGUAGE_NAMES = list(LANGUAGES)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = (
        generate_text(n, 8 + n % 300, LANGUAGES[LANGUAGE_NAMES[n % 4]])
        for n in range(600)
    )
    return make_corpus(spark, texts).withColumn(
        "lang", lit(LANGUAGE_NAMES)[col("doc_id") % 4]
    )


@pytest.fixture(scope="module")
def automata(labelled):
    return fit_languages(labelled.filter("doc_id < 300"))


def count_greedy_phrases(text, reference_text):
    count, phrase = 0, b""
    for byte in map(bytes, zip(text)):
        if not phrase or phrase + byte not in reference_text:
            count, phrase = count + 1, b""
        phrase += byte
    return count


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab é", max_size=60), st.lists(st.text("ab éz", max_size=20), min_size=1)
)
def test_automaton_phrase_counts_match_substring_search(reference_text, texts):
    padded = np.array(
        [list(text.encode().ljust(40, b"\0")) for text in texts], np.uint8
    )
    counts = SuffixAutomaton.of(reference_text.encode()).phrases(padded.T)
    assert counts.tolist() == [
        count_greedy_phrases(text.encode(), reference_text.encode()) for text in texts
    ]


def test_identifies_holdout_languages_regardless_of_case_and_punctuation(
    labelled, automata
):
    noisy_text = upper(replace("text", lit(" "), lit("!! 42 ")))
    holdout_df = labelled.filter("doc_id >= 300")
    for documents_df in (holdout_df, holdout_df.withColumn("text", noisy_text)):
        rows = collect_sorted_by_id(identify_languages(documents_df, automata))
        assert all(
            row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
        )


def test_prediction_uses_full_text_not_just_prefix(spark, automata):
    mixed_text = (
        generate_text(1, 2000) + " " + generate_text(2, 9000, LANGUAGES["mirror"])
    )
    assert (
        identify_languages(make_corpus(spark, [mixed_text]), automata).first().lang_pred
        == "mirror"
    )


def test_breaks_ties_by_language_name(spark, automata):
    identical_automata = {"second": automata["han"], "first": automata["han"]}
    assert identify_languages(make_corpus(spark, ["山川"]), identical_automata).first()[
        2:
    ] == ("first", 0.5)


def test_reference_texts_are_bounded_and_independent_of_partitioning(labelled):
    single_partition, multi_partition = (
        fit_languages(labelled.repartition(n), max_passages=3) for n in (1, 5)
    )
    assert single_partition["forward"].specimen_bytes <= 3 * (PASSAGE_CHARS + 1)
    assert all(
        np.array_equal(single_partition[name].table, multi_partition[name].table)
        for name in LANGUAGE_NAMES
    )


def test_rejects_too_many_languages(labelled):
    with pytest.raises(LarderError, match="languages"):
        fit_languages(labelled.withColumn("lang", col("doc_id")))


def test_handles_edge_case_rows(spark):
    lang = when(col("doc_id").between(1, 3), "letterless").otherwise("some")
    documents_df = make_edge_case_corpus(spark).withColumn("lang", lang)
    automata = fit_languages(
        documents_df.union(documents_df.withColumn("lang", lit(None)))
    )
    for row in collect_edge_case_results(
        identify_languages(documents_df, automata), "score"
    ):
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"], row["score"]) == (
            ("some", 1) if has_letters else ("und", 0)
        )


def test_handles_empty_input(spark, labelled, automata):
    empty_automata = fit_languages(labelled.limit(0))
    assert (
        identify_languages(make_corpus(spark, ["bade"]), empty_automata)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_corpus(spark, []), automata).collect() == []
