"""Test the operators on realistic tables, against SQL where possible and holdout rows otherwise."""

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from larder.cli import main
from larder.llm import queries
from larder.llm.__main__ import JOBS
from larder.llm.subwords import load_tokenizer_definition
from tests.llm.corpora import collect_sorted_by_id
from tests.llm.test_packing import assert_gapless
from tests.llm.test_secret_scan import pattern_spans
from tests.support import (
    assert_matches_sql_definition,
    read_stored_table,
    collect_sorted_tuples,
)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def documents(sample):
    return {row["doc_id"]: row for row in table(sample, "documents")}


def held_out(df, documents, holdout_fold, num_folds):
    """Verify the holdout split of a result with one row per document and return the holdout rows."""
    rows = collect_sorted_by_id(df)
    expected = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % num_folds == holdout_fold)
        for doc_id in sorted(documents)
    ]
    assert [(row["doc_id"], row["held_out"]) for row in rows] == expected
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize(
    "name", ["repeated_substrings", "near_duplicate_groups", "archived_pages"]
)
def test_query_matches_sql_definition(spark, sample, name):
    assert_matches_sql_definition(getattr(queries, name)(spark, sample), name, sample)


def test_packing_uses_minimum_number_of_sequences(spark, sample, documents):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    expected = []
    for doc_id, row in documents.items():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start:][:4096]))
            for start in range(0, len(ids), 4096)
        ]
    packed_df = queries.packed_pieces(spark, sample)
    assert collect_sorted_tuples(packed_df, "doc_id", "start", "ids_crc32") == sorted(
        expected
    )

    chunks = collect_sorted_by_id(packed_df)
    assert_gapless(chunks, 4096)
    min_sequences = math.ceil(sum(chunk["length"] for chunk in chunks) / 4096)
    assert len({chunk["sequence_id"] for chunk in chunks}) == min_sequences


def test_quality_prediction_accuracy_on_holdout(spark, sample, documents):
    labels = {row["doc_id"]: row["quality"] for row in table(sample, "labels")}
    rows = held_out(queries.quality_scores(spark, sample), documents, 0, 5)
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_language_prediction_accuracy_on_holdout(spark, sample, documents):
    rows = held_out(queries.predicted_languages(spark, sample), documents, 2, 4)
    assert (
        np.mean([row["lang_pred"] == documents[row["doc_id"]]["lang"] for row in rows])
        >= 0.98
    )


def test_attention_model_beats_unigram_baseline_on_holdout(spark, sample, documents):
    rows = held_out(queries.language_model_scores(spark, sample), documents, 2, 7)
    texts = [documents[row["doc_id"]]["text"] for row in rows]
    ids = Tokenizer.from_str(load_tokenizer_definition()).encode(" ".join(texts)).ids
    # Token counts from the holdout texts themselves give the best possible unigram baseline.
    counts = np.unique(ids, return_counts=True)[1]
    assert sum(row["n_subwords"] - 1 for row in rows) == len(ids)
    assert sum(row["score"] for row in rows) > 0.95 * (
        counts @ np.log10(counts / len(ids))
    )


def test_flags_verbatim_benchmark_contamination_with_few_extra_matches(
    spark, sample, documents
):
    benchmark_texts = [item["text"] for item in table(sample, "benchmark")]
    verbatim_ids = {
        doc_id
        for doc_id, row in documents.items()
        if any(text in row["text"] for text in benchmark_texts)
    }
    rows = collect_sorted_by_id(queries.benchmark_leaks(spark, sample))
    flagged_ids = {row["doc_id"] for row in rows if row["contaminated"]}
    assert len(rows) == len(documents)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )


def test_query_runs_from_cli(spark, sample, documents, tmp_path):
    main(
        ["text_fingerprints", "--data-dir", sample, "--save", f"{tmp_path}/saved"], JOBS
    )
    fingerprints_df = (
        read_stored_table(spark, tmp_path, "saved").select("fingerprint").distinct()
    )
    assert fingerprints_df.count() == len({row["text"] for row in documents.values()})


def test_secret_spans_are_listed_and_hashed(spark, sample, documents):
    for row in collect_sorted_by_id(queries.secret_findings(spark, sample)):
        matches = pattern_spans(
            documents[row["doc_id"]]["text"], whole_assignments=True
        )
        spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_all_null_inputs(spark, sample, tmp_path, name):
    for table_name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}, {}], schema), tmp_path / f"{table_name}.parquet"
        )
    assert len(JOBS[name](spark, str(tmp_path)).collect()) == 2
