import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import read_stored_table, collect_sorted_tuples

BENCHMARK_ITEM = generate_text("benchmark item", 30)


def write_corpus_folder(data_dir, texts, quality_labels):
    doc_ids = pa.array(range(len(texts)), pa.int64())
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": doc_ids[: len(quality_labels)],
            "quality": pa.array(quality_labels, pa.int32()),
        },
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # Every fifth text is deliberately corrupted, and the password is a dummy value.
    texts = [
        generate_text(n, 80 + n).replace(" ", " " if n % 5 else "### ")
        for n in range(150)
    ]
    texts[101], texts[102] = texts[1], texts[2] + " more"
    texts[103] += f" {BENCHMARK_ITEM}"
    texts[104] += " password=hunter2hunter2"
    data_dir = write_corpus_folder(
        tmp_path, texts, [int(n % 5 > 0) for n in range(100)]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_outputs = [
        read_stored_table(spark, tmp_path / "out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_stored_table(spark, tmp_path, "documents.parquet").dtypes
        for df in stage_outputs
    )
    ids_by_stage = [set(range(150))] + [
        {row[0] for row in collect_sorted_tuples(df)}
        for df in (*stage_outputs, packed_df)
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(0, 150, 5)), {101, 102}, {103}, set(), set()]

    masked_text = texts[104].replace("hunter2hunter2", "[SECRET]")
    assert collect_sorted_tuples(stage_outputs[3].exceptAll(stage_outputs[2])) == [
        (104, masked_text, len(masked_text))
    ]


@pytest.mark.parametrize(("length", "own", "added"), [(404, 60, 60), (83, 21, 1)])
def test_keeps_one_of_two_near_duplicates_with_shared_boilerplate(
    spark, tmp_path, length, own, added
):
    boilerplate = generate_text("passage", length)
    texts = [f"{boilerplate} {generate_text(n, length)}" for n in range(20)]
    texts += [
        f"{boilerplate} {generate_text('own', num_words)}"
        for num_words in (own, own + added)
    ]
    stage = dict(corpus_pipeline.STAGES)["ngram_jaccard_join"]
    deduplicated_df = stage(spark, make_corpus(spark, texts), str(tmp_path))
    assert collect_sorted_tuples(deduplicated_df) == list(enumerate(texts[:-1]))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    data_dir = write_corpus_folder(tmp_path, ["unused"], [])
    documents_df = make_edge_case_corpus(spark)
    result_df = stage(spark, documents_df, data_dir)
    assert {doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")} == dict(
        EDGE_CASE_ROWS
    ).keys()
    assert result_df.dtypes == documents_df.dtypes or name == "best_fit_packing"
    assert stage(spark, documents_df.limit(0), data_dir).collect() == []
