import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from larder.llm import jaccard_join
from larder.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from larder.llm.joins import connected_components
from larder.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_clusters(texts, similarity=SimilarityConfig()):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            reference_connected_components(len(shingle_sets), edges),
        )
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(
            rng.random(), rng.randrange(2)
        )
    return edited


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, node) for node in range(200, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    labels = enumerate(reference_connected_components(700, edges))
    assert collect_sorted_tuples(components_df) == [
        (node, label) for node, label in labels if node != label
    ]


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(50_000).selectExpr("xxhash64(id)", "xxhash64(id + 1)")
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert collect_sorted_tuples(sizes_df, "count") == [(50_000,)]


def test_similarity_threshold_is_inclusive(spark):
    first_words = words("one", 104)
    second_words = words("other", 104)
    texts = list(
        map(" ".join, [first_words, first_words[:84], second_words, second_words[:83]])
    )
    texts += ["A b\tc", "a B  c", "É", "é", "a b"]
    actual = collect_sorted_tuples(
        find_near_duplicate_components(make_corpus(spark, texts))
    )
    assert [component for _, _, component in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert actual == brute_force_clusters(texts)


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(), 0),
        (SimilarityConfig(), 6),
        (SimilarityConfig(), 999),
        (SimilarityConfig(2, 60), None),
    ],
)
def test_clusters_incrementally_edited_copies_at_any_size_boundary(
    spark, similarity, boundary
):
    rng, texts = random.Random(boundary), []
    for seed in range(70):
        tokens = words(seed, rng.choice([6, 12, 25, 60, 150, 400]))
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(tokens))
            tokens = apply_random_edits(
                rng, tokens, rng.randint(0, 2 + len(tokens) // 20)
            )
    rng.shuffle(texts)
    components_df = find_near_duplicate_components(
        make_corpus(spark, texts), similarity, boundary
    )
    assert collect_sorted_tuples(components_df) == brute_force_clusters(
        texts, similarity
    )


def test_clusters_many_near_duplicates_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original = words("crowd", 150)
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs, sets, similarity):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, sets, similarity)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    monkeypatch.setattr(jaccard_join, "SHARD_MEMBERS", 50)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(12)))
        for _ in range(500)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(n, n % 40)}"
        for n in range(200)
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_components(make_corpus(spark, texts))
    ) == brute_force_clusters(texts)
    assert sum(candidate_counts) < 10 * len(texts)


def test_clusters_near_duplicates_sharing_boilerplate_and_rare_shingles(spark):
    # The words unique to each pair range from well below to well above the prefix filter length
    # (one fifth of the shingle set).
    texts = []
    for length, unique_word_counts, num_appended in [
        (404, range(0, 140, 10), 60),
        (83, range(15, 28), 1),
    ]:
        boilerplate = words(length, length)
        texts += [
            boilerplate + words((length, "unrelated", n), length) for n in range(20)
        ]
        for num_unique in unique_word_counts:
            tokens = boilerplate + words(
                (length, num_unique), num_unique + num_appended
            )
            texts += [tokens[:-num_appended], tokens]
    texts = list(map(" ".join, texts))
    assert collect_sorted_tuples(
        find_near_duplicate_components(make_corpus(spark, texts))
    ) == brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    actual = collect_sorted_tuples(
        find_near_duplicate_components(make_edge_case_corpus(spark))
    )
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    null_id_duplicate_df = (
        make_edge_case_corpus(spark)
        .filter("doc_id = 4")
        .withColumn("doc_id", lit(None))
    )
    deduplicated_df = drop_near_duplicates(
        make_edge_case_corpus(spark).union(null_id_duplicate_df)
    )
    assert deduplicated_df.columns == make_edge_case_corpus(spark).columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        make_edge_case_corpus(spark).distinct()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_components(make_corpus(spark, [])).collect() == []


def test_size_boundary_grows_with_posting_list_length_unless_lists_are_identical(spark):
    def compute_boundary(num_candidates, signature):
        entry_expr = f"struct({num_candidates} AS strangers, {signature} AS signature)"
        sets_df = spark.range(1, 100).selectExpr(
            f"transform(sequence(1, id), n -> {entry_expr}) AS entries",
            f"id * {num_candidates} AS scan_cost",
        )
        return choose_size_boundary(sets_df)

    assert [
        compute_boundary(num_candidates, "n") for num_candidates in (1, 15, 400)
    ] == [1, 8, 64]
    assert compute_boundary(400, "0") == 2
