import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from larder.llm.queries import secret_findings
from larder.llm.secret_scan import (
    ALPHABET,
    EntropyRules,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
)
from tests.support import get_query_plan

# All keys and passwords in this file are fake test data.
HEX_SECRET = "9f3b7c1e5a0d48e2b6c4f81a3d5e7092"
AWS_ACCESS_KEY = "AKIA" + "Q7W2E9R4T6Y1"
HIGH_ENTROPY_SECRET = "q7Zp3KxV9mT2bLw8RfY4nJc6"


def pattern_spans(text, whole_assignments=False):
    """Return the expected pattern-based findings, computed with Python's ``re`` module."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.ASCII)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *m.span(0 if whole_assignments else m.re.groups))
        for kind, matches in matches_by_kind.items()
        for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts, rules=EntropyRules()):
    rows = collect_sorted_by_id(scan_secrets(make_corpus(spark, texts), rules))
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def test_pattern_findings_match_python_regex(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "SECRET",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "\n",
        "hunter2",
    ]
    fragments += [
        "passwd=",
        "a",
        HEX_SECRET,
        HEX_SECRET[:31],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:15],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts.append("token=secret: consumed_by_a_failing_match")
    findings = [
        [span for span in spans if span[0] != "entropy"]
        for spans in collect_findings(spark, texts)
    ]
    assert findings == list(map(pattern_spans, texts))


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    text = (
        f"😀 Token = '{HEX_SECRET}' secret=short {AWS_ACCESS_KEY} {HIGH_ENTROPY_SECRET}"
    )
    make_corpus(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_findings(spark, str(tmp_path)).collect()
    expected_pattern_spans = "assign:2:43,hex:11:43,access:58:74"
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
    assert (
        row.base_sha256 == hashlib.sha256(expected_pattern_spans.encode()).hexdigest()
    )
    assert row.spans == f"{expected_pattern_spans},entropy:75:99"


@pytest.mark.parametrize("window", [4, 20])
def test_sliding_window_entropy_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(ALPHABET[-n:], k=window + n)) for n in range(len(ALPHABET))
    ]

    def compute_entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    entropy_df = make_corpus(spark, texts).select(
        "text", max_window_entropy(col("text"), window)
    )
    for text, max_entropy in entropy_df.collect():
        windows = (
            text[start : start + window] for start in range(len(text) - window + 1)
        )
        assert max_entropy == pytest.approx(
            max(map(compute_entropy, windows)), abs=1e-9
        )


def test_entropy_detects_secrets_missed_by_patterns(spark):
    padded = "A" * 200 + HIGH_ENTROPY_SECRET + "A" * 200
    assert collect_findings(
        spark,
        [
            f"é {HIGH_ENTROPY_SECRET}.",
            HEX_SECRET.upper(),
            padded,
            f"token={HIGH_ENTROPY_SECRET}",
        ],
    ) == [
        [("entropy", 2, 26)],
        [("entropy", 0, 32)],
        [("entropy", 0, 424)],
        [("assign", 6, 30)],
    ]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(2)
    alphabets = [ALPHABET, ALPHABET[:62], ALPHABET[26:62], "0123456789ABCDEF"]
    keys = ["".join(rng.choices(alphabets[n % 4], k=32)) for n in range(400)]
    assert sum(map(bool, collect_findings(spark, keys))) >= 392


def test_entropy_threshold_depends_on_character_class(spark):
    equal_entropy_texts = ["1A2B3C4D5E" * 2, "1V2W3X4Y5Z" * 2]
    assert collect_findings(spark, equal_entropy_texts) == [[("entropy", 0, 20)], []]


def test_allowlist_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "Rindfleischetikettierungsgesetz",
        "getQuickBrownFoxJumpsOverLazyDog",
        "/usr/local/share/python3/SITE-packages",
        "3f2b8c1e-9d4a-4e6f-b7a0-5c1d2e3f4a5b",
        HIGH_ENTROPY_SECRET + "EXAMPLE",
    ]
    assert not any(collect_findings(spark, benign_texts))
    assert any(collect_findings(spark, benign_texts, EntropyRules(allowed=())))
    assert collect_findings(
        spark, [HIGH_ENTROPY_SECRET, HEX_SECRET], EntropyRules(allowed=(".",))
    ) == [[], [("hex", 0, 32)]]


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f'😀 token = "x.{HEX_SECRET}.y", {AWS_ACCESS_KEY} é',
        f"{HEX_SECRET} {HIGH_ENTROPY_SECRET}",
        "nothing",
        "",
        None,
    ]
    assert [
        row["text"]
        for row in collect_sorted_by_id(redact_secrets(make_corpus(spark, texts), "#"))
    ] == [
        '😀 token = "#", # é',
        "# #",
        "nothing",
        "",
        None,
    ]


def test_redacts_thousands_of_secrets_in_one_document(spark):
    redacted_df = redact_secrets(
        make_corpus(spark, [f"é {AWS_ACCESS_KEY} " * 20_000]), "#"
    )
    assert redacted_df.first().text == "é # " * 20_000


def test_handles_very_long_candidates(spark):
    texts = ["some_words-" * 50_000, "aB" * 50_000 + HIGH_ENTROPY_SECRET]
    assert collect_findings(spark, texts) == [[], [("entropy", 0, 100_024)]]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample):
    plan = get_query_plan(
        scan_secrets(redact_secrets(spark.read.parquet(f"{sample}/documents.parquet")))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_handles_edge_case_rows(spark):
    for row in collect_edge_case_results(scan_secrets(make_edge_case_corpus(spark))):
        assert [tuple(span.values()) for span in row["secrets"]] == pattern_spans(
            row["text"] or ""
        )
    changed_df = redact_secrets(make_edge_case_corpus(spark)).exceptAll(
        make_edge_case_corpus(spark)
    )
    assert [row[:2] for row in changed_df.collect()] == [(-8, "[SECRET]")]


def test_handles_empty_corpus(spark):
    assert scan_secrets(make_corpus(spark, [])).collect() == []
