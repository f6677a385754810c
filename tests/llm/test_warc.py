import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import length, lit

from larder.llm.warc.pages import archive_pages, restore_pages
from larder.llm.warc.records import MalformedArchiveError, format_record, gzip_member
from larder.llm.warc.source import WarcReader, WarcWriter, read_warc
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_corpus
from tests.support import get_query_plan, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic records that mimic a third-party writer's formatting. One payload resembles a record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n\tline\r\n"
    b"content-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 5031\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n" + b"x" * 5000 + b"\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\n"
    b"Content-Length: 2\r\n\r\n\xff\0\r\n\r\n",
]
LAYOUTS = {
    "plain.warc": b"".join(THIRD_PARTY_RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "skippable.warc.gz": b"".join(
        gzip_member(record, 1) for record in THIRD_PARTY_RECORDS
    ),
}


def scan_partitions(path, **options):
    """Scan WARC files without Spark and return the rows of each partition."""
    reader = WarcReader({"path": path.as_uri(), **options})
    partitions = map(reader.read, reader.partitions())
    return [
        [row for batch in partition for row in batch.to_pylist()]
        for partition in partitions
    ]


@pytest.mark.parametrize("name", LAYOUTS)
def test_reads_each_layout_with_and_without_payloads(tmp_path, name):
    (tmp_path / name).write_bytes(LAYOUTS[name])
    (rows,), (header_only_rows,) = scan_partitions(tmp_path), scan_partitions(
        tmp_path, payloads="false"
    )
    assert [
        (row["record_type"], row["http_header"], row["payload"]) for row in rows
    ] == [
        ("warcinfo", None, b""),
        ("response", "HTTP/1.1 200 OK", b"WARC/1.0\r\n\r\n" + b"x" * 5000),
        ("resource", None, b"\xff\0"),
    ]
    assert rows[0]["headers"] == [("x-note", "folded line")]
    assert header_only_rows == [
        row | {"http_header": None, "payload": None} for row in rows
    ]


@pytest.mark.parametrize("payloads", ["true", "false"])
@pytest.mark.parametrize("name", LAYOUTS)
def test_truncated_file_raises_error_with_file_name(tmp_path, name, payloads):
    (tmp_path / name).write_bytes(LAYOUTS[name][:-5])
    with pytest.raises(MalformedArchiveError, match=name):
        scan_partitions(tmp_path, payloads=payloads)


@pytest.mark.parametrize("gzip_level", ["0", "1"])
def test_splits_large_files_and_discards_uncommitted_attempts(tmp_path, gzip_level):
    payloads = [random.Random(seed).randbytes(20_000) for seed in range(150)]
    writer = WarcWriter(
        {"path": tmp_path.as_uri(), "gzip_level": gzip_level, "file_bytes": 2**21}
    )
    _, retry_commit_message = (
        writer.write(iter([pa.record_batch({"payload": payloads})])) for _ in range(2)
    )
    assert scan_partitions(tmp_path) == [[]]

    writer.commit([retry_commit_message])
    partitions = scan_partitions(tmp_path, split_bytes=2**19)
    assert (
        len(list(tmp_path.iterdir())) == 4
        and len(partitions) >= 5
        and len(scan_partitions(tmp_path)) == 1
    )
    assert sorted(
        row["payload"] for partition in partitions for row in partition
    ) == sorted(payloads)


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain.warc"])
    records_df = read_warc(spark, str(tmp_path))
    materialized_df = spark.createDataFrame(records_df.toArrow())
    for condition in [
        "record_type IN ('response', 'resource') AND content_length < 10",
        "NOT startswith(target_uri, 'ftp')",
        "NOT target_uri <=> 'http://a.example/'",
        "target_uri IS NULL",
        "record_type NOT IN ('resource', NULL)",
        "contains(target_uri, 'example') AND length(payload) > 2",
    ]:
        actual_df = read_warc(spark, str(tmp_path), condition)
        expected_df = materialized_df.filter(condition)
        assert collect_sorted_tuples(actual_df, "record_type") == collect_sorted_tuples(
            expected_df, "record_type"
        ), condition
    assert records_df.filter("record_type = 'response'").union(records_df).count() == 4
    assert records_df.count() == 3


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    record = format_record(
        [("WARC-Type", "resource")], random.Random(1).randbytes(50_000)
    )
    # Deliberately corrupt the payload so that decompressing it would fail.
    corrupted_member = bytearray(gzip_member(record, 1))
    corrupted_member[30_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted_member + gzip_member(THIRD_PARTY_RECORDS[1], 1)
    )

    responses_df = read_warc(spark, str(tmp_path), "record_type = 'response'")
    assert "EqualTo(record_type,response)" in get_query_plan(responses_df)
    assert collect_sorted_tuples(responses_df, length("payload")) == [(5012,)]
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    long_html = "é" * 50
    short_html = "s" * 99
    archive_dir = tmp_path / "with space"
    rows = [
        (9, "u\r\nWARC-Type: x", long_html),
        (3, None, long_html),
        (None, "v", long_html),
    ]
    rows += [(4, "w", short_html), (5, "w", short_html), (6, "x", None)]
    archive_pages(spark.createDataFrame(rows, PAGE_SCHEMA), str(archive_dir))

    restored_df = restore_pages(spark, str(archive_dir))
    assert collect_sorted_tuples(
        restored_df, "page_id", "record_type", "refers_to", "payload_bytes", "url"
    ) == [
        (None, "revisit", 3, 100, "v"),
        (3, "response", None, 100, None),
        (4, "response", None, 99, "w"),
        (5, "response", None, 99, "w"),
        (6, "response", None, 0, "x"),
        (9, "revisit", 3, 100, "u%0D%0AWARC-Type: x"),
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.gz")
    )
    assert (content.count(long_html.encode()), content.count(short_html.encode())) == (
        1,
        2,
    )


def test_edge_case_rows_round_trip_through_archive(spark, tmp_path):
    pages_df = make_edge_case_corpus(spark).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    conflicting_columns = dict.fromkeys(["url", "payload", "digest"], lit(None))
    archive_pages(pages_df.withColumns(conflicting_columns), str(tmp_path))
    restored_df = restore_pages(spark, str(tmp_path)).select(
        "page_id", "payload", "payload_digest"
    )
    payloads = [(page_id, (html or "").encode()) for page_id, html in EDGE_CASE_ROWS]
    expected = [(*page, hashlib.sha256(page[1]).hexdigest()) for page in payloads]
    assert sorted(collect_sorted_tuples(restored_df), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"))
    assert restore_pages(spark, str(tmp_path / "new")).collect() == []
