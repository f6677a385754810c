"""Archive web pages to WARC with payload deduplication, and restore them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    try_element_at,
    when,
)

from larder.llm.documents import text_or_empty
from larder.llm.warc.source import read_warc, write_warc
from larder.runtime import checkpoint

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the smallest id is written as a response and the
    rest as revisit records referring to it. Null ids sort last, and a null id or URL is omitted
    from the header. Rows that duplicate a response in all three columns are also responses, with
    the same record id. Other columns are ignored. ``captured_at`` defaults to the current time.
    """
    payload = col("payload")
    digest = col("digest")
    records = pages.select(
        "page_id",
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2(payload, 256))
    records = records.withColumn(
        "record_id", _record_id(struct("page_id", "url", "digest"))
    )

    original_record_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    # Checkpoint to give this join side its own shuffle, so that Spark can split a skewed digest.
    originals = checkpoint(
        records.filter(length(payload) >= min_revisit_bytes)
        .groupBy(digest)
        .agg(original_record_id.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    warc_date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = create_map(
        lit(PAGE_ID_FIELD),
        col("page_id").cast("string"),
        lit("WARC-Profile"),
        when(is_revisit, REVISIT_PROFILE),
    )
    write_warc(
        records.join(originals, "digest", "left").select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "record_id",
            lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            col("url").alias("target_uri"),
            when(is_revisit, col("original")).alias("refers_to"),
            concat(lit("sha256:"), digest).alias("payload_digest"),
            lit("application/http; msgtype=response").alias("content_type"),
            headers.alias("headers"),
            concat(lit(HTTP_HEADER), length(payload)).alias("http_header"),
            when(~is_revisit, payload).alias("payload"),
        ),
        archive_dir,
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived pages, resolving each revisit record to the payload of its response.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a revisit),
    ``payload``, and ``payload_bytes`` and ``payload_digest`` computed from the bytes read. The
    last four are null for a revisit whose response is not in ``archive_dir``.
    """
    page_id = try_element_at("headers", lit(PAGE_ID_FIELD.lower())).try_cast("long")
    page_columns = [
        page_id.alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    payload_columns = [
        "payload",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    responses = read_warc(spark, archive_dir, "record_type = 'response'")
    originals = responses.select(
        "record_id", page_id.alias("refers_to"), *payload_columns
    )
    revisit_pages = (
        read_warc(spark, archive_dir, "record_type = 'revisit'", payloads=False)
        .select(*page_columns, col("refers_to").alias("record_id"))
        .join(originals.dropDuplicates(["record_id"]), "record_id", "left")
    )
    response_pages = responses.select(
        *page_columns, lit(None).cast("long").alias("refers_to"), *payload_columns
    )
    return response_pages.unionByName(revisit_pages.drop("record_id"))


def _record_id(natural_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    return regexp_replace(
        md5(to_json(natural_key)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
