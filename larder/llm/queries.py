"""Queries that run each operator on the full tables of a data directory with production parameters.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet. Large
outputs, such as texts and token ids, are reported as sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from larder.llm import packing, quality
from larder.llm.decontamination import flag_contamination
from larder.llm.documents import (
    ROW_KEY,
    in_fold,
    read_corpus_table,
    row_key,
    text_or_empty,
)
from larder.llm.fingerprints import fingerprint_documents
from larder.llm.jaccard_join import find_near_duplicate_components
from larder.llm.language_id import fit_languages, identify_languages
from larder.llm.language_model import score_documents
from larder.llm.rule_ensemble import RuleEnsemble
from larder.llm.secret_scan import PATTERN_KINDS, scan_secrets
from larder.llm.substring_dedup import remove_duplicate_substrings
from larder.llm.unigrams import unigram_scores
from larder.llm.warc.pages import archive_pages, restore_pages
from larder.runtime import new_scratch_path

__all__ = [
    "archived_pages",
    "benchmark_leaks",
    "language_model_scores",
    "near_duplicate_groups",
    "packed_pieces",
    "predicted_languages",
    "quality_scores",
    "repeated_substrings",
    "secret_findings",
    "text_fingerprints",
]

# (fold index, number of folds) of the documents held out from each model's training set.
QUALITY_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)
LANGUAGE_ID_HOLDOUT = (2, 4)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and report the result for each document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    pieces = packing.split_into_pieces(
        _read_texts(spark, data_dir), packing.CAPACITY, packing.END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_sequences(checksummed, packing.CAPACITY)


def train_quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit quality rules on the labelled documents in ``data_dir``, excluding the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return quality.fit_quality_rules(_read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 80% of the labels."""
    return quality.score_quality(
        _read_texts(spark, data_dir), train_quality_rules(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline.

    Both models are trained on six of seven folds.
    """
    documents = _read_texts(spark, data_dir)
    is_holdout = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    baseline = unigram_scores(documents, ~is_holdout)
    scored = score_documents(documents.withColumn(ROW_KEY, row_key()), ~is_holdout)
    return scored.join(baseline, ROW_KEY).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document covers half of a benchmark item, and which item it covers best."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    top_leak = get("leaks", 0)
    return flag_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        coalesce(top_leak["coverage"], lit(0.0)).alias("coverage"),
        coalesce(top_leak["n_tiles"], lit(0)).alias("n_tiles"),
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, which can be stored and compared across versions."""
    return fingerprint_documents(_read_texts(spark, data_dir)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from reference samples drawn from 75% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    is_holdout = in_fold(*LANGUAGE_ID_HOLDOUT)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, plus all spans.

    A span covers the whole pattern match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(_read_texts(spark, data_dir), whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their five-word shingles (threshold 0.8)."""
    return find_near_duplicate_components(_read_texts(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default to shared scratch space, and list the records read back."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return restore_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
