"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve the input
columns; the last returns the sequence chunks with their token ids. See each operator for how it
handles null text, null or duplicate ids, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from larder.llm.decontamination import drop_contaminated
from larder.llm.documents import read_corpus_table, unused_column_name
from larder.llm.jaccard_join import drop_near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.quality import drop_low_quality
from larder.llm.queries import train_quality_rules
from larder.llm.secret_scan import redact_secrets
from larder.runtime import new_scratch_path
from larder.sources.storage import join


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules trained on ``labels``. A no-op if there are no labels."""
    return drop_low_quality(docs, train_quality_rules(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap at least half of any ``benchmark`` item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = unused_column_name(docs, "_original")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, col("text")))
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col(original_text_col), length("text"))
        redacted_df = redacted_df.withColumn(
            "n_chars", n_chars.otherwise(col("n_chars"))
        )
    return redacted_df.drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4096-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output to Parquet and return the final one.

    Outputs go to new subdirectories of ``output_dir``, which defaults to a session scratch path.
    """
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            join(base_path, name), compression="zstd"
        )
        docs = spark.read.parquet(join(base_path, name))
    return docs
