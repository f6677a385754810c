"""Shared conventions and helpers for document tables.

All operators treat null text as empty. ``doc_id`` may be null or duplicated: each row is a separate
document and gets its own result. Other columns pass through unchanged, except that a result column
replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    unhex,
    xxhash64,
)

from larder.llm.joins import join_aggregate
from larder.sources.storage import join

ROW_KEY = "row_key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def row_key() -> Column:
    """Return a 16-byte hash key that identifies a row by its id and text."""
    return unhex(md5(concat_ws(":", "doc_id", xxhash64(text_or_empty()))))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias(ROW_KEY), text_or_empty().alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct only once."""
    temp_col = unused_column_name(documents, "_record")
    with_struct = documents.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def join_on_row_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``documents`` to ``results``, which must have at most one row per row key."""
    join_key = unused_column_name(documents, ROW_KEY)
    results = results.withColumnRenamed(ROW_KEY, join_key)
    keyed = documents.drop(*results.columns).withColumn(join_key, row_key())
    return join_aggregate(keyed, results, [join_key], "left").drop(join_key)
