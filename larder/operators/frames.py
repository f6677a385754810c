"""Reusable DataFrame transformation helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
)

from larder.errors import MissingColumnsError
from larder.functions import ColumnOrName
from larder.functions.parsing import build_parse_sql
from larder.runtime import checkpoint
from larder.schema import BIGINT, INT, TEXT

MAX_BROADCAST_BYTES = 32 * 2**20

# A key with more rows than this is a hot key: shuffling them all to one task would cause skew.
HOT_KEY_ROWS = 1000


def normalize_column_name(header: str) -> str:
    """Trim and lowercase a column name, replacing spaces with underscores."""
    return header.strip().lower().replace(" ", "_")


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    available = set(available)
    missing = [column for column in required if column not in available]
    if missing:
        raise MissingColumnsError(table, missing)


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the string columns listed in ``types`` into typed values, ignoring missing columns."""
    return df.selectExpr(
        *(
            (
                f"{build_parse_sql(f'`{name}`', types[name])} AS `{name}`"
                if name in types
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal.

    Spark applies this limit in every map task before the shuffle, so even a heavily skewed key
    sends only one row per task to its reducer.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_row_per_key_range_partitioned(
    df: DataFrame, key: str, order_col: str, group_col: str
) -> DataFrame:
    """Deduplicate like :func:`first_row_per_key`, range-partitioning the result by ``group_col``.

    ``order_col`` must be an integer column and ``group_col`` must not be null. Full rows are
    shuffled once and deduplicated within each group. A preliminary pass over just these three
    columns resolves hot keys and keys that span multiple groups. A second shuffle is needed only if
    there are too many of those keys to broadcast.
    """
    sort_key = coalesce(order_col, lit(-(2**63)))
    resolved_keys = prepare_lookup_table(
        df.groupBy(col(key).alias("_key"))
        .agg(
            F.min(sort_key).alias("_first"),
            min_by(group_col, sort_key).alias("_group"),
            ((F.min(group_col) < F.max(group_col)) | (count("*") > HOT_KEY_ROWS)).alias(
                "_settle"
            ),
        )
        .filter("_settle")
        .drop("_settle")
    )
    is_first = (sort_key == col("_first")) & (col(group_col) == col("_group"))
    candidates = (
        df.join(resolved_keys, col(key).eqNullSafe(col("_key")), "left")
        .filter(isnull("_first") | is_first)
        .select(df.columns)
    )
    return first_row_per_key(
        candidates.repartitionByRange(group_col, key), [group_col, key], order_col
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a derived table for joining to a much larger one.

    The table is checkpointed and its actual size measured. If small, it is broadcast, which Spark's
    size estimate for an aggregate of a huge table would prevent. Otherwise it gets its own shuffle,
    which adaptive query execution (AQE) needs in order to split a hot key on the larger side.
    """
    checkpointed_df = checkpoint(df)
    (size_bytes,) = checkpointed_df.selectExpr(
        "nvl(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return (
        broadcast(checkpointed_df)
        if size_bytes < MAX_BROADCAST_BYTES
        else checkpointed_df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_date_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly evaluate a global date aggregate, such as the max date, and return it as a literal."""
    (epoch_days,) = df.agg(unix_date(agg_expr)).first()
    return date_from_unix_date(lit(epoch_days).cast(INT))


def count_by(df: DataFrame, column: str, values: Iterable[str]) -> dict[str, int]:
    """Count the rows where ``column`` equals each of the given values."""
    count_exprs = [count_if(col(column) == value).alias(value) for value in values]
    return df.agg(*count_exprs).first().asDict()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, str | int]]
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, from string and integer literals."""

    def to_literal(name: str, value: str | int) -> Column:
        return lit(value).cast(TEXT if isinstance(value, str) else BIGINT).alias(name)

    structs = [
        struct(*(to_literal(name, value) for name, value in row.items()))
        for row in rows
    ]
    return spark.tvf.inline(array(*structs))
