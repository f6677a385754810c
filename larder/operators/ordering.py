"""Row numbers and running totals that never sort a whole table, or a whole group, in one task.

Rows are range-partitioned by sort key into partitions of roughly equal size. Each is processed
independently and then offset by the totals of the preceding partitions. Range boundaries are
sampled, so the data is checkpointed to keep partitions stable across both passes and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from larder.functions import ColumnOrName
from larder.runtime import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 as ``output_col``. ``order_by`` must be a total order."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition, regardless of table size.
    partition_stats = (
        partitioned_df.groupBy("_block").agg(F.min("_slot"), count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"_slot + array({offsets_sql})[_block]")
    return partitioned_df.withColumn(output_col, row_number).drop("_block", "_slot")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry of ``sums``.

    ``order_by`` must be a total order within each group, and the summed values must not be null.
    Summing a literal 1 ranks the rows. Large groups are spread over as many partitions as needed.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    join_key = struct("_block", *group_by)

    group_window = Window.partitionBy(*group_by).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy("_block", *group_by)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            join_key.alias("_piece"),
            count("*").over(preceding_window).alias("_earlier_blocks"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in sums)
            ).alias("_carried"),
        )
        .filter("_earlier_blocks > 0")
    )

    running_window = (
        Window.partitionBy("_block", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (
            F.sum(value).over(running_window) + coalesce(f"_carried.{name}", lit(0))
        ).alias(name)
        for name, value in sums.items()
    ]
    # Only a partition's first group can start in an earlier partition, so at most one row per
    # partition is broadcast.
    return partitioned_df.join(
        broadcast(offsets_df), join_key == col("_piece"), "left"
    ).select(*df.columns, *running_totals)
