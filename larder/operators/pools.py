"""Match requests to candidates in the same region, falling back to the whole network.

Every candidate belongs to two pools, its regional pool and the network-wide pool, and every request
is assigned to exactly one pool. Requests are never cross-joined with their candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    when,
)

from larder.functions.choices import seeded_random_below
from larder.functions.numbers import integer_divide
from larder.operators.frames import prepare_lookup_table
from larder.operators.ordering import with_running_totals
from larder.runtime import run_concurrently
from larder.schema import BIGINT

_NETWORK_POOL = "network"


def _regional_pool() -> Column:
    return concat(lit("region "), "region")


def assign_pools(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into one row per ``pool``: its ``region``, if any, and the network."""
    pools = array_compact(array(_regional_pool(), lit(_NETWORK_POOL)))
    return candidates.withColumn("pool", explode(pools))


def join_pool(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Join each request to the ``pools`` row for its ``region``, falling back to the network pool.

    ``same_region`` is true for a regional match. The pool columns are null if neither pool exists.
    """
    available_pools = pools.select(col("pool").alias("_own"))
    return (
        requests.join(available_pools, _regional_pool() == col("_own"), "left")
        .withColumns(
            {
                "same_region": col("_own").isNotNull(),
                "pool": coalesce("_own", lit(_NETWORK_POOL)),
            }
        )
        .drop("_own")
        .join(pools, "pool", "left")
    )


def sample_candidate(
    requests: DataFrame,
    request_key: str,
    candidates: DataFrame,
    candidate_key: str,
    seed: int,
    weight: Column | None = None,
) -> DataFrame:
    """Sample a candidate per request, adding ``candidate_key``, ``same_region`` and ``candidates``.

    Sampling probability is proportional to ``weight``, a non-negative integer. Sampling is uniform
    if no weight is given or all weights in a pool are 0.

    The candidates in a pool cover consecutive ranges of cumulative weight. These are split into
    buckets of the average range length, so a request's random draw is matched by an equi-join on
    the bucket, which contains two candidates on average.
    """
    weight = lit(1) if weight is None else weight
    members = assign_pools(
        candidates.select(candidate_key, "region", weight.cast(BIGINT).alias("_weight"))
    ).drop("region")
    pool_aggs = [count("*").alias("candidates"), F.sum("_weight").alias("_pool_weight")]
    running_total_cols = {"_rank": lit(1), "_weight_so_far": col("_weight")}
    pools, ranked = run_concurrently(
        requests.sparkSession,
        lambda: prepare_lookup_table(members.groupBy("pool").agg(*pool_aggs)),
        lambda: with_running_totals(
            members, ["pool"], [candidate_key], running_total_cols
        ),
    )

    is_weighted = col("_pool_weight") > 0
    total_weight = when(is_weighted, col("_pool_weight")).otherwise(col("candidates"))
    bucket_size = integer_divide(total_weight + col("candidates") - 1, "candidates")
    end = when(is_weighted, col("_weight_so_far")).otherwise(col("_rank"))
    start = end - when(is_weighted, col("_weight")).otherwise(1)
    buckets = sequence(
        integer_divide(start, bucket_size), integer_divide(end - 1, bucket_size)
    )
    candidate_ranges = (
        ranked.join(pools, "pool")
        .filter(start < end)
        .select(
            candidate_key,
            col("pool").alias("_holder_pool"),
            start.alias("_start"),
            end.alias("_end"),
            explode(buckets).alias("_book"),
        )
    )

    random_draw = col("_ticket")
    join_condition = (
        (col("pool") == col("_holder_pool"))
        & (integer_divide(random_draw, bucket_size) == col("_book"))
        & (random_draw >= col("_start"))
        & (random_draw < col("_end"))
    )
    return (
        join_pool(requests, pools)
        .withColumn(
            "_ticket",
            seeded_random_below(total_weight, seed, candidate_key, request_key),
        )
        .join(candidate_ranges, join_condition, "left")
        .select(*requests.columns, candidate_key, "same_region", "candidates")
        .fillna(0, ["candidates"])
    )
