"""Joins and graph operations that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, struct

from larder.sources import Output


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage, for use in iterative joins.

    A checkpoint would retain the size estimate, which each join squares until planning stalls.
    """
    return Output(df.sparkSession, "step").overwrite("rows", df)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to an aggregate that was just grouped by the same keys.

    Adaptive query execution splits a skewed key only if both sides are shuffled for the join, but
    the aggregate would reuse its partitioning. Wrapping the keys in a struct forces the shuffle.
    """
    join_key = struct(*keys)
    agg_df = agg_df.withColumn("_on", join_key).drop(*keys)
    return df.withColumn("_on", join_key).join(agg_df, "_on", how).drop("_on")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``pairs`` is a two-column edge list. The smallest node of a component gets no row of its own.
    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase
    the edge count and converge in few iterations even on long chains.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("component")
    )
    edges = materialize(edges.filter("node != component").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array((node, true), (component AS node, false)))"
    )
    nodes = endpoints.toDF("node", "points").groupBy("node")
    return (
        not nodes.agg(expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "component")
    return join_aggregate(edges, min_neighbors, ["component"], "left").selectExpr(
        "node", "nvl(lowest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return (
        join_aggregate(edges, _min_neighbors(edges), ["node"])
        .selectExpr(
            "if(component = lowest, node, component) AS node", "lowest AS component"
        )
        .distinct()
    )
