"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import MaterializeFn
from quayside.operators.joins import lookup_join


def connected_components(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. Chains converge in a logarithmic number of
    iterations, and no step collects all of a node's neighbors in one task.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, materialize), materialize)
    return edges


def _large_star(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Redirect each edge to the smallest parent of its current parent, if there is one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .toDF("parent", "lowest")
    )
    joined = lookup_join(edges, materialize(min_parents), ["parent"])
    return materialize(
        joined.select("node", F.coalesce("lowest", "parent").alias("parent")).distinct()
    )


def _small_star(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Keep only each node's smallest parent and connect its other parents to that parent."""
    parent_stats = edges.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("n")
    )
    multi_parent_nodes = materialize(parent_stats.filter("n > 1"))
    if multi_parent_nodes.isEmpty():
        return edges
    node = F.when(F.col("parent") > F.col("lowest"), F.col("parent")).otherwise(
        F.col("node")
    )
    new_edges = lookup_join(edges, multi_parent_nodes, ["node"], count="n").select(
        node, F.coalesce("lowest", "parent")
    )
    return materialize(new_edges.toDF("node", "parent").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    is_inner = F.expr("max(has_parent) = 1 AND count(*) > 1 AS is_inner")
    return endpoints.groupBy("node").agg(is_inner).filter("is_inner").isEmpty()
