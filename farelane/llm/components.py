"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from farelane.operators.joins import lookup_join
from farelane.operators.reuse import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (node, other) edges, return each node with its component's smallest node as `other`.

    These root nodes get no row of their own. In each iteration, every node takes its smallest
    neighbour as its parent and all edges move up one level, halving the tree depth. Iterations are
    materialized, so losing an executor never recomputes more than one.
    """
    edges = materialize(
        _orient_edges(edges.select("node", "other")).distinct(), "links"
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        other_parents = parents.toDF("other", "others_parent")
        joined = lookup_join(
            lookup_join(edges, parents, "node"), other_parents, "other", "left"
        )
        is_tree_edge = col("other") == col("parent")
        if joined.where(~is_tree_edge | col("others_parent").isNotNull()).isEmpty():
            return edges
        next_edges = joined.select(
            when(is_tree_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("others_parent", "other").alias("other"),
        )
        edges = materialize(_orient_edges(next_edges).distinct(), "links")


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's `component_id`, defaulting to its `doc_id` if it is not in `components`."""
    joined = lookup_join(
        df, components.toDF("doc_id", "component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    cols = ("node", "other")
    return (
        edges.where("node != other").select(greatest(*cols), least(*cols)).toDF(*cols)
    )
