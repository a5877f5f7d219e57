"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct edges from larger ``node`` to smaller ``target``, without self-loops."""
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    )
    return materialize(oriented.filter(F.col("node") != F.col("target")).distinct())


def _with_parents(edges: DataFrame) -> DataFrame:
    """Add each endpoint's parent: the smallest id among the node itself and its neighbours."""
    parents = materialize(edges.groupBy("node").agg(F.min("target").alias("parent")))
    joined = edges.join(parents, "node").join(
        parents.toDF("target", "above"), "target", "left"
    )
    return materialize(joined.withColumn("above", F.coalesce("above", "target")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (its smallest reachable id) for a two-column edge list.

    The smallest node of a component has no row. Each iteration redirects a node's parent edge to
    its grandparent, and every other edge to the parents of its endpoints, until only star graphs
    remain. No adjacency list is built: a high-degree node costs a partial aggregate and a join that
    Spark can split. Each iteration is materialized, so executor loss never recomputes earlier ones.
    """
    is_tree_edge = F.col("target") == F.col("parent")
    is_converged = is_tree_edge & (F.col("target") == F.col("above"))
    next_src = F.when(is_tree_edge, F.col("node")).otherwise(F.col("parent"))
    edges = _orient_edges(edges, *edges.columns)
    while (
        not (edges_with_parents := _with_parents(edges)).filter(~is_converged).isEmpty()
    ):
        edges = _orient_edges(edges_with_parents, next_src, "above")
    return edges.toDF("node", "component_id")
