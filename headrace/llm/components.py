"""Cluster duplicate rows into connected components without materializing the full edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headrace.llm.frames import Columns
from headrace.operators.joins import skew_safe_join
from headrace.session import materialize

EDGE_SUMMARY_SCHEMA = "node long, parent long, links long"


def tile_key_columns(block: Column, other_block: Column) -> list[Column]:
    """Return the ``low`` and ``high`` key columns that identify the tile for a pair of row blocks."""
    return [
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    ]


def summarize_edges(
    ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Aggregate one task's edges between row indices ``left`` and ``right`` into one row per connected id.

    Each row holds the smallest id reachable through these edges and the neighbour count, weighted by ``copy_counts``.
    """
    nodes, row_to_node = np.unique(ids, return_inverse=True)
    src, dst = row_to_node[left], row_to_node[right]
    degrees = np.bincount(src, copy_counts[right], len(nodes)) + np.bincount(
        dst, copy_counts[left], len(nodes)
    )
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    has_edges = degrees > 0
    return {
        "node": nodes[has_edges],
        "parent": nodes[parent[has_edges]],
        "links": degrees[has_edges].astype(np.int64),
    }


def summarize_core_edges(members: DataFrame) -> DataFrame:
    """Summarize the edges from each ``node`` to all other nodes in its ``core`` by summing their ``copies``."""
    members = materialize(members, "cores")
    totals = members.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    return skew_safe_join(members, totals, ["core"], "inner").selectExpr(
        "node", "parent", "total - copies AS links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given ``(node, parent)`` edges with ``parent <= node``.

    Root nodes have no output row. Each iteration points every node at its grandparent and links its other
    parents to the smallest one, so the iteration count is logarithmic in the path length.
    Each iteration is materialized to shared storage. Partial aggregation and salting of hot parent keys
    distribute components of any size across tasks.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    edges = edges.where(parent < node).select(node, parent)
    while True:
        # AQE cannot split a skewed join against an aggregate on the same key unless the aggregate is materialized first.
        min_parents_df = materialize(
            edges.groupBy(node).agg(F.min(parent).alias("lowest")), "parents"
        )
        joined = skew_safe_join(
            edges, min_parents_df.toDF("parent", "above"), ["parent"]
        ).join(min_parents_df, "node")
        src = F.when(parent == min_parent, node).otherwise(min_parent)
        dst = F.coalesce("above", parent)
        updated_edges = joined.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
        edges = materialize(updated_edges.where(parent < node).distinct(), "components")
        if _is_star_forest(edges):
            return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "parent", F.lit(0)).alias("id", "is_child")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return node_stats.where("is_child = 1 AND edges > 1").isEmpty()


def with_component_ids(members: DataFrame, edge_summary: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` columns. Each ``node`` represents ``copies`` exact duplicates."""
    edge_summary = materialize(edge_summary, "links")
    degrees = edge_summary.groupBy("node").agg(F.sum("links").alias("links"))
    connected_nodes = degrees.join(connected_components(edge_summary), "node", "left")
    return members.join(connected_nodes, "node", "left").withColumns(
        {
            "n_links": F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
            "component_id": F.coalesce("parent", "node"),
        }
    )
