"""Compute the connected components of an edge list using iterative joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.llm.hot_groups import group_totals, join_totals
from shelfcast.sources.folders import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest node in its component.

    ``input_edges`` has two columns of the same orderable type. In each iteration, a node's parent is its smallest
    neighbour; the node is relinked to its grandparent and its other edges move to the parent. Path lengths halve,
    the edge count never grows, and the edges of a high-degree root are never concentrated in one task.
    """
    edges = _orient_edges(input_edges, *map(col, input_edges.columns))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = _with_grandparent(edges, parents).join(parents, "node")
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        edges = _orient_edges(joined_df, src, coalesce("beyond", "root"))
    return edges


def merge_components(components: DataFrame, root_edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with additional edges between its roots."""
    root_mapping = connected_components(root_edges)
    return root_mapping.union(
        _with_grandparent(components, root_mapping).select(
            "node", coalesce("beyond", "root")
        )
    )


def _with_grandparent(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Add a ``beyond`` column with the parent of each edge's ``root``, or null if it has no parent."""
    return join_totals(
        edges,
        group_totals(edges, "root").join(
            parents.toDF("root", "beyond"), "root", "left"
        ),
        "root",
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return stored(df.filter(src != dst).select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("larger", "end"))
    is_violation = (count("*") > 1) & (F.max("larger") == 1)
    return (
        endpoints.groupBy("end")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
