"""Distributed connected components for graphs of any size."""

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

from starsift.llm.tables import materialize_stage
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest reachable node. Roots are omitted.

    Nodes can be of any orderable type. In each iteration, a node picks its smallest neighbour as
    parent, shortcuts to its grandparent, and moves its other edges to its parent (Liu and Tarjan,
    2019). The edge count never grows, and the iteration count is logarithmic in the longest path.
    """
    edges = materialize_stage(_orient_edges(edges_df, col(src_col), col(dst_col)))
    while not _is_star_forest(edges):
        parents = materialize_stage(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined = lookup_join(
            lookup_join(edges, parents, "node"), parents.toDF("root", "beyond"), "root"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        prev_edges = edges
        edges = materialize_stage(
            _orient_edges(joined, new_src, coalesce("beyond", "root"))
        )
        release(prev_edges, parents)
    return edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0
