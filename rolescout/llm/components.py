"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from rolescout.llm.workspace import Workspace
from rolescout.operators.joins import join_totals


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``id`` in a two-column edge list to its ``component``, the minimum id (root) it connects to.

    Minima are aggregated map-side and joined back, so no task collects all neighbours of a node.
    """
    parent_edges = edges.select(
        greatest(*edges.columns).alias("id"), least(*edges.columns).alias("parent")
    )
    parent_edges = workspace.table(
        parent_edges.filter(col("id") != col("parent")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = workspace.table(
            _small_star(workspace.table(_large_star(parent_edges)))
        )
    return parent_edges.withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("id", lit(True).alias("is_child")).union(
        edges.select("parent", lit(False))
    )
    node_stats = endpoints.groupBy("id").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return node_stats.filter(col("is_child") & (col("n_links") > 1)).count() == 0


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = join_totals(
        edges,
        _find_min_parents(edges).withColumnRenamed("id", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("id", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("id")).otherwise(col("parent"))
    joined = join_totals(edges, _find_min_parents(edges), ["id"])
    return joined.select(child.alias("id"), col("lowest").alias("parent")).distinct()
