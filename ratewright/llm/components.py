"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratewright.operators.joins import look_up
from ratewright.sources.workspace import Materializer


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return (node, parent) for each non-root node; parent is its component's smallest node.

    ``input_edges`` has two node columns. The iteration count is logarithmic in the node count.
    Each iteration is stored by ``materializer`` and uses only min aggregations and joins, so a
    node's neighbours are never collected in a single task.
    """
    node_pairs = input_edges.toDF("a", "b").filter("a <> b")
    edges = materializer(
        node_pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges


def _min_parents(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent")).toDF(key_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = look_up(edges, _min_parents(edges, "parent"), key="parent")
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = look_up(edges, _min_parents(edges, "node"), key="node")
    reparented_df = joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return reparented_df.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    node_roles = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    role_counts = node_roles.groupBy("id").agg(
        expr("count_if(is_child) + int(any(NOT is_child)) AS n")
    )
    return role_counts.filter("n > 1").count() == 0
