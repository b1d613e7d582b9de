"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Materializer


def connected_components(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each ``node`` with its ``root``, the smallest node in its component.

    Roots have no row of their own. Each step only aggregates minima and joins them back, so no task collects a node's
    adjacency list. A chain of n nodes converges in about log n steps, each materialized with ``materializer``.
    """
    edges = materializer(
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materializer(_large_star(edges))
        edges = materializer(_small_star(edges))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = null_safe_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = null_safe_join(edges, _find_min_neighbours(edges), ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge, the one to its root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_child)")
    violation_flags = endpoints.groupBy("id").agg(
        *exprs("any(is_child) AND count(*) > 1 AS tangled")
    )
    return not violation_flags.selectExpr("any(tangled)").first()[0]
