"""Shortest paths in a directed graph with non-negative edge weights."""

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.runtime.scratch import Scratch, checkpoint

# Iterations planned as one query between checkpoints. Higher cuts scheduling overhead; lower wastes fewer iterations.
_CHECKPOINT_INTERVAL = 4


def compute_shortest_paths(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``hops`` and ``length``, minimized independently, for each ``node`` that can reach a target.

    ``targets`` has a ``node`` column and ``edges`` has ``source``, ``target`` and ``length``.
    Distances propagate backwards one edge per iteration until convergence, with no iteration limit.
    """
    weighted_edges = edges.selectExpr(
        "source", "target AS node", "1 AS step_hops", "length AS step_length"
    )
    # Zero-cost self-loops carry each node's distances forward, so an iteration reads its input only once.
    nodes = targets.selectExpr("node").union(edges.selectExpr("source")).distinct()
    self_loops = nodes.selectExpr(
        "node AS source", "node", "0 AS step_hops", "0 AS step_length"
    )
    distances = targets.selectExpr("node", "0 AS hops", "bigint(0) AS length")
    with Scratch(edges.sparkSession) as scratch:
        all_edges = scratch.keep(weighted_edges.union(self_loops))
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                distances = _relax_edges(distances, all_edges)
            distances = checkpoint(distances)
            if distances.filter("improved").isEmpty():
                return distances.drop("improved")


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    min_hops = "min(hops + step_hops)"
    min_length = "min(length + step_length)"
    self_loop_filter = "FILTER (WHERE step_hops = 0)"
    improved_sql = f"NOT ({min_hops} <=> min(hops) {self_loop_filter} AND {min_length} <=> min(length) {self_loop_filter})"
    return (
        edges.join(distances, "node")
        .groupBy(*exprs("source AS node"))
        .agg(
            *exprs(
                f"{min_hops} AS hops",
                f"{min_length} AS length",
                f"{improved_sql} AS improved",
            )
        )
    )
