"""Shortest path lengths and PageRank over edges with ``source``, ``target`` and ``weight``.

Both use message passing, with one join and one aggregation per iteration. Every node gets a
self-loop, flagged ``keep``, that carries its own value, so each iteration reads the previous one
only once and several iterations run as one job. Values are checkpointed to shared storage after
each job, which truncates the lineage and limits recomputation after executor loss to that job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, when

from stowline.operators.joins import skew_aware_join, find_skewed_keys, salted_join
from stowline.sources.sizing import estimate_size_bytes, fits_broadcast
from stowline.sources.storage import materialize

ITERATIONS_PER_JOB = 10
_EDGE_BYTES_PER_TASK = 1 << 20


def shortest_path_lengths(edges: DataFrame, start: str | None) -> DataFrame:
    """Return each ``node`` with its minimum ``hops`` from ``start``, or null if unreachable."""
    graph = _with_self_loops(edges)
    initial_hops = when(col("node") == lit(start), 0)
    min_hops = F.min(col("value") + when(col("keep"), 0).otherwise(1))
    changed = ~col("value").eqNullSafe(col("before"))
    return _iterate_until_converged(graph, initial_hops, min_hops, changed).select(
        "node", col("value").alias("hops")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, within relative error ``tolerance``.

    Scores are proportional to the solution of ``x = 1 + damping * (weighted sum of incoming x)``,
    which also handles dangling nodes. If an iteration changes no value by more than d, every value
    is within relative error d of that solution. Normalizing to sum to 1 roughly doubles the error.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie in [0, 1) and the tolerance must be positive"
        )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = skew_aware_join(
        edges, out_weights, "source", unique_right=True
    ).withColumn("weight", damping * col("weight") / col("outflow"))
    new_rank = 1 + F.sum(col("value") * col("weight"))
    changed = F.abs(col("value") - col("before")) > tolerance / 2.5
    ranks = _iterate_until_converged(
        _with_self_loops(transitions), lit(1 / (1 - damping)), new_rank, changed
    )
    return ranks.select(
        "node", (col("value") / ranks.agg(F.sum("value")).scalar()).alias("score")
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    original_edges = edges.select("source", "target", "weight", lit(False))
    self_loops = nodes.select("node", "node", lit(0), lit(True))
    return materialize(
        original_edges.union(self_loops).toDF("node", "target", "weight", "keep")
    )


def _iterate_until_converged(
    edges: DataFrame, initial: Column, agg_expr: Column, changed: Column
) -> DataFrame:
    """Update each node's value with ``agg_expr`` over its incoming edges until convergence."""
    skewed_nodes = None if fits_broadcast(edges) else find_skewed_keys(edges, "node")
    # Scale the partition count with graph size: shuffle scheduling overhead dominates small graphs.
    num_partitions = 1 + estimate_size_bytes(edges) // _EDGE_BYTES_PER_TASK
    target_node = col("target").alias("node")
    aggregates = agg_expr.alias("value"), F.max(when(col("keep"), col("value"))).alias(
        "before"
    )
    values = edges.where("keep").select("node", initial.alias("value"))
    while True:
        values = values.coalesce(num_partitions)
        for _ in range(ITERATIONS_PER_JOB):
            if skewed_nodes is None:
                messages = values.join(broadcast(edges), "node")
            else:
                messages = salted_join(edges, skewed_nodes, values, {}, "node", "inner")
            values = messages.groupBy(target_node).agg(*aggregates)
        values = materialize(values)
        if values.where(changed).isEmpty():
            return values
