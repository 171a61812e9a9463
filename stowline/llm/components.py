"""Local and distributed connected components for graphs with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from stowline.llm.tasks import Columns, map_batches
from stowline.sources.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"

# Graphs with up to this many edges (32 MB) are finished in one task to avoid more shuffle rounds.
MAX_EDGES_PER_TASK = 2 << 20


class UnionFind:
    """Vectorized union-find over ``range(size)``.

    A task adds every pair it finds and emits at most one edge per node, however dense the graph.
    """

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of nodes."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self, node_ids: np.ndarray) -> Columns:
        """Return an edge from each non-root node to its root, with both mapped to ``node_ids``."""
        nodes = np.arange(len(node_ids))
        roots = self.roots(nodes)
        return node_ids[roots != nodes], node_ids[roots[roots != nodes]]

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Find each node's root, the smallest member of its component, using path halving."""
        while ((parents := self._parent[nodes]) != nodes).any():
            self._parent[nodes] = self._parent[parents]
            nodes = self._parent[nodes]
        return nodes


def with_connected_components(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component.

    ``nodes_df`` has one row per ``node``; ``edges_df`` has the columns of ``EDGE_SCHEMA``.
    """
    node_roots_df = nodes_df.join(
        roots(edges_df, max_edges_per_task), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    component_ids_df = node_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    # AQE splits a giant component's skewed partition only if neither join side is an aggregate.
    return node_roots_df.join(materialize(component_ids_df), "root")


def roots(
    raw_edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converge in a roughly
    logarithmic number of rounds. Each round is materialized to shared storage.
    """
    edges_df = _materialize_edges(raw_edges_df)
    while edges_df.count() > max_edges_per_task:
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _materialize_edges(
            _small_star(_materialize_edges(_large_star(edges_df)))
        )
    return materialize(
        map_batches(edges_df.coalesce(1), _compute_local_components, EDGE_SCHEMA)
    )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return materialize(edges_df.where("node != root").select(*endpoints).distinct())


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    return edges_df.join(_find_min_neighbours(edges_df), "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("uses")
    )
    return degrees_df.where("points AND uses > 1").isEmpty()


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        node_ids, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        union_find = UnionFind(len(node_ids))
        union_find.link(*node_indices.reshape(2, -1))
        yield union_find.links(node_ids)
