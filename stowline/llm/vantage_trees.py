"""An exact Hamming self-join of 64-bit fingerprints with vantage-point trees.

A node splits its fingerprints by their distance to one of them, the vantage point. By the triangle
inequality, a fingerprint further than the radius from that boundary has no match across it.

The top of the tree (the routing tree) is built from a sample and its leaves are the shards. Each
fingerprint is indexed in one shard (``residents``) and probes those whose boundaries it overlaps
(``visitors``); each task builds the rest of the tree for its shard. Probes originate only on the
inner side of a boundary, so a tree never compares a pair twice.

A tree over n fingerprints takes about n ** 1.75 steps, so inputs in the millions use a forest.
When split into ``radius + 1`` blocks, two matching fingerprints agree in at least one; there is a
tree for each block and each value of its first bits. Blocking affects the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from stowline.llm.arrays import run_start_mask
from stowline.llm.components import EDGE_SCHEMA, UnionFind
from stowline.llm.tasks import Columns, map_batches
from stowline.sources.sizing import get_shuffle_partitions

# Target number of fingerprints indexed per shard, and of probes a task processes at a time.
SHARD_SIZE = 2 << 20

# Target number of fingerprints per tree of a forest, subject to the bits available in a block.
TREE_SIZE = 1 << 16

_MAX_TREE_BITS = 16
_MIN_SHARD_SIZE = 256
_SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 48
_PROBES_PER_COMPARISON = 4096
_EMPTY_FINGERPRINTS = np.zeros(0, np.uint64)


class FingerprintGroup(NamedTuple):
    """A branch's indexed fingerprints (``residents``) and the probes to match (``visitors``)."""

    residents: np.ndarray
    visitors: np.ndarray


class VantageSplit(NamedTuple):
    """A split whose inner side holds the fingerprints within ``distance`` of ``vantage``."""

    vantage: np.uint64
    distance: int

    @classmethod
    def halving(cls, fingerprints: np.ndarray) -> VantageSplit:
        """Return the most even split of two or more distinct fingerprints around one of them."""
        vantage = fingerprints[len(fingerprints) // 2]
        cumulative_counts = np.cumsum(
            np.bincount(np.bitwise_count(fingerprints ^ vantage))
        )[:-1]
        return cls(
            vantage, int(np.abs(2 * cumulative_counts - len(fingerprints)).argmin())
        )

    def divide(
        self, group: FingerprintGroup, radius: int, self_join: bool = True
    ) -> tuple[FingerprintGroup, FingerprintGroup]:
        """Return the inner and outer branches, each with only the probes that can match in it."""
        indexed, probes = group
        indexed_distances = np.bitwise_count(indexed ^ self.vantage).view(np.int8)
        probe_distances = np.bitwise_count(probes ^ self.vantage).view(np.int8)
        is_inner = indexed_distances <= self.distance
        outer_probes = probes.compress(probe_distances > self.distance - radius)
        if self_join:
            boundary_probes = indexed[
                is_inner & (indexed_distances > self.distance - radius)
            ]
            outer_probes = np.concatenate([outer_probes, boundary_probes])
        inner_probes = probes.compress(probe_distances <= self.distance + radius)
        return FingerprintGroup(indexed[is_inner], inner_probes), FingerprintGroup(
            indexed[~is_inner], outer_probes
        )


class Branch(NamedTuple):
    """A node of the routing tree. Each child is another node or a shard id."""

    boundary: VantageSplit
    inner: Branch | int
    outer: Branch | int


class BlockingScheme(NamedTuple):
    """Selects a tree by the ``bits`` bits at each of ``shifts``. Zero bits means a single tree."""

    shifts: range
    bits: int

    @classmethod
    def for_size(
        cls, num_fingerprints: int, radius: int, tree_size: int
    ) -> BlockingScheme:
        """Choose a forest if its smaller trees offset the replication cost, otherwise one tree."""
        width = 64 // (radius + 1)
        bits = min(
            width, _MAX_TREE_BITS, (num_fingerprints // tree_size).bit_length() - 1
        )
        use_forest = bits > 0 and 2 ** (0.75 * bits) > radius + 1
        return (
            cls(range(0, width * (radius + 1), width), bits)
            if use_forest
            else cls(range(1), 0)
        )

    def trees(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id and the fingerprints of each non-empty tree."""
        for shift in self.shifts:
            tree_ids = shift << self.bits | fingerprints >> shift & (
                (1 << self.bits) - 1
            )
            order = np.argsort(tree_ids, kind="stable")
            run_starts = np.flatnonzero(run_start_mask(tree_ids[order]))
            members = np.split(fingerprints[order], run_starts[1:])
            yield from zip(tree_ids[order[run_starts]].tolist(), members)


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have distinct values in ``node`` and is read several times. Sampling
    affects only shard balance, never which pairs are found.
    """
    nodes = fingerprints.select("node")
    num_fingerprints = fingerprints.count()
    parallelism = min(
        get_shuffle_partitions(nodes.sparkSession), num_fingerprints // _MIN_SHARD_SIZE
    )
    num_shards = max(1, parallelism, math.ceil(num_fingerprints / shard_size))
    rows = nodes.orderBy(xxhash64("node")).take(num_shards * _SAMPLES_PER_SHARD)
    sample = np.array([row.node for row in rows], np.int64).view(np.uint64)
    blocks = BlockingScheme.for_size(num_fingerprints, radius, tree_size)
    routing_trees = {
        tree_id: _build_routing_tree(members, count())
        for tree_id, members in blocks.trees(sample)
    }
    schema = "shard bigint, visiting boolean, nodes binary"
    sharded_df = (
        map_batches(
            nodes, partial(_route_to_shards, blocks, routing_trees, radius), schema
        )
        .repartition(num_shards * len(blocks.shifts), "shard")
        .sortWithinPartitions("shard", "visiting")
    )
    return map_batches(
        sharded_df, partial(_search_shards, radius, shard_size), EDGE_SCHEMA
    )


def find_pairs_within_radius(
    group: FingerprintGroup, radius: int, self_join: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of indexed-probe matches, plus indexed-indexed if ``self_join``."""
    stack = [group]
    while stack:
        indexed, probes = group = stack.pop()
        if not self_join and not len(probes):
            continue
        if len(indexed) > _LEAF_SIZE:
            stack += VantageSplit.halving(indexed).divide(group, radius, self_join)
            continue
        queries = np.concatenate([indexed, probes]) if self_join else probes
        for start in range(0, len(queries), _PROBES_PER_COMPARISON):
            query_batch = queries[start : start + _PROBES_PER_COMPARISON]
            matches = np.flatnonzero(
                np.bitwise_count(indexed[:, None] ^ query_batch) <= radius
            )
            indexed_pos, query_pos = np.divmod(matches, len(query_batch))
            if (pair_mask := (indexed_pos < start + query_pos) | (not self_join)).any():
                yield indexed[indexed_pos[pair_mask]], query_batch[query_pos[pair_mask]]


def _build_routing_tree(sample: np.ndarray, shard_ids: Iterator[int]) -> Branch | int:
    if len(sample) <= _SAMPLES_PER_SHARD:
        return next(shard_ids)
    boundary = VantageSplit.halving(sample)
    children = boundary.divide(FingerprintGroup(sample, _EMPTY_FINGERPRINTS), 0)
    return Branch(
        boundary,
        *(_build_routing_tree(child.residents, shard_ids) for child in children),
    )


def _route_to_shards(
    blocks: BlockingScheme,
    tops: dict[int, Branch | int],
    radius: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    arrays = (batch["node"].to_numpy().view(np.uint64) for batch in batches)
    for fingerprints in _coalesce_arrays(arrays, SHARD_SIZE):
        for tree_id, members in blocks.trees(fingerprints):
            stack = [
                (tops.get(tree_id, 0), FingerprintGroup(members, _EMPTY_FINGERPRINTS))
            ]
            while stack:
                tree_node, group = stack.pop()
                if isinstance(tree_node, Branch):
                    stack += zip(
                        (tree_node.inner, tree_node.outer),
                        tree_node.boundary.divide(group, radius),
                    )
                else:
                    yield [tree_id << 32 | tree_node] * 2, [False, True], [
                        array.tobytes() for array in group
                    ]


def _search_shards(
    radius: int, at_a_time: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load each shard's indexed fingerprints (sorted first) into memory, then stream its probes."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    indexed = _EMPTY_FINGERPRINTS
    for (_, is_probe), shard_rows in groupby(rows, itemgetter(0, 1)):
        arrays = (np.frombuffer(nodes, np.uint64) for _, _, nodes in shard_rows)
        if not is_probe:
            indexed = np.concatenate(list(arrays))
        for probes in (
            _coalesce_arrays(arrays, at_a_time) if is_probe else [_EMPTY_FINGERPRINTS]
        ):
            node_ids = np.sort(np.concatenate([indexed, probes]))
            union_find = UnionFind(len(node_ids))
            for pairs in find_pairs_within_radius(
                FingerprintGroup(indexed, probes), radius, not is_probe
            ):
                union_find.link(*np.searchsorted(node_ids, pairs))
            yield union_find.links(node_ids.view(np.int64))


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    buffer, buffered_size = [], 0
    for values in arrays:
        buffer.append(values)
        if (buffered_size := buffered_size + len(values)) >= target_size:
            yield np.concatenate(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield np.concatenate(buffer)
