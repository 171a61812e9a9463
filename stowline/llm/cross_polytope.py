"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms)
and returns the nearest signed axis. A hash table concatenates several hashes. All but the last
select a cell, which is the Spark shuffle key. The last selects the bucket within that cell.
Multi-probe lookups also check its next nearest axes, so they need no extra copies of the vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# A bucket id is encoded as ``cell << AXIS_BITS | axis``.
AXIS_BITS = 20

_MIN_DIMENSION = 64
_CELL_MULTIPLIER = 0x2545F4914F6CDD1D
_TRIAL_PAIRS = 2000
_VALUES_PER_BLOCK = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index parameters. Rotations are derived from the seed, so nothing is broadcast."""

    tables: int
    cell_hashes: int = 1
    probes: int = 3
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimension: int,
        cell_size: float,
        threshold: float,
        recall: float,
    ) -> CrossPolytopeIndex:
        """Size an index to reach ``recall`` with a mean cell size of at most ``cell_size``.

        Recall is estimated on random pairs exactly at the similarity threshold, and is higher for
        closer pairs. It does not depend on the data, since the rotations are random.
        """
        num_cells = max(num_vectors / cell_size, 2)
        trial_index = cls(
            1, math.ceil(math.log(num_cells, 2 * _padded_dimension(dimension)))
        )
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, _padded_dimension(dimension))
        )
        left = normalize_vectors(left)
        orthogonal = normalize_vectors(
            orthogonal - left * np.vecdot(left, orthogonal)[:, None]
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        collisions = collide(
            trial_index.buckets(left)[:, 0], trial_index.buckets(right)[:, 0]
        ).sum()
        miss_rate = 1 - (collisions + 0.5) / (_TRIAL_PAIRS + 1)
        return replace(trial_index, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each unit vector and table, primary bucket first."""
        step = max(1, _VALUES_PER_BLOCK // _padded_dimension(unit_vectors.shape[1]))
        blocks = (
            unit_vectors[start : start + step]
            for start in range(0, len(unit_vectors), step)
        )
        return np.concatenate([self._block_buckets(block) for block in blocks])

    def _block_buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        num_vectors, dimension = unit_vectors.shape
        columns = np.zeros((_padded_dimension(dimension), num_vectors), np.float32)
        columns[:dimension] = unit_vectors.T
        shape = self.tables, self.cell_hashes + 1, 3, len(columns), 1
        sign_flips = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        buckets = np.empty((num_vectors, self.tables, self.probes), np.int64)
        for table, (*cell_flips, bucket_flips) in enumerate(sign_flips):
            cell_ids = np.full((num_vectors, 1), dimension)
            for signs in cell_flips:
                cell_ids = cell_ids * _CELL_MULTIPLIER + _nearest_axes(
                    columns, signs, 1
                )
            axes = _nearest_axes(columns, bucket_flips, self.probes)
            buckets[:, table] = cell_ids << AXIS_BITS | axes
        return buckets


def collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether either vector of each pair probes the other's primary bucket in one table."""
    return probes(left, right) | probes(right, left)


def probes(query_buckets: np.ndarray, candidate_buckets: np.ndarray) -> np.ndarray:
    """Return whether each query probes its paired candidate's primary bucket in one table."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to each column in log2(rows) butterfly steps."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        even = columns[::2]
        odd = columns[1::2]
        columns = np.empty_like(columns)
        np.add(even, odd, out=columns[:half])
        np.subtract(even, odd, out=columns[half:])
    return columns


def _nearest_axes(columns: np.ndarray, signs: np.ndarray, num_axes: int) -> np.ndarray:
    for flip in signs:
        columns = hadamard_transform(columns * flip)
    rotated = columns.T
    row_indices = np.arange(columns.shape[1])
    axes = []
    magnitudes = np.abs(rotated, order="C")
    for _ in range(num_axes):
        axis = magnitudes.argmax(axis=1)
        magnitudes[row_indices, axis] = -1
        axes.append(2 * axis + (rotated[row_indices, axis] < 0))
    return np.stack(axes, axis=1)


def _padded_dimension(dimension: int) -> int:
    return max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())
