"""Dense vector clusters (balls) in which every pair of members is a near duplicate.

Angular distance obeys the triangle inequality: two vectors within half the threshold angle of a
centre are within the full threshold angle of each other. One cosine similarity per member therefore
verifies all pairs in a ball.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from stowline.llm.cross_polytope import normalize_vectors

# Ball ids start at 1. This id marks a vector that belongs to no ball.
UNASSIGNED = 0

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Balls:
    """Unit-length ``centres`` and the minimum cosine similarity to a centre for membership."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def around_crowds(
        cls, sample: np.ndarray, threshold: float, min_cluster_size: float
    ) -> Balls:
        """Greedily cluster a sample of unit vectors and place a ball at each centroid.

        A cluster is at least ``min_cluster_size`` vectors whose cosine similarity to one sampled
        vector meets ``threshold``.
        """
        adjacency = sample @ sample.T >= threshold
        neighbour_counts = adjacency.sum(axis=1)
        centroids = []
        while neighbour_counts.max(initial=0) >= min_cluster_size:
            cluster = np.flatnonzero(adjacency[neighbour_counts.argmax()])
            centroids.append(sample[cluster].mean(axis=0))
            neighbour_counts -= adjacency[:, cluster].sum(axis=1)
            adjacency[:, cluster] = False
        centres = normalize_vectors(
            np.reshape(centroids, (len(centroids), sample.shape[1]))
        )
        return cls(centres, math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest ball containing each unit vector, or ``UNASSIGNED``."""
        if not len(self.centres) or unit_vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(unit_vectors), UNASSIGNED)
        cosines = unit_vectors @ self.centres.T
        return np.where(
            cosines.max(axis=1) >= self.least_cosine,
            cosines.argmax(axis=1) + 1,
            UNASSIGNED,
        )
