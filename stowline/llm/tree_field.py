"""A conditional random field on trees, with exact marginals by sum-product message passing.

Each node has a unary potential from its features, and each parent-child edge a pairwise potential.
Trees are batched and processed level by level, so there is no limit on depth.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from stowline.llm.arrays import lengths_to_offsets, row_lengths

_TRAINING_STEPS = 90
_LEARNING_RATE = 0.25
_SHRINKAGE = 0.2


class Trees:
    """A batch of trees. Each node has a parent index, a depth (0 for roots) and 1+ features."""

    def __init__(
        self, parents: np.ndarray, depths: np.ndarray, features: Sequence[list[str]]
    ) -> None:
        self.parents, self.features = parents, features
        nodes_by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.roots, *self.levels = nodes_by_depth

    def numbered_features(
        self, feature_to_id: Mapping[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature ids of all nodes (0 if unknown) and per-node offsets."""
        feature_ids = map(
            feature_to_id.get, chain.from_iterable(self.features), repeat(0)
        )
        return np.fromiter(feature_ids, np.intp), lengths_to_offsets(
            row_lengths(self.features)
        )


@dataclass(frozen=True)
class TreeCRF:
    """Log-potentials: ``weights[feature, state]`` and ``coupling[parent state, child state]``."""

    numbers: dict[str, int]
    weights: np.ndarray
    coupling: np.ndarray

    @classmethod
    def fit(cls, trees: Trees, states: np.ndarray, state_count: int) -> TreeCRF:
        """Maximise the likelihood of the states with Adam, under a Gaussian prior.

        The gradient is the observed minus the expected count of each feature and state pair.
        """
        feature_names = dict.fromkeys(chain.from_iterable(trees.features))
        feature_to_id = {
            name: feature_id for feature_id, name in enumerate(feature_names, 1)
        }
        feature_ids, offsets = trees.numbered_features(feature_to_id)
        observed = np.eye(state_count)[states]
        has_parent = trees.parents >= 0
        observed_pairs = observed[trees.parents[has_parent]].T @ observed[has_parent]
        parameters = np.zeros((len(feature_to_id) + 1 + state_count, state_count))
        weights = parameters[:-state_count]
        coupling = parameters[-state_count:]
        first_moment = second_moment = 0
        for step in range(1, _TRAINING_STEPS + 1):
            beliefs, expected_pairs = sum_product(
                trees, _compute_potentials(weights, feature_ids, offsets), coupling
            )
            weight_gradients = [
                np.bincount(
                    feature_ids, np.repeat(error, np.diff(offsets)), len(weights)
                )
                for error in (observed - beliefs).T
            ]
            gradient = np.vstack(
                [np.transpose(weight_gradients), observed_pairs - expected_pairs]
            )
            gradient -= _SHRINKAGE * parameters
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS))
            parameters += (
                learning_rate
                * first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
            )
        return cls(feature_to_id, weights, coupling)

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return each node's state probabilities, conditioned on its whole tree."""
        potentials = _compute_potentials(
            self.weights, *trees.numbered_features(self.numbers)
        )
        return sum_product(trees, potentials, self.coupling)[0]


def sum_product(
    trees: Trees, potentials: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginals and the expected count of each parent-child state pair.

    In the upward pass, each node sends its parent the likelihood of its subtree per parent state.
    In the downward pass, it receives the parent's belief with its own message divided out.
    """
    subtree_scores = potentials.copy()
    messages = np.ones_like(potentials)
    pairwise_factors = np.exp(coupling)
    for level in reversed(trees.levels):
        subtree_scores[level] = evidence = _softmax(subtree_scores[level])
        messages[level] = upward = evidence @ pairwise_factors.T
        for state, log_messages in enumerate(np.log(upward).T):
            np.add.at(subtree_scores[:, state], trees.parents[level], log_messages)
    beliefs = np.empty_like(potentials)
    expected_pairs = np.zeros_like(coupling)
    beliefs[trees.roots] = _softmax(subtree_scores[trees.roots])
    for level in trees.levels:
        downward = beliefs[trees.parents[level]] / messages[level]
        evidence = subtree_scores[level]
        beliefs[level] = evidence * (downward @ pairwise_factors)
        expected_pairs += downward.T @ evidence * pairwise_factors
    return beliefs, expected_pairs


def _compute_potentials(
    weights: np.ndarray, feature_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = [
        np.add.reduceat(state_weights.take(feature_ids), offsets[:-1])
        for state_weights in weights.T
    ]
    return np.stack(sums, axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
