"""A support vector machine on the subsequence string kernel, with a linear Nystroem approximation.

The kernel (Lodhi et al., 2002) counts the three-character subsequences that two terms share. Each
character skipped inside an occurrence multiplies its weight by ``DECAY``, so an inserted or missing
letter weakens a match without breaking it. Start and end markers count as characters, and the
kernel is normalised so that a term's self-similarity is 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from stowline.llm.arrays import lengths_to_offsets, row_lengths

DECAY = 0.6

# Caps the landmark alphabet, because the subsequence lookup table grows with its size cubed.
_MAX_ALPHABET = 128
_TERMS_PER_BLOCK = 512
_NEWTON_STEPS = 30
_BIAS = -1


class Alphabet:
    """Maps landmark characters to ids from 1. Others map to 0, which matches no landmark."""

    def __init__(self, characters: Iterable[str]) -> None:
        code_points = sorted(map(ord, characters))
        self.size = len(code_points) + 1
        self._numbers = np.zeros(code_points[-1] + 2, np.intp)
        self._numbers[code_points] = np.arange(1, self.size)

    def subsequences(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's subsequence ids (one column per term) and each row's decay weight."""
        char_ids = self._numbers.take(characters, mode="clip")
        first, second, third, weights = _gapped_trigrams(len(characters))
        subseq_ids = (char_ids * self.size**2)[first]
        subseq_ids += (char_ids * self.size)[second]
        subseq_ids += char_ids[third]
        return subseq_ids, weights


@dataclass(frozen=True)
class TermClassifier:
    """A trained SVM whose kernel sum over the landmarks is precomputed as a lookup table."""

    alphabet: Alphabet
    table: np.ndarray

    def margins(self, terms: Sequence[str]) -> np.ndarray:
        """Return each term's decision value: about 1 or more if positive, about -1 if negative.

        Values are rounded from double precision, so they do not depend on the rest of the batch.
        """
        scores = np.zeros(len(terms), np.float32)
        for indices, characters in _batch_by_length(terms):
            subseq_ids, weights = self.alphabet.subsequences(characters)
            scores[indices] = (
                weights @ self.table.take(subseq_ids) / _kernel_norms(characters)
            )
        return scores + _BIAS


class NystroemMap:
    """The Nystroem feature map ``K(term, landmarks) @ K(landmarks, landmarks) ** -0.5``."""

    def __init__(self, candidates: Iterable[str]) -> None:
        characters, self.terms = set("^$"), []
        for term in dict.fromkeys(candidates):
            if len(characters.union(term)) < _MAX_ALPHABET:
                characters.update(term)
                self.terms.append(term)
        self._alphabet = Alphabet(characters)
        in_landmarks = np.zeros(self._alphabet.size**3, bool)
        for _, batch in _batch_by_length(self.terms):
            in_landmarks[self._alphabet.subsequences(batch)[0]] = True
        # Row 0 is reserved for subsequences that occur in no landmark.
        self._rows = np.cumsum(in_landmarks, dtype=np.int32) * in_landmarks
        self._spectra = np.zeros(
            (np.count_nonzero(in_landmarks) + 1, len(self.terms)), np.float32
        )
        for landmark_indices, characters in _batch_by_length(self.terms):
            subseq_ids, weights = self._alphabet.subsequences(characters)
            scaled_weights = np.float32(weights[:, None] / _kernel_norms(characters))
            np.add.at(
                self._spectra,
                (self._rows[subseq_ids], landmark_indices),
                scaled_weights,
            )
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.terms).astype(np.float64)
        )
        self._whitening = (
            eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))
        ).astype(np.float32)

    def kernel(self, terms: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``terms`` and the landmarks."""
        matrix = np.zeros((len(terms), len(self.terms)), np.float32)
        for indices, characters in _batch_by_length(terms):
            subseq_ids, weights = self._alphabet.subsequences(characters)
            for i, rows, norm in zip(
                indices, self._rows[subseq_ids.T], _kernel_norms(characters)
            ):
                matrix[i] = (
                    np.float32(weights) @ self._spectra.take(rows, axis=0) / norm
                )
        return matrix

    def fit(
        self, terms: Sequence[str], labels: np.ndarray, costs: np.ndarray
    ) -> TermClassifier:
        """Minimise the squared hinge loss, weighted by ``costs``, with Newton steps in the primal.

        The bias is fixed so that a term similar to no landmark is classified as negative.
        """
        features = self.kernel(terms) @ self._whitening * np.float32(labels)[:, None]
        targets, costs = np.float32(1 - labels * _BIAS), np.float32(costs)

        def loss(weights: np.ndarray) -> float:
            return (
                weights @ weights
                + costs @ np.maximum(targets - features @ weights, 0) ** 2
            )

        weights = np.zeros(features.shape[1], np.float32)
        for _ in range(_NEWTON_STEPS):
            is_support = features @ weights < targets
            weighted = features[is_support].T * costs[is_support]
            hessian = np.eye(len(weights)) + weighted @ features[is_support]
            step = (
                np.float32(np.linalg.solve(hessian, weighted @ targets[is_support]))
                - weights
            )
            new_weights = min(
                (weights + step * scale for scale in (1, 0.5, 0.25, 0.1)), key=loss
            )
            if loss(new_weights) > 0.999 * loss(weights):
                break
            weights = new_weights
        subseq_weights = self._spectra @ (self._whitening @ weights).astype(np.float32)
        return TermClassifier(self._alphabet, subseq_weights[self._rows])


def to_code_points(terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each term in start and end markers; return the concatenated code points and offsets."""
    delimited = f"^{'$^'.join(terms)}$" if len(terms) else ""
    return np.frombuffer(delimited.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        row_lengths(terms) + 2
    )


def _batch_by_length(terms: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length terms as (indices, code points with one column per term)."""
    code_points, offsets = to_code_points(terms)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        same_length = np.flatnonzero(lengths == length)
        for start in range(0, len(same_length), _TERMS_PER_BLOCK):
            indices = same_length[start : start + _TERMS_PER_BLOCK]
            yield indices, code_points[offsets[indices] + np.arange(length)[:, None]]


def _kernel_norms(characters: np.ndarray) -> np.ndarray:
    """Return ``sqrt(K(term, term))`` for each term.

    Each character match contributes the product of the decayed match counts before and after it.
    """
    length, n_terms = characters.shape
    matches = (characters[:, None] == characters[None, :]).astype(np.float64)

    def apply_decay(weights: np.ndarray) -> np.ndarray:
        return weights @ (weights @ matches.reshape(length, -1)).reshape(matches.shape)

    before = apply_decay(_gap_weights(length))
    after = apply_decay(_gap_weights(length).T)
    return np.sqrt((matches * before * after).reshape(-1, n_terms).sum(axis=0))


@cache
def _gap_weights(length: int) -> np.ndarray:
    gaps = np.arange(length)[:, None] - np.arange(length) - 1
    return np.where(gaps >= 0, DECAY ** np.maximum(gaps, 0), 0)


@cache
def _gapped_trigrams(length: int) -> tuple[np.ndarray, ...]:
    first, second, third = np.array(list(combinations(range(length), 3))).T
    return first, second, third, DECAY ** (third - first - 2)
