"""Toxicity model based on a string-kernel classifier trained on labelled sentences.

A sentence's toxicity is determined by its most toxic term, so training uses multiple-instance
learning (Andrews et al., 2002): every term of a clean sentence is a negative example, and each
toxic sentence is represented by its highest-scoring term (its witness), reselected in each round.
There is no built-in word list; toxic terms in any language are learned from the labels.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    row_lengths,
    concat_ranges,
    rolling_hashes,
)
from stowline.llm.string_kernel import NystroemMap, TermClassifier, to_code_points

NUM_LANDMARKS = 640

_MAX_TERM_LENGTH = 20
_MIN_SPACED_WORD_LENGTH = 4
_SENTENCE_END = re.compile(r"(?<=[^\s][^\s][.!?])\s+|\n")
_NGRAM_LENGTHS = (5, 6, 7, 8)
_TRAINING_ROUNDS = 4
_NEGATIVES_PER_ROUND = 1200
_MAX_WITNESSES = 4000
_MISCLASSIFICATION_COST = 10.0
_NUM_VARIANTS = 1500
_VARIANT_COST = 1.0
_TOP_MARGIN_FRACTION = 0.006


class Terms(NamedTuple):
    """A vocabulary, plus the term index and text index of each occurrence, ordered by text."""

    distinct: list[str]
    term: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A term classifier and a logistic calibration from a text's top margins to a probability."""

    classifier: TermClassifier
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic."""
        terms = extract_terms(texts)
        margins = self.classifier.margins(terms.distinct)[terms.term]
        return _sigmoid(
            _compute_margin_features(margins, terms.text, len(texts)) @ self.calibration
        )


def extract_terms(texts: pa.Array) -> Terms:
    """Tokenize texts into lowercase, letters-only terms: ``I.d-i0ot`` becomes ``idiot``.

    Letters that are s p a c e d out also count as one word. Words too long for the kernel are
    split into overlapping terms.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(encoded_tokens.dictionary)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), r"[^\pL\pM]+", ""
    )
    cleaned = pc.if_else(pc.equal(cleaned, ""), None, cleaned)
    normalized = pc.replace_with_mask(
        lowercased, needs_cleaning, cleaned
    ).dictionary_encode()
    vocabulary = normalized.dictionary.to_numpy(zero_copy_only=False).tolist()
    term_ids = normalized.indices.fill_null(-1).to_numpy()[
        encoded_tokens.indices.to_numpy()
    ]
    term_ids, text_ids = (
        term_ids[term_ids >= 0],
        pc.list_parent_indices(tokens).to_numpy()[term_ids >= 0],
    )
    is_letter = row_lengths(vocabulary)[term_ids] == 1
    return _split_long_words(
        _join_spaced_letters(Terms(vocabulary, term_ids, text_ids), is_letter)
    )


def fit_model(
    texts: Sequence[str], is_toxic: np.ndarray, num_landmarks: int = NUM_LANDMARKS
) -> ToxicityModel:
    """Fit the model to texts (sentences or documents) and their boolean labels.

    If either class has no examples, the model cannot discriminate and scores all texts low.
    """
    sentences = [_SENTENCE_END.split(text) for text in texts]
    terms = extract_terms(pa.array(chain.from_iterable(sentences), pa.string()))
    pa.default_memory_pool().release_unused()
    doc_ids = np.repeat(np.arange(len(texts)), row_lengths(sentences))[terms.text]
    toxic_freqs, clean_freqs = (
        _compute_document_frequencies(terms, doc_ids, is_toxic[doc_ids] == label)
        for label in (True, False)
    )
    calibration_mask = ~is_toxic
    if toxic_freqs.any() and clean_freqs.any():
        term_odds = _compute_toxicity_odds(terms.distinct, toxic_freqs, clean_freqs)
        positive_mask = _build_toxic_sentence_mask(
            term_odds[terms.term], terms.text, doc_ids, is_toxic
        )
        toxic_sentences = Terms(
            terms.distinct, terms.term[positive_mask], terms.text[positive_mask]
        )
        classifier = _fit_term_classifier(
            toxic_sentences, clean_freqs, term_odds, num_landmarks
        )
        calibration_mask[doc_ids[positive_mask]] = True
    else:
        classifier = NystroemMap([]).fit([], np.zeros(0), np.zeros(0))
    features = _compute_margin_features(
        classifier.margins(terms.distinct)[terms.term], doc_ids, len(texts)
    )
    return ToxicityModel(
        classifier, _calibrate(features[calibration_mask], is_toxic[calibration_mask])
    )


def _join_spaced_letters(terms: Terms, is_letter: np.ndarray) -> Terms:
    positions = np.flatnonzero(is_letter)
    run_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)))
        | run_start_mask(terms.text[positions])
    )
    run_lengths = np.diff(run_starts, append=len(positions))
    is_word = run_lengths >= _MIN_SPACED_WORD_LENGTH
    word_starts = positions[run_starts[is_word]]
    joined_words = [
        "".join(
            terms.distinct[term_id] for term_id in terms.term[start : start + length]
        )
        for start, length in zip(word_starts, run_lengths[is_word])
    ]
    return Terms(
        terms.distinct + joined_words,
        np.insert(
            terms.term, word_starts, len(terms.distinct) + np.arange(len(joined_words))
        ),
        np.insert(terms.text, word_starts, terms.text[word_starts]),
    )


def _split_long_words(words: Terms) -> Terms:
    vocabulary = list(words.distinct)
    stride = _MAX_TERM_LENGTH // 2
    first_part_ids = np.arange(len(vocabulary))
    part_counts = np.ones(len(vocabulary), np.int64)
    for index in np.flatnonzero(row_lengths(vocabulary) > _MAX_TERM_LENGTH):
        word = vocabulary[index]
        parts = [
            word[start : start + _MAX_TERM_LENGTH]
            for start in range(0, len(word) - stride, stride)
        ]
        first_part_ids[index], part_counts[index], vocabulary[index] = (
            len(vocabulary),
            len(parts),
            parts[0],
        )
        vocabulary += parts
    repeats = part_counts[words.term]
    return Terms(
        vocabulary,
        concat_ranges(first_part_ids[words.term], repeats),
        np.repeat(words.text, repeats),
    )


def _compute_document_frequencies(
    terms: Terms, doc_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count the documents containing each term, using only the occurrences selected by ``mask``."""
    pairs = np.sort(doc_ids[mask] * len(terms.distinct) + terms.term[mask])
    return np.bincount(
        pairs[run_start_mask(pairs)] % len(terms.distinct),
        minlength=len(terms.distinct),
    )


def _compute_toxicity_odds(
    vocabulary: list[str], toxic_freqs: np.ndarray, clean_freqs: np.ndarray
) -> np.ndarray:
    """Return each term's maximum smoothed toxic-to-clean odds over itself and its n-grams.

    Odds are relative to those of a string seen exactly once, in a toxic document.
    """
    code_points, offsets = to_code_points(vocabulary)
    base_rate = toxic_freqs.sum() / (toxic_freqs.sum() + clean_freqs.sum())

    def compute_odds(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        return (toxic_counts + 3 * base_rate) / (clean_counts + 3 * (1 - base_rate))

    max_odds = compute_odds(toxic_freqs, clean_freqs)
    for length in _NGRAM_LENGTHS:
        ngram_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        term_ids = np.repeat(np.arange(len(vocabulary)), ngram_counts)
        hashes = rolling_hashes(code_points, length)[
            concat_ranges(offsets[:-1], ngram_counts)
        ]
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        ngram_odds = compute_odds(
            np.bincount(ngram_ids, toxic_freqs[term_ids]),
            np.bincount(ngram_ids, clean_freqs[term_ids]),
        )
        np.maximum.at(max_odds, term_ids, ngram_odds[ngram_ids])
    return max_odds / compute_odds(1, 0)


def _build_toxic_sentence_mask(
    odds: np.ndarray,
    sentence_ids: np.ndarray,
    doc_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return a mask of the occurrences in sentences that inherit their document's toxic label.

    Most sentences of a toxic document are harmless and stay unlabelled. A sentence is labelled if
    its odds are closer, on a log scale, to the median of the toxic documents' maximum odds than to
    chance. If none qualifies, the document's top sentence is labelled, unless it is barely above
    chance: such a document is probably mislabelled and is excluded from training.
    """
    max_odds = np.zeros(len(is_toxic))
    np.maximum.at(max_odds, doc_ids, odds)
    median_odds = np.median(max_odds[is_toxic])
    thresholds = np.minimum(
        median_odds, np.clip(max_odds, median_odds**0.2, median_odds**0.5)
    )
    return np.isin(
        sentence_ids, sentence_ids[is_toxic[doc_ids] & (odds >= thresholds[doc_ids])]
    )


def _fit_term_classifier(
    toxic_sentences: Terms,
    clean_freqs: np.ndarray,
    term_odds: np.ndarray,
    num_landmarks: int,
) -> TermClassifier:
    """Alternate between fitting, witness selection and hard negative mining."""
    vocabulary, term_ids, sentence_ids = toxic_sentences
    rng = np.random.default_rng(0)
    clean_ids = np.flatnonzero(clean_freqs)
    negatives, scores = rng.permutation(clean_ids)[:_NEGATIVES_PER_ROUND], term_odds
    for round_number in range(1, _TRAINING_ROUNDS + 1):
        order = np.lexsort((-scores[term_ids], sentence_ids))
        witness_counts = np.bincount(
            term_ids[order[run_start_mask(sentence_ids[order])]]
        )
        witnesses = _top_k_indexes(
            np.flatnonzero(witness_counts), witness_counts, _MAX_WITNESSES
        )
        negatives = np.union1d(
            negatives, _top_k_indexes(clean_ids, scores, _NEGATIVES_PER_ROUND)
        )
        landmark_ids = [
            *witnesses[: num_landmarks // 2],
            *_top_k_indexes(negatives, scores, num_landmarks),
        ]
        variants = _generate_misspellings(
            [vocabulary[index] for index in witnesses], witness_counts[witnesses]
        )
        examples = [
            vocabulary[index] for index in chain(negatives, witnesses)
        ] + variants
        costs = _MISCLASSIFICATION_COST * np.sqrt(
            np.concatenate([clean_freqs[negatives], witness_counts[witnesses]])
        )
        classifier = NystroemMap(
            vocabulary[index] for index in landmark_ids[:num_landmarks]
        ).fit(
            examples,
            np.where(np.arange(len(examples)) < len(negatives), -1.0, 1.0),
            np.concatenate([costs, np.full(len(variants), _VARIANT_COST)]),
        )
        if round_number < _TRAINING_ROUNDS:
            scores = classifier.margins(vocabulary)
    return classifier


def _top_k_indexes(indexes: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return indexes[np.argsort(-values[indexes], kind="stable")[:k]]


def _generate_misspellings(toxic_terms: list[str], counts: np.ndarray) -> list[str]:
    """Augment toxic terms by inserting one character, to avoid overfitting to exact spellings."""
    rng = random.Random(0)
    letters = "".join(toxic_terms)
    variants = []
    for term in rng.choices(toxic_terms, (counts**2).tolist(), k=_NUM_VARIANTS):
        position = rng.randint(1, max(1, len(term) - 1))
        inserted = rng.choice([term[position - 1], rng.choice(letters), "*"])
        variants.append(term[:position] + inserted + term[position:])
    return variants


def _compute_margin_features(
    margins: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's maximum margin, the mean of its top k margins, and a bias term.

    k grows with text length, since a long clean text is likely to contain some borderline word. A
    margin of -1 is appended to each text so that a text with no terms is scored as clean.
    """
    features = np.ones((num_texts, 3))
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=num_texts))
    for row, (start, stop) in zip(features, pairwise(offsets)):
        k = 1 + round(_TOP_MARGIN_FRACTION * (stop - start))
        top_margins = np.partition(np.concatenate([margins[start:stop], [-1]]), -k)[-k:]
        row[:2] = top_margins.max(), top_margins.sum() / k
    return features


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularized towards a prior near the classifier's boundary."""
    prior = np.array([2.0, 2.0, -1.0])
    inverse_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    weights = prior
    for _ in range(500):
        gradient = (
            features.T @ (_sigmoid(features @ weights) - is_toxic) + weights - prior
        )
        weights = weights - inverse_hessian_bound @ gradient
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
