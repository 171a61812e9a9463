"""Tests for the string kernel against a reference implementation, and the model on unseen texts.

All toxic texts are synthetic.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stowline.llm.string_kernel import DECAY, NystroemMap
from stowline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["blockhead", "nitwit", "dimwitted", "scoundrel"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left, right):
    def compute_spectrum(term):
        padded, weights = f"^{term}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return weights

    left_spectrum = compute_spectrum(left)
    right_spectrum = compute_spectrum(right)
    norm_product = math.hypot(*left_spectrum.values()) * math.hypot(
        *right_spectrum.values()
    )
    return (
        sum(weight * right_spectrum[key] for key, weight in left_spectrum.items())
        / norm_product
    )


def generate_toxic_text(seed, *insults):
    return " ".join(
        f"{generate_text(seed + 1000 * n, 15)}. {word}"
        for n, word in enumerate([*insults, ""])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [(n, generate_toxic_text(n, *rng.sample(INSULTS, 2))) for n in range(40)]
    clean = [(n, generate_text(n, 60)) for n in range(40, 200)]
    # Deliberately mislabel two clean documents as toxic.
    labels = [(n, int(n < 42)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, toxic + clean + [(60, None)]),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def test_kernel_matches_reference_implementation():
    landmarks = ["nitwit", "banana", "a", "ñandú"]
    terms = ["nixtwit", "ananas", "a", "中文", "nitwit"]
    expected = [
        [reference_kernel(term, landmark) for landmark in landmarks] for term in terms
    ]
    assert NystroemMap(landmarks).kernel(terms) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_fitted_svm_has_unit_margin_on_training_examples():
    terms = ["nitwit", "dimwit", "witty", "knit"]
    labels = np.array([1.0, 1, -1, -1])
    margins = NystroemMap(terms).fit(terms, labels, np.full(4, 1e4)).margins(terms)
    assert (margins * labels).min() == pytest.approx(1, abs=0.02)


def test_classifies_unseen_texts(model):
    toxic = [
        generate_toxic_text(500 + n, INSULTS[n % 4], INSULTS[n % 3]) for n in range(100)
    ]
    assert (model.scores(pa.array(toxic)) >= TOXICITY_THRESHOLD).all()
    clean = [generate_text(700 + n, 60) for n in range(200)]
    assert (model.scores(pa.array(clean)) < TOXICITY_THRESHOLD).mean() >= 0.98


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        ".".join,
        " ".join,
        lambda w: f"{w[:3]}x{w[3:]}",
        lambda w: w[:3] + w[2:],
        "**{}!!1".format,
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    texts = [
        generate_toxic_text(900, *map(disguise, pair))
        for pair in combinations(INSULTS, 2)
    ]
    assert (model.scores(pa.array(texts)) >= TOXICITY_THRESHOLD).all()


def test_keeps_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    toxic_suffix_row = (
        9,
        f"{generate_text(9, 20_000)} {generate_toxic_text(9, *INSULTS * 40)}",
    )
    filtered_df = drop_toxic(
        make_documents_df(spark, [*EDGE_CASE_ROWS, toxic_suffix_row, toxic_suffix_row]),
        model,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    )
    assert with_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(1, 1), (2, 0)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    model = train_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert all(
        0 <= row.score < TOXICITY_THRESHOLD
        for row in with_toxicity(docs_df, model).collect()
    )
