"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stowline.llm.cross_polytope import (
    CrossPolytopeIndex,
    collide,
    hadamard_transform,
    normalize_vectors,
)
from stowline.llm.embedding_dedup import SLICE_SIZE, find_near_duplicate_vectors
from stowline.llm.tight_balls import UNASSIGNED, Balls
from tests.llm.corpus import find_connected_components, min_non_null
from tests.support import make_df, collect_sorted_rows


def make_vectors_at_cosine(rng, vectors, cosine):
    vectors, noise = normalize_vectors(vectors), rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(noise - vectors * np.vecdot(vectors, noise)[:, None])
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return df.withColumns(
        dict.fromkeys(["digest", "node", "vector", "n_links"], lit("x"))
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert np.array_equal(hadamard_transform(np.eye(16)), expected)


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(10**3, 5), (10**5, 64), (10**7, 100)]
)
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(vectors, dimension):
    rng = np.random.default_rng(1)
    index = CrossPolytopeIndex.sized_for(vectors, dimension, 2048, 0.95, 0.99)
    base = rng.normal(size=(1500, dimension))
    left, right = (
        index.buckets(make_vectors_at_cosine(rng, base, cosine)) for cosine in (1, 0.95)
    )

    def compute_collision_rate(other_buckets):
        return np.any(
            [collide(left[:, t], other_buckets[:, t]) for t in range(index.tables)],
            axis=0,
        ).mean()

    assert compute_collision_rate(right) >= 0.975 and compute_collision_rate(
        right[::-1]
    ) < max(0.01, 4 / dimension**2)


@pytest.mark.parametrize(
    "slice_size", [SLICE_SIZE, 40], ids=["whole cells", "sliced cells"]
)
def test_links_and_components_match_brute_force(spark, large_table_plans, slice_size):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 48))
    near_duplicates = make_vectors_at_cosine(rng, base, 0.9501)
    cluster = make_vectors_at_cosine(rng, np.tile(base[0], (120, 1)), 0.976)
    parts = (
        base,
        7 * near_duplicates,
        make_vectors_at_cosine(rng, near_duplicates, 0.9499),
        cluster,
        np.tile(base[1], (50, 1)),
    )
    vectors = np.concatenate(parts)
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-6, slice_size=slice_size
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum() - 1, min_non_null(component))
        for n, component in enumerate(components)
    ]


def generate_clusters(rng):
    """Generate two nearby clusters with dense cores and sparse outer shells, plus noise vectors."""
    base_centroid = rng.normal(size=(1, 48))
    shells = [
        make_vectors_at_cosine(rng, np.tile(centroid, (size, 1)), cosine)
        for centroid in (
            base_centroid,
            make_vectors_at_cosine(rng, base_centroid, 0.93),
        )
        for size, cosine in [(90, 0.998), (20, 0.9875), (20, 0.96)]
    ]
    return normalize_vectors(
        np.concatenate([*shells, shells[0][:10], rng.normal(size=(50, 48))])
    )


def test_all_pairs_within_a_ball_meet_similarity_threshold():
    unit_vectors = generate_clusters(np.random.default_rng(3))
    ball_ids = Balls.around_crowds(unit_vectors, 0.95, 40).of(unit_vectors)
    assert (
        set(ball_ids) == {UNASSIGNED, 1, 2}
        and np.count_nonzero(ball_ids != UNASSIGNED) >= 190
    )
    for members in (unit_vectors[ball_ids == 1], unit_vectors[ball_ids == 2]):
        assert (members @ members.T).min() >= 0.95


def test_large_clusters_preserve_internal_and_external_links(spark, large_table_plans):
    unit_vectors = generate_clusters(np.random.default_rng(3))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = find_connected_components(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_embeddings_df(
        spark, [*enumerate(unit_vectors.tolist()), (999, [1.0, 2.0])]
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, slice_size=40
    )
    expected = [
        (n, adjacency[n].sum() - 1, min_non_null(component))
        for n, component in enumerate(components)
    ]
    assert collect_sorted_rows(result_df) == [*expected, (999, 0, 999)]


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, None),
    ]
    expected = [(n, 0, n) for n in [*range(12), 22, 23, None]] + [
        (n, 3, 20) for n, _ in valid_rows
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == collect_sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
