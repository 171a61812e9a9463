"""Tests for SimHash grouping, VP-tree search and connected components against brute force."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stowline.llm import simhash
from stowline.llm.components import roots
from stowline.llm.vantage_trees import (
    TREE_SIZE,
    FingerprintGroup,
    find_pairs_within_radius,
    find_hamming_edges,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    find_connected_components,
    make_documents_df,
    min_non_null,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def generate_clustered_fingerprints():
    """Generate scattered pairs at every Hamming distance up to 6, plus one dense cluster.

    Return the fingerprints and the index pairs within distance 4.
    """
    rng, points = random.Random(1), set()
    for cluster_size in [2] * 700 + [600]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            points.add(
                centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            )
    fingerprints = np.array(sorted(points), np.uint64)
    return fingerprints, np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
    )


def test_vp_tree_finds_each_pair_within_radius_once():
    fingerprints, pairs = generate_clustered_fingerprints()
    actual = [
        sorted(pair)
        for block in find_pairs_within_radius(
            FingerprintGroup(fingerprints, fingerprints[:0]), 4
        )
        for pair in zip(*block)
    ]
    assert sorted(actual) == fingerprints[pairs].tolist()


@pytest.mark.parametrize("tree_size", [TREE_SIZE, 40], ids=["one tree", "a forest"])
def test_connectivity_is_preserved_across_shards(spark, large_table_plans, tree_size):
    fingerprints, pairs = generate_clustered_fingerprints()
    index_by_node = {
        node: index for index, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = find_hamming_edges(
        make_df(spark, "node long", zip(index_by_node)), 4, 150, tree_size
    ).collect()
    actual = find_connected_components(
        len(fingerprints),
        ((index_by_node[node], index_by_node[root]) for node, root in edges),
    )
    assert actual == find_connected_components(len(fingerprints), pairs.tolist())
    assert len(edges) < len(pairs) / 4


@pytest.mark.parametrize("task_links", [0, 10_000], ids=["by rounds", "in one task"])
def test_connected_components_of_chain_star_and_duplicate_edges(spark, task_links):
    chain = random.Random(2).sample(range(-12, 12), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 200)),
        (60, 61),
        (61, 60),
        (70, 70),
    ]
    expected = [(n, -12) for n in range(-11, 12)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    actual_df = roots(make_df(spark, "node long, root long", edges), task_links)
    assert collect_sorted_rows(actual_df) == sorted([*expected, (61, 60)])


def test_groups_match_brute_force_on_edge_cases_and_duplicates(
    spark, large_table_plans
):
    original = generate_text(1, 900)
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{original} {generate_text(n, n)}") for n in range(40)
    ]
    rows += [(200 + n, "Many COPIES of\tthis") for n in range(50)] + [
        (9, "many copies of this")
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    groups = find_connected_components(
        len(rows),
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= 4
        ),
    )
    component_ids = {
        group: min_non_null(rows[member][0] for member in group) for group in groups
    }
    docs_df = make_documents_df(spark, rows)

    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in simhash.find_near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (row[0], fp, component_ids[group])
        for row, fp, group in zip(rows, fingerprints, groups)
    )
    deduplicated_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert collect_sorted_rows(
        row[:1] for row in deduplicated_rows
    ) == collect_sorted_rows(zip(component_ids.values()))
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS
        for row in deduplicated_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
