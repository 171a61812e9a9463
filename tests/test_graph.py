"""Tests for shortest paths and PageRank against BFS distances and an exact linear solution."""

from collections import Counter

import numpy as np
import pytest

from stowline.operators.graph import (
    ITERATIONS_PER_JOB,
    shortest_path_lengths,
    page_rank,
)
from stowline.plans.flights import airport_network_rank
from tests.support import make_df, settings, read_table_rows

EDGE_SCHEMA = "source string, target string, weight long"


def exact_pagerank(weights, damping=0.85):
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.ones(len(nodes)))
    return dict(zip(nodes, scores / scores.sum(), strict=True))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_airport_pagerank_is_within_tolerance_of_exact_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flights = read_table_rows(data_dir, "flights", "origin", "dest", "cancelled")
    legs = [
        (origin, dest)
        for origin, dest, cancelled in flights
        if None not in (origin, dest) and cancelled != 1
    ]
    departures = Counter(origin for origin, _ in legs)

    ranks = airport_network_rank(spark, data_dir).collect()

    scores = {row.airport: row.score for row in ranks}
    assert scores == pytest.approx(exact_pagerank(Counter(legs)), rel=1e-3)
    assert all(row.departures == departures[row.airport] for row in ranks)


def test_pagerank_on_star_graph_with_auto_broadcast_disabled(spark):
    weights = {("hub", f"spoke {n}"): 1 + n % 3 for n in range(1500)}
    weights |= {(f"spoke {n}", "hub"): 1 for n in range(0, 1500, 2)} | {
        ("loop", "loop"): 2
    }
    edges_df = make_df(
        spark, EDGE_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = dict(page_rank(edges_df, damping=0.4).collect())
    assert scores == pytest.approx(exact_pagerank(weights, damping=0.4), rel=1e-3)


def test_shortest_paths_handle_long_chains_and_respect_edge_direction(spark):
    length = 2 * ITERATIONS_PER_JOB + 3
    chain_edges = [(str(n), str(n + 1), 1) for n in range(length)]
    extra_edges = [
        ("0", "2", 1),
        ("5", "0", 1),
        ("feeder", "0", 1),
        ("isle", "isle", 1),
    ]
    distances = dict(
        shortest_path_lengths(
            make_df(spark, EDGE_SCHEMA, chain_edges + extra_edges), "0"
        ).collect()
    )
    expected = {str(n): n - 1 for n in range(2, length + 1)}
    assert distances == expected | {"0": 0, "1": 1, "feeder": None, "isle": None}
