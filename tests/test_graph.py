"""Tests for graph operators on topologies that are rare in the route network: long chains, sinks and detours."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flightstar.network.journeys import find_earliest_arrivals
from flightstar.operators.graph import (
    connected_components,
    shortest_path_costs,
    pagerank,
)
from tests.builders import make_dataframe, run
from tests.compare import to_sorted_tuples

EDGE_SCHEMA = {"src": "bigint", "dst": "bigint", "weight": "bigint"}


def test_connected_components_of_long_chains_and_star_graph(spark):
    chain_edges = (
        spark.range(3000)
        .filter("id % 1000 <> 999")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    star_edges = spark.range(5000, 5500).selectExpr("id AS src", "5499L AS dst")
    expected = [
        (node, node // 1000 * 1000) for node in (*range(3000), *range(5000, 5500))
    ]
    assert (
        to_sorted_tuples(connected_components(chain_edges.union(star_edges)))
        == expected
    )


def test_pagerank_matches_dense_power_iteration_and_redistributes_sink_scores(spark):
    rng = random.Random(1)
    edges = [
        (rng.randrange(8), dst, rng.randint(1, 9))
        for dst in range(12)
        for _ in range(2)
    ]
    weights = np.zeros((12, 12))
    for src, dst, weight in edges:
        weights[src, dst] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    result = to_sorted_tuples(
        pagerank(make_dataframe(spark, edges, EDGE_SCHEMA), iterations=7),
        "node",
        "score",
    )
    assert [score for _, score in result] == pytest.approx(list(scores), rel=1e-12)


def test_shortest_path_prefers_long_cheap_chain_over_expensive_direct_edge(spark):
    edges = [(node, node + 1, 1) for node in range(17)] + [
        (0, 17, 100),
        (17, 0, 0),
        (50, 0, 1),
    ]
    source_nodes = make_dataframe(
        spark, [(0, 0, 0)], {"node": "bigint", "legs": "int", "cost": "bigint"}
    )
    result = shortest_path_costs(
        source_nodes,
        make_dataframe(spark, edges, EDGE_SCHEMA),
        {"legs": "legs + 1", "cost": "cost + weight"},
    )
    assert to_sorted_tuples(result) == [(node, node, node) for node in range(17)] + [
        (17, 1, 17)
    ]


def test_connection_requires_minimum_layover_and_can_arrive_before_direct_flight(spark):
    schema = {
        "origin_airport": "string",
        "destination_airport": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    }
    flights = [
        ("HUB", "A", run(0), run(2)),
        ("HUB", "B", run(8), run(9)),
        ("A", "B", run(3), run(4)),
        ("A", "C", run(2.9), run(4)),
        ("B", "HUB", run(5), run(6)),
    ]
    journeys = find_earliest_arrivals(make_dataframe(spark, flights, schema), hub="HUB")
    assert to_sorted_tuples(journeys) == [
        ("HUB", "A", run(2), run(2)),
        ("HUB", "B", run(4), run(9)),
    ]
