"""Test the graph algorithms against reference implementations in plain Python."""

from __future__ import annotations

import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest

from tests.builders import make_cities_df, make_event, make_df, make_log_df
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from waybill.operators import graphs, network
from waybill.plans.catalog import load_statement
from waybill.plans.network import queries
from waybill.session import new_scratch_path


def reference_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]


def reference_pagerank(nodes: list, edges: list[tuple]) -> dict:
    n_nodes = len(nodes)
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    return dict(zip(nodes, scores))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = list(pairwise(range(200))) + list(
        pairwise(rng.sample(range(200, 400), 200))
    )
    edges += [(499, leaf) for leaf in range(400, 499)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    edges += [(800, 800), (801, 802), (802, 801)]
    actual_df = graphs.connected_components(
        make_df(spark, edges, "a long, b long"), "a", "b"
    )
    assert_rows_equal(actual_df, reference_component_roots(edges))


def test_shortest_paths_of_any_length_break_ties_by_hop_count(spark):
    rng = random.Random(7)
    costs = {edge: 1 for edge in pairwise(range(14))} | {(0, 2): 2, (0, 13): 50}
    costs |= {
        tuple(rng.sample(range(20, 30), 2)): rng.randrange(1, 5) for _ in range(30)
    }

    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    for via, source, target in product(range(30), repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), candidate)
            )

    edges = [(*edge, cost) for edge, cost in costs.items()]
    actual_df = graphs.shortest_paths(
        make_df(spark, edges, "source long, target long, cost long")
    )
    assert_rows_equal(
        actual_df,
        [(*endpoints, *cost_and_hops) for endpoints, cost_and_hops in shortest.items()],
    )


def test_hub_rank_with_dangling_nodes_duplicates_and_unknown_cities(spark):
    cities = ["Alder", "Birch", "Cedar", "Elm", "Lonely"]
    trips = [
        ("SH-1", "Alder", "Birch"),
        ("SH-1", "Alder", "Birch"),
        ("SH-2", "Alder", "Birch"),
        ("SH-2", "Alder", "Cedar"),
        ("SH-3", "Birch", "Alder"),
        ("SH-4", "Cedar", "Elm"),
        ("SH-5", "Elm", "Elm"),
        ("SH-6", "Elm", "alder"),
        ("SH-7", None, "Birch"),
        (None, "Elm", "Alder"),
    ]
    log_df = make_log_df(
        spark,
        [
            make_event(shipment_id, origin=a, destination=b)
            for shipment_id, a, b in trips
        ],
    )
    ranked = collect_sorted_rows(
        network.hub_rank(log_df, make_cities_df(spark, cities))
    )

    edges = [("Alder", "Birch", 2), ("Alder", "Cedar", 1), ("Birch", "Alder", 1)]
    edges += [("Cedar", "Elm", 1)]
    assert [inbound for _, inbound, _ in ranked] == [1, 2, 1, 1, 0]
    scores = {city: score for city, _, score in ranked}
    assert scores == pytest.approx(reference_pagerank(cities, edges), abs=1e-9)


def test_hub_rank_matches_reference_on_sample_data(spark, small_data):
    lane_weights_sql = load_statement("lane_weights")
    cities = [
        city
        for (city,) in collect_sorted_rows(
            run_sql("SELECT city FROM cities", small_data)
        )
    ]
    expected = reference_pagerank(
        cities, collect_sorted_rows(run_sql(lane_weights_sql, small_data))
    )
    scores = dict(
        collect_sorted_rows(queries.hub_rank(spark, small_data).select("city", "score"))
    )
    assert scores == pytest.approx(expected, abs=1e-9)


def test_hub_rank_without_cities(spark, empty_data):
    assert collect_sorted_rows(queries.hub_rank(spark, empty_data)) == []


def test_only_final_iteration_checkpoint_is_retained(spark):
    scratch_dir = Path(new_scratch_path(spark, "unused")).parent
    existing_checkpoints = set(scratch_dir.glob("step-*"))
    chain_df = make_df(spark, list(pairwise(range(20))), "one long, other long")
    roots_df = graphs.connected_components(chain_df, "one", "other")
    assert len(set(scratch_dir.glob("step-*")) - existing_checkpoints) == 1
    assert_rows_equal(roots_df, [(node, 0) for node in range(1, 20)])
