"""Tests for graph operators on worst cases for naive iteration: long chains, cycles and hubs."""

import random

import pytest

from syncgauge.operators import graph
from syncgauge.plans.topology.dependencies import find_endpoint_groups
from tests.compare import assert_same_rows
from tests.tables import make_df, table

EDGES_SCHEMA = "tail int, head int"


@pytest.fixture
def saved_steps(monkeypatch):
    """Spy on `graph.save_step` and return a list that gains one entry per call."""
    calls = []
    original_save_step = graph.save_step
    monkeypatch.setattr(
        graph, "save_step", lambda *args: calls.append(1) or original_save_step(*args)
    )
    return calls


def breadth_first_search(edges, start_nodes):
    visited, frontier, hops = {}, start_nodes, 0
    while frontier:
        discovered = {}
        for node, origin in frontier:
            if node not in visited:
                discovered[node] = min(origin, discovered.get(node, origin))
        visited |= {node: (node, hops, origin) for node, origin in discovered.items()}
        frontier, hops = [
            (head, discovered[tail]) for tail, head in edges if tail in discovered
        ], hops + 1
    return list(visited.values())


def test_connected_components_of_chain_cycle_and_hub(spark, saved_steps):
    chain = [(n, n + 1) for n in range(2000)]
    cycle = [(3000 + n, 3000 + (n + 1) % 50) for n in range(50)]
    hub = [(n, 4000) for n in range(4000, 5000)] * 2
    edges_df = make_df(
        spark, EDGES_SCHEMA, chain + cycle + hub + [(9000, 9000), (9001, None)]
    )
    nodes_by_component = {}
    for node, component in graph.connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(2001)),
        list(range(3000, 3050)),
        list(range(4000, 5000)),
    ]
    assert len(saved_steps) < 40


def test_long_connection_chain_forms_single_endpoint_group(spark):
    chain = [
        (f"c{n:05}", None, f"a{n}", f"a{n + 1}", None, None) for n in range(20_000)
    ]
    groups_df = find_endpoint_groups(table(spark, "connections", chain))
    assert_same_rows(
        groups_df.drop("connection_id").distinct(), [("c00000", 20_000, 20_001)]
    )


def test_nearest_origins_converge_quickly_on_long_chain(spark, saved_steps):
    edges = [(n, (n + 1) % 1500) for n in range(1500)] + [(20, 900), (1400, 30)]
    start_nodes = [(0, "b"), (0, "c"), (1200, "a")]
    result_df = graph.find_nearest_origins(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node int, origin string", start_nodes),
    )
    assert_same_rows(result_df, breadth_first_search(edges, start_nodes))
    assert len(saved_steps) < 60


def test_adjacent_hub_does_not_prevent_chain_shortcuts(spark, saved_steps):
    edges = [(n, n + 1) for n in range(80)] + [(-2, -1)] + [(-1, n) for n in range(81)]
    result_df = graph.find_nearest_origins(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node int, origin string", [(0, "a")]),
    )
    assert_same_rows(result_df, [(n, n, "a") for n in range(81)])
    assert len(saved_steps) < 32


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_origins_match_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    edges = [(n, n + rng.randint(-3, 5)) for n in range(150) for _ in range(3)]
    start_nodes = [(node, rng.choice("abc")) for node in (0, 1, 2, 90)]
    result_df = graph.find_nearest_origins(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node int, origin string", start_nodes),
    )
    assert_same_rows(result_df, breadth_first_search(edges, start_nodes))
