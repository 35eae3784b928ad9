"""Test the graph algorithms against a pure-Python breadth-first search."""

import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest

from gapcube.operators.graph import (
    connected_components,
    distances_from,
    shortest_paths,
    strongly_connected_components,
)
from gapcube.operators.hierarchy import with_superclasses
from gapcube.session import create_small_df
from tests.support import collect_sorted


def make_graphs() -> dict[int, list[tuple[int, int]]]:
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(-50, 50), 60)
    return {
        0: [(rng.randrange(60), rng.randrange(60)) for _ in range(70)],
        1: [(n, (n + 1) % 40) for n in range(40)],
        2: [
            *pairwise(shuffled_nodes),
            (shuffled_nodes[2], shuffled_nodes[0]),
            (shuffled_nodes[-1], shuffled_nodes[-2]),
        ],
        3: [(leaf, 99) for leaf in range(30)] + [(7, 7), (7, 7), (200, 200)],
    }


def search(edges, start: int) -> dict[int, int]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def reach(edges) -> dict[int, dict[int, int]]:
    return {node: search(edges, node) for edge in edges for node in edge}


@pytest.fixture(scope="module")
def edges(spark):
    return create_small_df(
        spark,
        [
            (graph_id, *edge)
            for graph_id, graph in make_graphs().items()
            for edge in graph
        ],
        "graph int, src bigint, dst bigint",
    )


def test_shortest_paths(edges):
    expected = [
        (graph_id, src, dst, hops)
        for graph_id, graph in make_graphs().items()
        for src, distances in reach(graph).items()
        for dst, hops in distances.items()
        if hops
    ]
    assert collect_sorted(
        shortest_paths(edges), "graph", "src", "dst", "hops"
    ) == sorted(expected)


@pytest.mark.parametrize("hub_degree", [0, 100])
def test_distances_in_deep_graph_with_and_without_multi_hop_steps(spark, hub_degree):
    rng = random.Random(4)
    ring_size = 28 if hub_degree else 600
    ring_edges = [(n, (n + 1) % ring_size) for n in range(ring_size)]
    extra_edges = [
        (n, n + rng.choice([-7, 0, 2, 3]))
        for n in rng.sample(range(10, ring_size - 5), ring_size // 15)
    ]
    hub_edges = [
        edge for n in range(hub_degree) for edge in ((1000 + n, 3), (3, 2000 + n))
    ]
    graph = ring_edges + extra_edges + hub_edges
    distances_df = distances_from(
        create_small_df(spark, graph, "src bigint, dst bigint"), 0
    )
    assert collect_sorted(distances_df, "node", "hops") == sorted(
        search(graph, 0).items()
    )


@pytest.mark.parametrize("unsalted_pointers", [0, 10_000])
def test_connected_components(edges, unsalted_pointers):
    undirected_distances = {
        graph_id: reach(graph + [(dst, src) for src, dst in graph])
        for graph_id, graph in make_graphs().items()
    }
    expected = [
        (graph_id, node, min(reachable))
        for graph_id in undirected_distances
        for node, reachable in undirected_distances[graph_id].items()
        if node != min(reachable)
    ]
    assert collect_sorted(
        connected_components(edges, unsalted_pointers), "graph", "node", "component"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "limits", [(0,), (10_000,), (100, 0)], ids=["large", "small", "salted"]
)
def test_strongly_connected_components_with_small_and_large_cores(edges, limits):
    expected = []
    for graph_id, graph in make_graphs().items():
        reachable = reach(graph)
        components = {
            node: [other for other in reachable[node] if node in reachable[other]]
            for node in reachable
        }
        expected += [
            (graph_id, node, min(component))
            for node, component in components.items()
            if len(component) > 1
        ]
    assert collect_sorted(
        strongly_connected_components(edges, *limits), "graph", "node", "component"
    ) == sorted(expected)


def test_with_superclasses_skips_already_expanded_occupations(make_tables):
    tables = make_tables(
        human_occupation=[(1, 9, 1)],
        occupation_parent=[(1, 1, 2), (1, 2, 1), (1, 2, 3), (1, 3, 4), (2, 1, 5)],
    )
    expanded_df = with_superclasses(
        tables.read("human_occupation"), tables.read("occupation_parent"), levels=2
    )
    assert collect_sorted(expanded_df, "occupation", "superclass") == [
        (1, 5),
        (2, 2),
        (3, 4),
    ]
    assert collect_sorted(
        with_superclasses(expanded_df, tables.read("occupation_parent"))
    ) == collect_sorted(expanded_df)
