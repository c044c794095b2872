"""Tests for connected components and hierarchy depths against a reference breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rosterlake.operators import graph
from rosterlake.operators.graph import connected_components, compute_descendant_depths
from rosterlake.operators.reshape import create_local_dataframe


def shortest_path_lengths(edges, start):
    """Return the shortest path length, in edges, from ``start`` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def path(length):
    return [(f"n{i}", f"n{i + 1}") for i in range(length)]


def ladder_edges(length):
    return path(length) + [(f"n{i}", f"n{i + 2}") for i in range(length - 1)]


STAR_EDGES = [("n0", f"leaf{i}") for i in range(150)]
GRAPH_CASES = {
    "none": [],
    "long path": path(150),
    "two parents each": ladder_edges(100),
    "hub beside a loop": [*STAR_EDGES, ("alone", "alone")],
    "sparse": random_edges(120, 110, seed=4),
    "dense with cycles": path(3) + random_edges(60, 200, seed=5),
}


@pytest.mark.parametrize("edges", GRAPH_CASES.values(), ids=GRAPH_CASES.keys())
def test_connected_components_merge_across_chunks(spark, edges):
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {
        frozenset(shortest_path_lengths(undirected_edges, node)) for node, _ in edges
    }
    nodes_by_component = defaultdict(list)
    edges_df = create_local_dataframe(spark, edges, "a string, b string")
    for node, component in connected_components(edges_df, edges_per_chunk=25).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("links", GRAPH_CASES.values(), ids=GRAPH_CASES.keys())
def test_depth_equals_shortest_path_length(spark, links):
    edges_df = create_local_dataframe(
        spark, [*links, (None, "orphan")], "parent string, item string"
    )
    assert sorted(compute_descendant_depths(edges_df, "n0").collect()) == sorted(
        shortest_path_lengths(links, "n0").items()
    )


def test_depth_converges_over_many_iterations_without_shortcuts(spark, monkeypatch):
    monkeypatch.setattr(graph, "SHORTCUT_GROWTH", 0)
    monkeypatch.setattr(graph, "SHORTCUT_ALLOWANCE", 1)
    edges = ladder_edges(60)
    edges_df = create_local_dataframe(spark, edges, "parent string, item string")
    assert sorted(compute_descendant_depths(edges_df, "n0").collect()) == sorted(
        shortest_path_lengths(edges, "n0").items()
    )
