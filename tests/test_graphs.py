"""Tests that compare graph operators with pure-Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import pairwise
from random import Random

import pytest

from ratechart.operators import graphs
from tests.building import make_df

WEIGHTED_EDGES_SCHEMA = "source int, target int, share double, settled boolean"


def make_mixed_graph() -> set[tuple[int, int]]:
    """Return edges forming a chain, cycles, hubs and a random subgraph, with shuffled node IDs."""
    rng = Random(0)
    edges = set(pairwise(range(300)))
    edges |= {*pairwise(range(400, 407)), (406, 400), (399, 400)}
    edges |= {*pairwise(range(500, 508)), (507, 500), (503, 510), (506, 0)}
    edges |= {
        edge
        for n in range(30)
        for edge in ((600 + n, 700), (700, 710 + n), (710 + n, 790))
    }
    edges |= {tuple(rng.sample(range(800, 860), 2)) for _ in range(90)}
    node_ids = rng.sample(range(1000), 1000)
    return {(node_ids[source], node_ids[target]) for source, target in edges}


def hop_distances(start: int, adjacency: dict[int, list[int]]) -> dict[int, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency.get(node, []):
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def build_adjacency_list(edges) -> dict[int, list[int]]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return dict(adjacency)


@pytest.fixture
def passes(monkeypatch) -> list[str]:
    written_paths = []
    create_table = graphs.create_table

    def create_table_spy(df, path):
        written_paths.append(path)
        return create_table(df, path)

    monkeypatch.setattr(graphs, "create_table", create_table_spy)
    return written_paths


@pytest.fixture(params=["as a small graph", "as a huge graph"])
def either_size(request, monkeypatch) -> None:
    """Run a test with and without the edge budget that lets small graphs bypass hub nodes."""
    if request.param == "as a huge graph":
        monkeypatch.setattr(graphs, "_CHEAP_EDGES", 0)


def test_min_hops_converges_in_few_passes_on_deep_multipath_dag(spark, passes):
    edges = [
        (node, min(node + stride, 400)) for node in range(400) for stride in (1, 2)
    ]
    actual = graphs.min_hops_to_sinks(
        make_df(spark, set(edges), "source int, target int")
    )
    assert sorted(actual.collect()) == [
        (node, 400, (401 - node) // 2) for node in range(400)
    ]
    assert len(passes) <= 12


@pytest.mark.usefixtures("either_size")
def test_min_hops_matches_bfs_on_chains_cycles_and_hubs(spark, passes):
    adjacency = build_adjacency_list(make_mixed_graph())
    expected = [
        (source, target, hops)
        for source in adjacency
        for target, hops in hop_distances(source, adjacency).items()
        if target not in adjacency
    ]
    actual = graphs.min_hops_to_sinks(
        make_df(spark, make_mixed_graph(), "source int, target int")
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
    assert len(passes) <= 12


def test_connected_components_are_labelled_by_min_node_id(spark, passes):
    undirected = build_adjacency_list(
        make_mixed_graph() | {edge[::-1] for edge in make_mixed_graph()}
    )
    expected = [(node, min(hop_distances(node, undirected))) for node in undirected]
    actual = graphs.connected_components(
        make_df(spark, make_mixed_graph(), "source int, target int")
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
    assert len(passes) <= 12


@pytest.mark.usefixtures("either_size")
def test_share_propagation_sums_over_all_paths(spark):
    rng = Random(1)
    graph = {
        node: rng.sample(range(node + 1, node + 12), rng.choice([1, 1, 2, 7]))
        for node in range(30)
    }

    @cache
    def share(node: int, sink: int) -> float:
        if node not in graph:
            return float(node == sink)
        return sum(share(target, sink) for target in graph[node]) / len(graph[node])

    edges = [(s, t, 1 / len(graph[s]), t not in graph) for s in graph for t in graph[s]]
    actual = graphs.propagate_shares_to_sinks(
        make_df(spark, edges, WEIGHTED_EDGES_SCHEMA)
    )
    expected = {
        (s, t): share(s, t) for s in graph for t in range(30, 42) if share(s, t)
    }
    assert {row[:2]: row.share for row in actual.collect()} == pytest.approx(expected)


def test_share_propagation_rejects_cycles(spark):
    cyclic_edges = [(1, 2, 0.5, False), (2, 1, 1.0, False), (1, 3, 0.5, True)]
    with pytest.raises(ValueError, match="cycle"):
        graphs.propagate_shares_to_sinks(
            make_df(spark, cyclic_edges, WEIGHTED_EDGES_SCHEMA)
        )
