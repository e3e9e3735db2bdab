"""Check traversals, strongly connected components, forests and bridges against brute force."""

import random

import pytest

from skerry.operators import forests, strong, traversal
from skerry.operators.edges import simple_edges
from skerry.operators.strong import strongly_connected_components
from skerry.queries import mirrors
from skerry.sources.tables import literal_table
from tests import brute_force
from tests.helpers import (
    as_dict,
    edge_table,
    messy_edges,
    path,
    random_edges,
    rows,
    table_rows,
)
from tests.odd_crawl import HIGHEST, LOWEST

PAIR_SCHEMA = "pair_id bigint, src bigint, dst bigint, score int"


def expected_hops(edges, sources) -> dict:
    graph = brute_force.successors(edges, directed=True)
    nearest = {}
    for source in sources:
        for node, hops in brute_force.distances(graph, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    return nearest


def expected_paths(edges) -> dict:
    graph, paths = brute_force.successors(edges), {}
    for root in set(brute_force.labels(edges).values()):
        hops = brute_force.distances(graph, root)
        for node in hops:
            predecessors = (
                neighbor for neighbor in graph[node] if hops[neighbor] == hops[node] - 1
            )
            paths[node] = (root, hops[node], min(predecessors, default=None))
    return paths


def compute_hops(spark, edges, sources) -> dict:
    sources_df = literal_table(spark, [(source,) for source in sources], "node bigint")
    return as_dict(traversal.hop_distances(edge_table(spark, edges), sources_df))


@pytest.fixture
def steps(monkeypatch) -> list:
    """Record each traversal step and lower the threshold for adding shortcut edges."""
    monkeypatch.setattr(traversal, "SHORTCUTS_AFTER", 3)
    calls, original_advance = [], traversal._advance

    def recording_advance(*args):
        calls.append(args)
        return original_advance(*args)

    monkeypatch.setattr(traversal, "_advance", recording_advance)
    return calls


def test_hop_distances_from_multiple_sources(spark, as_if_large):
    edges = random_edges(40, 160) + [(None, 1)]
    sources = [edges[0][0], edges[5][0], edges[5][0], 999_999]
    assert compute_hops(spark, edges, sources) == expected_hops(edges, sources)


def test_hop_distances_converge_quickly_on_long_cycle(spark, steps):
    edges = path([*range(600), 0]) + path([*range(1000, 1100), 100])
    assert compute_hops(spark, edges, [1000, 0]) == expected_hops(edges, [1000, 0])
    assert len(steps) < 25


def test_paths_to_root_converge_quickly_on_long_cycle_with_leaves(spark, steps):
    cycle = random.Random(0).sample(range(1000), 300)
    edges = path([*cycle, cycle[0]]) + [(node, node + 1000) for node in cycle[::2]]
    assert as_dict(traversal.paths_to_root(edge_table(spark, edges))) == expected_paths(
        edges
    )
    assert len(steps) < 25


def test_scc_on_sparse_graph(spark, as_if_large):
    edges = random_edges(60, 95, seed=4) + [
        (LOWEST, HIGHEST),
        (HIGHEST, LOWEST),
        (5, 5),
        (5, None),
    ]
    assert as_dict(
        strongly_connected_components(edge_table(spark, edges))
    ) == brute_force.scc_labels(edges)


def test_giant_scc_of_large_graph_skips_marking_pass(spark, as_if_large, monkeypatch):
    edge_counts, original_marks = [], strong._marks
    monkeypatch.setattr(
        strong,
        "_marks",
        lambda arcs: edge_counts.append(arcs.rows) or original_marks(arcs),
    )
    edges = [edge for leaf in range(1, 30) for edge in path([50, leaf, 50])]
    edges += path([60, 1, 61]) + path([2, 70, 71, 70]) + [(80, 80), (81, None)]
    assert as_dict(
        strongly_connected_components(edge_table(spark, edges))
    ) == brute_force.scc_labels(edges)
    assert edge_counts == [2]


def test_scc_on_long_cycles_connected_in_one_direction(spark):
    cycle_a, cycle_b = ([f"{prefix}{index}" for index in range(80)] for prefix in "ab")
    edges = (
        path([*cycle_a, "a0"]) + path([*cycle_b, "b0"]) + path(["a7", "x", "y", "b3"])
    )
    assert as_dict(
        strongly_connected_components(edge_table(spark, edges))
    ) == brute_force.scc_labels(edges)


def test_spanning_forest_with_ties_and_parallel_edges(spark, as_if_large):
    rng = random.Random(0)
    edges = [edge for edge in messy_edges() if None not in edge]
    pair_ids = [LOWEST, HIGHEST, *rng.sample(range(-500, 500), len(edges) - 2)]
    pairs = [
        (pair_id, *edge, rng.choice([None, 0, 1, 2]))
        for pair_id, edge in zip(pair_ids, edges)
    ]
    forest_df = forests.maximum_spanning_forest(
        literal_table(spark, pairs, PAIR_SCHEMA)
    )
    assert rows(forest_df) == brute_force.spanning_forest(pairs)


def test_bridges_on_sparse_graph(spark, as_if_large):
    edges = random_edges(40, 50, seed=2) + [(-1000, leaf) for leaf in range(5000, 5012)]
    labels = brute_force.labels(edges)
    bridges_df = forests.find_bridges(simple_edges(edge_table(spark, edges)))
    assert rows(bridges_df) == sorted(
        (a, b, labels[a]) for a, b in brute_force.bridges(edges)
    )


@pytest.mark.parametrize("crawl", ["small_crawl", "odd_crawl"])
def test_spanning_forest_and_bridges_on_scored_pairs(spark, request, crawl):
    data_dir = request.getfixturevalue(crawl)
    pairs = table_rows(data_dir, "scored_pairs", "pair_id", "src", "dst", "score")
    forest_df = mirrors.strongest_spanning_forest(spark, data_dir)
    assert rows(forest_df) == brute_force.spanning_forest(pairs)

    matches = sorted(
        (score, a, b) for _, a, b, score in pairs if (score or 0) >= mirrors.THRESHOLD
    )
    max_scores = {(max(a, b), min(a, b)): score for score, a, b in matches}
    labels = brute_force.labels(max_scores)
    expected = sorted(
        (*edge, max_scores[edge], labels[edge[0]])
        for edge in brute_force.bridges(max_scores)
    )
    assert rows(mirrors.bridge_links(spark, data_dir)) == expected
