"""Check articulation points, bow ties, chains and cannot-link constraints against brute force."""

import random

import pytest

from skerry.operators import constraints
from skerry.operators.bow_tie import bow_tie
from skerry.operators.cuts import find_articulation_points
from skerry.operators.pointers import resolve_chains
from skerry.plans import totals
from skerry.sources.tables import literal_table
from tests import brute_force
from tests.helpers import as_dict, edge_table, path, random_edges, rows

PAIR_SCHEMA = "pair_id bigint, src bigint, dst bigint, score int, verdict int"


def test_articulation_points_with_cycles_trees_and_hub(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(totals, "BUCKETS", 3)
    edges = random_edges(40, 44, seed=2)
    edges += [
        (edges[0][0], node)
        for node in [*range(9000, 9010), *(dst for _, dst in edges[:8])]
    ]
    edges += [
        (9000, 9001),
        *path([7000, 7001, 7002, 7000, 7003, 7004, 7000]),
        (1, None),
        edges[3],
    ]
    assert as_dict(
        find_articulation_points(edge_table(spark, edges))
    ) == brute_force.cut_nodes(edges)


def test_bow_tie_with_all_regions_and_equal_sized_core_candidates(spark):
    edges = (
        path([10, 11, 1, 2, 3, 1, 20, 21]) + path([10, 30, 21]) + path([50, 51, 52, 50])
    )
    edges += [(11, 40), (41, 20), (42, 40), (11, 20), (2, 2), (1, 2), (None, 7)]
    expected = brute_force.bow_tie(edges)
    assert len(set(expected.values())) == 7
    assert as_dict(bow_tie(edge_table(spark, edges))) == expected


def test_resolve_chains_with_paths_cycles_and_tails(spark):
    links = (
        path(range(100, 120))
        + path([1, 2, 3, 4, 5, 9, 7, 8, 6, 10, 9])
        + [(20, 21), (21, 20)]
    )
    links += [(leaf, 110) for leaf in range(30, 40)] + [
        (30, 300),
        (50, 50),
        (51, None),
        (1, 2),
    ]
    assert as_dict(resolve_chains(edge_table(spark, links))) == brute_force.chain_ends(
        links
    )


@pytest.mark.parametrize(
    "task_rows", [1000, 12], ids=["in one task", "too large for a task"]
)
def test_enforces_cannot_link_constraints(spark, monkeypatch, task_rows):
    monkeypatch.setattr(constraints, "TASK_ROWS", task_rows)
    rng = random.Random(0)
    pairs = [
        (
            pair_id,
            *edge,
            rng.choice([None, 10, 70, 80, 80]),
            rng.choice([None, None, None, 0, 1]),
        )
        for pair_id, edge in enumerate(
            random_edges(50, 110) + random_edges(40, 20, seed=1)
        )
    ]
    actual = constraints.separate_conflicts(
        literal_table(spark, pairs, PAIR_SCHEMA).coalesce(1), 70
    )
    assert as_dict(actual) == brute_force.conflict_free_clusters(pairs, 70)


def test_operators_handle_graph_without_edges(spark):
    self_loop_df = edge_table(spark, [(1, 1)])
    assert (
        rows(find_articulation_points(self_loop_df))
        == rows(bow_tie(self_loop_df))
        == []
    )
    assert rows(resolve_chains(self_loop_df)) == [(1, 1, 0, False)]
    assert (
        rows(constraints.separate_conflicts(literal_table(spark, [], PAIR_SCHEMA), 70))
        == []
    )
