"""Tests for minimum label propagation: individual steps, the trace and the iteration limit."""

import re
from collections import Counter

import pytest

from skerry import Mode, NotConverged, propagate
from skerry.operators import iteration, neighbors
from skerry.operators.edges import dedup_pairs, symmetrize
from skerry.operators.propagation import RunState
from skerry.queries.iterations import compare_modes
from skerry.sources import folders
from tests import brute_force
from tests.helpers import (
    as_dict,
    edge_table,
    final_plan,
    messy_edges,
    path,
    rows,
    table_rows,
)

BRANCHED_EDGES = path("ABC") + path("BDE") + path("FGH")
TWO_PATH_EDGES = path(range(1, 6)) + path(range(6, 9))


@pytest.mark.parametrize("mode", Mode)
def test_pairs_after_each_iteration(spark, mode):
    pairs = BRANCHED_EDGES
    expected_per_iteration = [
        "BA CA CB DA DB EB ED GF HF HG",
        "BA CA DA DB EA EB GF HF",
        "BA CA DA EA GF HF",
    ]
    for expected in expected_per_iteration:
        pairs = rows(iteration.step(edge_table(spark, pairs), mode))
        assert " ".join(map("".join, pairs)) == expected


@pytest.mark.parametrize("mode", Mode)
@pytest.mark.parametrize(
    "edges, counters",
    [(BRANCHED_EDGES, [4, 9, 4, 0]), (TWO_PATH_EDGES, [4, 10, 10, 0])],
)
def test_new_pair_counts_on_small_graphs(spark, mode, edges, counters):
    result = propagate(edge_table(spark, edges), mode)
    assert [entry.new_pairs for entry in result.trace] == counters
    assert result.iterations == 4
    assert rows(result.labels) == sorted(
        brute_force.proper(brute_force.labels(edges).items())
    )


@pytest.mark.parametrize("mode", Mode)
def test_trace_matches_brute_force_with_skew_handling(spark, as_if_large, mode):
    edges = messy_edges(seed=1)
    assert rows(
        propagate(edge_table(spark, edges), mode).trace_table()
    ) == brute_force.trace(edges)


@pytest.mark.parametrize(
    "edges, n_pairs",
    [([], 0), ([(7, 7)], 0), ([(1, 2), (1, 2), (2, 1), (2, 2), (3, None)], 1)],
    ids=["empty", "self-loop", "one noisy edge"],
)
def test_already_converged_graph_takes_one_iteration(spark, edges, n_pairs):
    assert propagate(edge_table(spark, edges)).trace == ((1, 0, n_pairs),)


def test_raises_unless_convergence_is_confirmed_within_max_iterations(spark):
    edges_df = edge_table(spark, TWO_PATH_EDGES)
    with pytest.raises(NotConverged) as exc_info:
        propagate(edges_df, max_iterations=3)
    assert exc_info.value.trace[-1] == (3, 10, 6)
    assert propagate(edges_df, max_iterations=4).iterations == 4
    with pytest.raises(ValueError):
        propagate(edges_df, max_iterations=0)


@pytest.mark.parametrize("mode", Mode)
def test_emitted_pairs_preserve_duplicates(spark, at_both_scales, mode):
    edges = messy_edges()
    parent_pairs, neighbor_pairs = brute_force.emitted_pairs(edges)
    edges_df = edge_table(spark, edges)
    assert Counter(rows(iteration.parent_pairs(edges_df))) == parent_pairs
    assert Counter(rows(iteration.neighbor_pairs(edges_df, mode))) == neighbor_pairs
    assert (
        Counter(rows(iteration.emit_pairs(edges_df, mode)))
        == parent_pairs + neighbor_pairs
    )


def test_new_pair_counting_rules_differ_on_duplicate_edges(spark):
    assert rows(
        iteration.count_new_pairs(edge_table(spark, [(1, 2), (2, 1), (2, 3)]))
    ) == [(1, 2)]
    assert rows(iteration.count_new_pairs(edge_table(spark, [(1, 1)]))) == [(0, 0)]


def test_operators_handle_self_loops_and_edge_direction(spark):
    edges_df = edge_table(spark, [(1, 2), (2, 1), (2, 1), (3, 3), (4, None)])
    assert rows(dedup_pairs(edges_df)) == [(1, 2), (2, 1), (3, 3)]
    assert Counter(rows(symmetrize(edges_df))) == {(1, 2): 3, (2, 1): 3, (3, 3): 2}
    assert as_dict(neighbors.min_neighbor(edges_df)) == {1: 2, 2: 1, 3: 3}
    assert as_dict(neighbors.min_neighbor(edges_df, include_self=True)) == {
        1: 1,
        2: 1,
        3: 3,
    }
    assert as_dict(neighbors.active_nodes(edges_df)) == {2: 1}
    assert as_dict(neighbors.adjacency(edges_df))[3] == ([3, 3], 2)


@pytest.mark.parametrize("mode", Mode)
def test_step_avoids_collect_list_and_excludes_hot_keys_from_window(
    spark, as_if_large, mode, capsys
):
    star_edges = [(5000, leaf) for leaf in range(50)]
    plan = final_plan(iteration.step(edge_table(spark, star_edges), mode), capsys)
    assert "collect_list" not in plan and "Python" not in plan and "Arrow" not in plan
    assert "BroadcastHashJoin" in plan
    assert re.search(r"Window .*\n(.*\n)*.*Filter .*NOT \(src#\w+ = 5000\)", plan)


@pytest.mark.parametrize("mode", Mode)
def test_stored_pairs_use_under_three_bytes_per_row(spark, mode):
    star_edges_df = spark.range(100, 50_000).selectExpr("id AS src", "id % 100 AS dst")
    stored_pairs = RunState.initial(star_edges_df).advance(mode).pairs
    assert folders.size(spark, stored_pairs.folder.path) < 3 * stored_pairs.rows


def test_compare_modes_matches_brute_force(spark, small_crawl):
    expected = brute_force.run_report(
        table_rows(small_crawl, "web_links", "src", "dst")
    )
    actual = rows(compare_modes(spark, small_crawl))
    assert [row[:4] for row in actual] == [("plain", *expected), ("sorted", *expected)]
    assert all(row[4] > 0 for row in actual)
