"""Test that estimates meet their error bounds and the link model outperforms a fixed threshold."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, when

from skerry.operators import census, estimates
from skerry.operators.link_model import learned_components
from skerry.queries import estimates as queries
from skerry.queries.mirrors import FEATURES, THRESHOLD, learned_link_components
from skerry.sources.tables import read_table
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


@pytest.fixture(params=["small_crawl", "odd_crawl"])
def crawl(request) -> str:
    return request.getfixturevalue(request.param)


def read_links(data_dir: str) -> list[tuple]:
    return table_rows(data_dir, "web_links", "src", "dst")


def test_approx_graph_size_within_tolerance(spark, crawl):
    n_nodes, n_edges = queries.approx_graph_size(spark, crawl).first()
    assert n_nodes == pytest.approx(
        len(brute_force.successors(read_links(crawl))), rel=0.02
    )
    assert n_edges == pytest.approx(
        len(brute_force.simple_edges(read_links(crawl))), rel=0.02
    )


@pytest.mark.parametrize(
    "min_share", [0.001, 0.02], ids=["roomy sketch", "overflowing sketch"]
)
def test_approx_hubs_within_error_bounds(spark, medium_crawl, min_share):
    degrees = Counter(
        node for link in read_links(medium_crawl) if None not in link for node in link
    )
    min_degree = min_share * degrees.total()
    actual = as_dict(
        estimates.approx_hubs(read_table(spark, medium_crawl, "web_links"), min_share)
    )
    assert actual and set(actual) >= {
        node for node in degrees if degrees[node] >= min_degree
    }
    assert all(degrees[node] >= min_degree / 2 for node in actual)
    assert all(0 <= actual[node] - degrees[node] <= min_degree / 4 for node in actual)


def test_approx_hubs_counts_duplicate_edges_and_both_self_loop_endpoints(spark):
    edges_df = edge_table(spark, [(1, 1), (1, 2), (1, 2), (3, None)])
    assert as_dict(estimates.approx_hubs(edges_df)) == {1: 4, 2: 2}


def test_approx_reach_within_tolerance(spark, crawl):
    graph = brute_force.successors(read_links(crawl))
    expected = {
        node: len(brute_force.distances(graph, node, limit=3)) for node in graph
    }
    assert as_dict(queries.approx_reach(spark, crawl)) == pytest.approx(
        expected, rel=0.1
    )


def test_approx_reach_with_salted_hub(spark, as_if_large):
    graph = brute_force.successors(messy_edges())
    expected = {
        node: len(brute_force.distances(graph, node, limit=2)) for node in graph
    }
    actual = estimates.approx_reach(edge_table(spark, messy_edges()), hops=2)
    assert as_dict(actual) == pytest.approx(expected, rel=0.1)


def test_approx_reach_is_exact_through_large_hub(spark, as_if_large):
    edges = (
        [(leaf, 0) for leaf in range(1, 1200)]
        + path([1, -1, -2, -3, -4])
        + path([-7, -8, -9])
    )
    edges += [(leaf, leaf + 2000) for leaf in range(2, 300)] + [
        (0, 1),
        (-20, -20),
        (-21, None),
    ]
    graph = brute_force.successors(edges)
    expected = {
        node: len(brute_force.distances(graph, node, limit=3)) for node in graph
    }
    actual = as_dict(estimates.approx_reach(edge_table(spark, edges)))
    assert actual == pytest.approx(expected, rel=0.03)
    assert all(actual[node] == expected[node] for node in (0, *range(2, 1200)))


def test_approx_component_count_within_tolerance(spark, crawl):
    expected = len(set(brute_force.labels(read_links(crawl)).values()))
    assert queries.approx_component_count(spark, crawl).first()[0] == pytest.approx(
        expected, 0.1
    )


def test_approx_component_count_is_deterministic(spark):
    edges = random_edges(60_000, 15_000) + [
        (10**9, 10**9 + leaf) for leaf in range(5000)
    ]
    estimate = census.approx_component_count(edge_table(spark, edges))
    assert estimate == pytest.approx(
        len(set(brute_force.labels(edges).values())), rel=0.05
    )
    reversed_edges = [edge[::-1] for edge in reversed(edges)]
    assert (
        census.approx_component_count(edge_table(spark, reversed_edges).repartition(5))
        == estimate
    )


def test_approx_component_count_with_only_large_components(spark):
    star_edges = [
        (-hub, hub * 10_000 + leaf) for leaf in range(1500) for hub in range(1, 21)
    ]
    assert census.approx_component_count(edge_table(spark, star_edges)) == 20


def test_component_count_bounds_converge_on_long_paths_in_single_scan(
    spark, as_if_large
):
    disjoint_edges = [(-node, 1 - node) for node in range(2, 402, 2)]
    edges = path(range(500)) + path(range(500, 900)) + disjoint_edges
    random.Random(0).shuffle(edges)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    edges_df = edge_table(spark, edges).mapInArrow(
        count_scanned_rows, "src bigint, dst bigint"
    )
    bounds = list(census.iter_component_count_bounds(edges_df))
    assert len(bounds) > 3 and bounds[-1] == (202, 202)
    assert all(lower <= 202 <= upper for lower, upper in bounds)
    assert rows_scanned.value == len(edges)


def test_estimates_without_edges(spark):
    null_edge_df = edge_table(spark, [(1, None)])
    assert rows(estimates.approx_graph_size(null_edge_df)) == [(0, 0)]
    assert (
        rows(estimates.approx_hubs(null_edge_df))
        == rows(estimates.approx_reach(null_edge_df))
        == []
    )
    assert census.approx_component_count(null_edge_df) == 0


def test_link_model_outperforms_threshold_on_held_out_verdicts(
    spark, medium_crawl, capsys
):
    predictions = {
        row.pair_id: row
        for row in learned_link_components(spark, medium_crawl).collect()
    }
    pairs = table_rows(
        medium_crawl, "scored_pairs", "pair_id", "src", "dst", "score", "verdict"
    )
    labelled_pairs = [
        (predictions[pair[0]], *pair[3:]) for pair in pairs if pair[4] is not None
    ]
    held_out = [entry for entry in labelled_pairs if entry[0].held_out]
    assert 0.2 < len(held_out) / len(labelled_pairs) < 0.3
    assert sum(row.held_out for row in predictions.values()) == len(held_out)

    model_errors = sum(row.accepted != verdict for row, _, verdict in held_out)
    baseline_errors = sum(
        ((score or 0) >= THRESHOLD) != verdict for _, score, verdict in held_out
    )
    assert model_errors < baseline_errors
    assert f"{model_errors} of {len(held_out)} held-out" in capsys.readouterr().out

    labels = brute_force.labels(
        [pair[1:3] for pair in pairs if predictions[pair[0]].accepted]
    )
    for pair_id, src, dst, *_ in pairs:
        assert predictions[pair_id][-2:] == (labels.get(src, src), labels.get(dst, dst))


def test_link_model_is_independent_of_held_out_verdicts_and_partitioning(
    spark, small_crawl
):
    pairs_df = read_table(spark, small_crawl, "scored_pairs")
    first = learned_components(pairs_df, FEATURES)
    is_held_out = col("pair_id").isin(
        [row.pair_id for row in first.pairs.collect() if row.held_out]
    )
    flipped = when(is_held_out, 1 - col("verdict")).otherwise(col("verdict"))
    second = learned_components(
        pairs_df.withColumn("verdict", flipped).repartition(3), FEATURES
    )
    assert second.model == first.model
    assert second.held_out_error == pytest.approx(1 - first.held_out_error)


@pytest.mark.parametrize("verdict", ["verdict", "CAST(NULL AS INT)", "1"])
def test_link_model_with_missing_inputs_and_single_class_verdicts(
    spark, odd_crawl, verdict
):
    pairs_df = read_table(spark, odd_crawl, "scored_pairs").withColumn(
        "verdict", expr(verdict)
    )
    predictions = learned_components(pairs_df, FEATURES).pairs.collect()
    assert len(predictions) == pairs_df.count()
    assert all(0 <= row.probability <= 1 and None not in row for row in predictions)
