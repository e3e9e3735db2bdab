"""Tests for reports, lookups and subgraphs, using labels with and without root rows."""

import math

import pytest

from skerry.operators import labels as labelled
from skerry.operators import quality
from skerry.operators.shared_keys import shared_key_components
from skerry.queries.reports import sample_components
from skerry.sources.tables import literal_table
from tests import brute_force
from tests.helpers import as_dict, edge_table, rows, table_rows

EDGES = [(1, 2), (2, 3), (3, 1), (3, 1), (6, 4), (6, 5), (8, 7), (9, 9)]


def label_table(spark, labels):
    return literal_table(spark, labels, "node bigint, component bigint")


@pytest.fixture(params=["with roots", "without roots"])
def labels(spark, request):
    label_rows = brute_force.labels(EDGES).items()
    return label_table(
        spark,
        label_rows if request.param == "with roots" else brute_force.proper(label_rows),
    )


def test_component_and_connectivity_lookups(spark, labels):
    vertices_df = literal_table(spark, [(1,), (8,), (9,)], "id bigint")
    assert rows(labelled.label_vertices_with_sizes(vertices_df, labels, "id")) == [
        (1, 1, 3),
        (8, 7, 2),
        (9, 9, 1),
    ]
    result_df = labelled.are_connected(
        edge_table(spark, [(1, 3), (3, 4), (50, 50)]), labels
    )
    assert rows(result_df) == [
        (1, 3, 1, 1, True),
        (3, 4, 1, 4, False),
        (50, 50, 50, 50, True),
    ]


def test_audit_accepts_valid_labels_and_detects_each_violation_type(spark):
    edges_df = edge_table(spark, EDGES)
    valid_labels = brute_force.labels(EDGES)
    audit_df = quality.audit_labels(edges_df, label_table(spark, valid_labels.items()))
    assert rows(audit_df) == [(8, 0, 0, 0, 0, True)]
    invalid_labels = valid_labels | {3: 4, 8: None, 9: 9}
    audit_df = quality.audit_labels(
        edges_df, label_table(spark, invalid_labels.items())
    )
    assert rows(audit_df) == [(6, 1, 1, 1, 2, False)]


def test_shared_key_components_handles_hot_key(spark, as_if_large):
    record_keys = [
        (record, "common" if record < 100 else f"k{record // 2}")
        for record in range(300)
    ]
    df = literal_table(spark, [*record_keys, (99, "k50")], "record bigint, key string")
    assert as_dict(shared_key_components(df, "record", ["key"])) == {
        record: (0, 102) if record < 102 else (record // 2 * 2, 2)
        for record in range(300)
    }


def test_sampled_components_are_complete_deterministic_and_about_ten_percent(
    spark, medium_crawl
):
    edges = table_rows(medium_crawl, "web_links", "src", "dst")
    label_map = brute_force.labels(edges)
    sample = rows(sample_components(spark, medium_crawl))
    sampled_ids = {component for _, _, component in sample}
    expected = [
        (a, b, label_map[a])
        for a, b in brute_force.simple_edges(edges)
        if label_map[a] in sampled_ids
    ]
    assert sample == sorted(expected) == rows(sample_components(spark, medium_crawl))
    n_components = len(set(label_map.values()))
    assert abs(len(sampled_ids) - 0.1 * n_components) <= 4 * math.sqrt(
        0.1 * 0.9 * n_components
    )
