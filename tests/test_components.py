"""Test connected component labels across methods, id types and graph topologies."""

import random
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from datetime import date
from decimal import Decimal
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from skerry import NotConverged, connected_components
from skerry.operators import contraction
from skerry.operators.blocks import collapse_edges
from skerry.operators.components import METHODS, label_pair_nodes
from skerry.sources.tables import literal_table
from tests import brute_force
from tests.helpers import as_dict, edge_table, messy_edges, path, random_edges, rows
from tests.odd_crawl import ALIASES, HIGHEST, LOWEST

ids = st.one_of(st.none(), st.integers(-12, 12), st.sampled_from([LOWEST, HIGHEST]))


@pytest.fixture
def levels(monkeypatch) -> list:
    """Record the contraction levels stored during a test."""
    stored_levels = []
    original_store = contraction.store

    def store_spy(df, folder=None, **metrics):
        table = original_store(df, folder, **metrics)
        if metrics:
            stored_levels.append(table)
        return table

    monkeypatch.setattr(contraction, "store", store_spy)
    return stored_levels


@pytest.mark.parametrize("method", METHODS)
def test_messy_graph_labels_match_brute_force(spark, at_both_scales, method):
    edges = messy_edges()
    labels = connected_components(edge_table(spark, edges), method=method)
    assert as_dict(labels) == brute_force.labels(edges)


@pytest.mark.parametrize("method", METHODS)
def test_string_ids_use_exact_matching_and_code_point_order(spark, method):
    labels = as_dict(connected_components(edge_table(spark, ALIASES), method=method))
    assert labels == brute_force.labels(ALIASES)
    assert (labels["9"], labels["\U0001f600"], labels[" "]) == ("10", "", "")


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize("edges", [[], [(7, 7), (3, None)]], ids=["empty", "unlinked"])
def test_graph_without_edges_has_no_labels(spark, method, edges):
    labels = connected_components(edge_table(spark, edges), method=method)
    assert labels.dtypes == [("node", "bigint"), ("component", "bigint")]
    assert labels.count() == 0


@pytest.mark.parametrize("method", METHODS)
def test_roots_can_be_excluded_and_id_type_is_preserved(spark, method):
    edges_df = literal_table(spark, [(3, 2), (1, 2)], "a int, b smallint")
    labels = connected_components(
        edges_df, "a", "b", method=method, include_roots=False
    )
    assert labels.dtypes == [("node", "int"), ("component", "int")]
    assert rows(labels) == [(2, 1), (3, 1)]


@pytest.mark.parametrize(
    "id_type, make_id",
    [("date", date.fromordinal), ("decimal(20, 0)", Decimal), ("double", float)],
)
def test_supports_other_orderable_id_types(spark, as_if_large, id_type, make_id):
    edges = [
        (make_id(730_000 + src), make_id(730_000 + dst))
        for src, dst in random_edges(60, 55)
    ]
    edges_df = literal_table(spark, edges, f"src {id_type}, dst {id_type}").coalesce(2)
    assert as_dict(connected_components(edges_df)) == brute_force.labels(edges)


def test_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="method"):
        connected_components(edge_table(spark, [(1, 2)]), method="guess")


def test_handles_invalid_utf8_string_ids(spark):
    # These synthetic ids are deliberately malformed.
    raw_df = literal_table(
        spark, [(b"\xff", b"\xfe"), (b"\xfe", b"a")], "src binary, dst binary"
    )
    labels = connected_components(
        raw_df.select(raw_df.src.cast("string"), raw_df.dst.cast("string"))
    )
    assert as_dict(labels.select(F.hex("node"), "component")) == {
        "61": "a",
        "FE": "a",
        "FF": "a",
    }


@pytest.mark.parametrize("order", ["rising", "shuffled"])
def test_long_path_contracts_in_few_levels(spark, as_if_large, levels, order):
    nodes = list(range(3000))
    if order == "shuffled":
        random.Random(1).shuffle(nodes)
    edges = path(nodes)
    random.Random(2).shuffle(edges)
    assert as_dict(connected_components(edge_table(spark, edges))) == dict.fromkeys(
        nodes, 0
    )
    assert 2 < len(levels) < 20
    assert max(level.rows for level in levels) < 3 * len(edges)


@pytest.mark.parametrize("method", ["plain", "sorted"])
def test_long_path_raises_not_converged_at_max_iterations(spark, method):
    with pytest.raises(NotConverged, match="iteration 5"):
        connected_components(
            edge_table(spark, path(range(2000))), method=method, max_iterations=5
        )


@pytest.mark.parametrize("method", ["plain", "sorted"])
def test_every_iteration_on_path_graph_uses_requested_method(spark, caplog, method):
    edges = path(range(70))
    with caplog.at_level("INFO", "skerry"):
        labels = connected_components(edge_table(spark, edges), method=method)
    assert as_dict(labels) == dict.fromkeys(range(70), 0)
    assert [record.args[:4] for record in caplog.records] == [
        (method, *iteration) for iteration in brute_force.trace(edges)
    ]


def test_each_block_emits_one_row_for_hub(spark, as_if_large, levels):
    edges = [(500, leaf) for leaf in range(1000) if leaf != 500]
    assert set(as_dict(connected_components(edge_table(spark, edges))).values()) == {0}
    assert levels[0].rows == len(edges) + levels[0].metrics["blocks"]


def test_groups_are_contracted_independently(spark, at_both_scales):
    graphs = {
        (name, date(2025, 3, day)): random_edges(60, 45, seed=day + len(name))
        for name in ("", "bb")
        for day in (1, 2)
    }
    edges = [(*group, *edge) for group, graph in graphs.items() for edge in graph]
    random.Random(0).shuffle(edges)
    edges_df = literal_table(
        spark, edges, "name string, day date, src bigint, dst bigint"
    )
    assert rows(contraction.contract(edges_df, by=["name", "day"]).frame) == sorted(
        (*group, *label)
        for group in graphs
        for label in brute_force.labels(graphs[group]).items()
    )


@pytest.mark.parametrize("method", METHODS)
def test_labels_are_correct_when_task_retries_reorder_rows(spark, as_if_large, method):
    def reorder_and_fail_once(batches):
        table = pa.Table.from_batches(batches)
        attempt = TaskContext.get().attemptNumber()
        yield from table.take(
            np.random.default_rng(attempt).permutation(len(table))
        ).to_batches(20)
        if attempt == 0:
            raise ConnectionError("lost on purpose")

    edges = messy_edges(seed=3)
    edges_df = edge_table(spark, edges).mapInArrow(
        reorder_and_fail_once, "src bigint, dst bigint"
    )
    assert as_dict(connected_components(edges_df, method=method)) == brute_force.labels(
        edges
    )


@settings(max_examples=8, deadline=None, database=None)
@given(edges=st.lists(st.tuples(ids, ids), max_size=30))
def test_labelling_is_correct_and_idempotent_for_arbitrary_graphs(spark, edges):
    labels = connected_components(edge_table(spark, edges))
    relabelled = connected_components(labels, "component", "node")
    assert as_dict(labels) == as_dict(relabelled) == brute_force.labels(edges)


@settings(deadline=None, database=None)
@given(
    edges=st.lists(st.tuples(ids, ids), max_size=60)
    .map(brute_force.proper)
    .filter(bool)
)
def test_block_collapses_into_connected_components(edges):
    block = pa.record_batch(list(map(list, zip(*edges))), names=["src", "dst"])
    members = pa.Table.from_batches(
        collapse_edges([block], [], seed=0, block_bytes=1)
    ).to_pylist()
    expected = brute_force.labels(edges)
    assert {row["node"]: row["lowest"] for row in members} == expected
    assert all(expected[row["cluster"]] == row["lowest"] for row in members)
    assert len({row["cluster"] for row in members}) == len(set(expected.values()))


def test_block_with_long_root_id_is_emitted_in_multiple_batches():
    node_ids = ["!" * 2000, *map(str, range(100_000))]
    block = pa.record_batch([node_ids[:-1], node_ids[1:]], names=["src", "dst"])
    sizes = [
        batch.nbytes for batch in collapse_edges([block], [], seed=0, block_bytes=1)
    ]
    assert max(sizes) < sum(sizes) / 5


def peak_bytes_for_a_full_block() -> int:
    endpoints = np.random.default_rng(0).integers(
        10**7, size=(2, contraction.BLOCK_BYTES // 16)
    )
    block = pa.record_batch(list(endpoints), names=["src", "dst"])
    tracemalloc.start()
    assert sum(map(len, collapse_edges([block], [], seed=0, block_bytes=1))) > len(
        block
    )
    return tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()


def test_collapse_peak_memory_is_small_multiple_of_block_size():
    with ProcessPoolExecutor(1, get_context("spawn")) as process_pool:
        peak_bytes = process_pool.submit(peak_bytes_for_a_full_block).result()
    assert peak_bytes < 8 * contraction.BLOCK_BYTES


def test_label_pair_nodes_assigns_components_to_literal_pairs(spark):
    edges_df = edge_table(spark, [(1, 2), (2, 3), (8, 9)])
    labels = label_pair_nodes(edges_df, [(3, 4), (5, 5), (9, 9)])
    assert rows(labels) == [(3, 1, 4), (4, 1, 4), (9, 8, 2)]
    with pytest.raises(TypeError, match="unlike"):
        label_pair_nodes(edges_df, [("3", "4")])
