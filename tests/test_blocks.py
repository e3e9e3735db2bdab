"""Test correctness and memory bounds of chunked edge contraction in a task, on synthetic data."""

import random
import tracemalloc
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skerry.operators import blocks
from skerry.operators.contraction import BLOCK_BYTES
from tests import brute_force
from tests.helpers import random_edges

MEMORY_LIMIT = 3 * BLOCK_BYTES
BATCH_ROWS = 10_000

# Arrow frees a buffer through the pool that allocated it, so the pools must outlive the tests.
_POOLS = []


def hash_to_ids(values: np.ndarray, n_ids: int = 10**7) -> np.ndarray:
    return values * 2_654_435_761 % 4_294_967_291 % n_ids


def measure_peak_bytes(
    make_columns, by=(), collapse=blocks.collapse_edges, input_bytes=BLOCK_BYTES
) -> int:
    """Return the peak NumPy and Arrow bytes used to collapse a partition built from row indices."""

    def generate_batches():
        idx, total_bytes = np.arange(BATCH_ROWS), 0
        while total_bytes < input_bytes:
            yield (batch := pa.record_batch(make_columns(idx)))
            idx = idx + BATCH_ROWS
            total_bytes = total_bytes + batch.nbytes

    original_pool = pa.default_memory_pool()
    _POOLS.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(_POOLS[-1])
    tracemalloc.start()
    try:
        assert sum(
            map(len, collapse(generate_batches(), by, seed=0, block_bytes=BLOCK_BYTES))
        )
        return tracemalloc.get_traced_memory()[1] + _POOLS[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


def run_collapse(collapse, table: pa.Table, by=()) -> list[dict]:
    batches = collapse(table.to_batches(7), by, seed=0, block_bytes=BLOCK_BYTES)
    return pa.Table.from_batches(batches).to_pylist()


@pytest.fixture(params=[50, 600])
def small_pieces(request, monkeypatch):
    """Run with two chunk sizes: smaller than one batch, and spanning several batches."""
    monkeypatch.setattr(blocks, "_PIECE_BYTES", request.param)


@pytest.mark.parametrize("make_id", [int, str, float, Decimal])
def test_clusters_merge_across_chunks_within_each_group(small_pieces, make_id):
    graphs = {
        (level, date(2025, 3, day)): brute_force.proper(
            (make_id(src), make_id(dst))
            for src, dst in random_edges(80, 20 * (level + day))
        )
        for level in (0, 2)
        for day in (1, 2)
    }
    edges = [(*group, *edge) for group, graph in graphs.items() for edge in graph]
    random.Random(0).shuffle(edges)
    table = pa.table(list(map(list, zip(*edges))), names=["level", "day", "src", "dst"])
    members = run_collapse(blocks.collapse_edges, table, by=["level", "day"])
    assert sum(row["opens_block"] for row in members) == 1
    for group, graph in graphs.items():
        actual = [row for row in members if (row["level"], row["day"]) == group]
        expected = brute_force.labels(graph)
        assert sorted((row["node"], row["lowest"]) for row in actual) == sorted(
            expected.items()
        )
        assert all(expected[row["cluster"]] == row["lowest"] for row in actual)
        assert len({row["cluster"] for row in actual}) == len(set(expected.values()))


@pytest.mark.parametrize("make_id", [int, str])
def test_clusters_with_shared_nodes_merge_across_chunks(small_pieces, make_id):
    edges = brute_force.proper(
        (make_id(src), make_id(dst)) for src, dst in random_edges(120, 90)
    )
    min_ids = map(make_id, random.Random(0).sample(range(1000), 2 * len(edges)))
    inputs = [
        (make_id(node), cluster, next(min_ids))
        for node, edge in enumerate(edges)
        for cluster in edge
    ]
    table = pa.table(list(map(list, zip(*inputs))), names=["node", "cluster", "lowest"])
    members = run_collapse(blocks.collapse_ties, table)
    assert [tuple(row.values())[:3] for row in members if row["kept"]] == inputs[::2]
    labels = brute_force.labels(edges)
    assert sorted(
        (row["node"], row["lowest"]) for row in members if not row["kept"]
    ) == sorted(
        (
            node,
            min(
                min_id
                for _, cluster, min_id in inputs
                if labels[cluster] == labels[node]
            ),
        )
        for node in labels
    )


def test_peak_memory_with_unsorted_edges():
    def make_edges(idx):
        return {"src": hash_to_ids(idx), "dst": hash_to_ids(idx + 10**8)}

    assert measure_peak_bytes(make_edges, input_bytes=2 * BLOCK_BYTES) < MEMORY_LIMIT


def test_peak_memory_with_tree_edges():
    def make_tree_edges(idx):
        return {"src": hash_to_ids(idx + 1, 2**32), "dst": hash_to_ids(idx // 3, 2**32)}

    assert measure_peak_bytes(make_tree_edges) < MEMORY_LIMIT


def test_duplicate_and_reversed_edges_are_not_buffered():
    def make_edges(idx):
        edge_id, direction = idx // 2 % 50_000, idx % 2
        return {
            "src": hash_to_ids(edge_id + direction),
            "dst": hash_to_ids(edge_id + 1 - direction),
        }

    assert measure_peak_bytes(make_edges) < BLOCK_BYTES


def test_peak_memory_with_string_ids():
    def to_urls(ids):
        return pc.binary_join_element_wise(
            "http://a.example/", pa.array(ids).cast("string"), ""
        )

    def make_aliases(idx):
        return {"src": to_urls(idx), "dst": to_urls(hash_to_ids(idx + 1))}

    assert measure_peak_bytes(make_aliases) < MEMORY_LIMIT


def test_peak_memory_does_not_grow_with_partition_size():
    def make_sorted_edges(idx):
        return {"src": idx // 5, "dst": np.where(idx % 10, hash_to_ids(idx + 1), -1)}

    small_peak, large_peak = (
        measure_peak_bytes(make_sorted_edges, input_bytes=n * BLOCK_BYTES)
        for n in (1.5, 3)
    )
    assert large_peak < min(1.1 * small_peak, MEMORY_LIMIT)


def test_peak_memory_with_disjoint_edges():
    def make_edges(idx):
        return {
            "src": hash_to_ids(2 * idx + 1, 2**32),
            "dst": hash_to_ids(2 * idx, 2**32),
        }

    assert measure_peak_bytes(make_edges) < MEMORY_LIMIT


def test_dense_intra_site_edges_are_not_buffered():
    def make_intra_site_edges(idx):
        first_page = 50 * (idx % 1000)
        return {"src": first_page + idx // 1000 % 50, "dst": first_page + idx // 50_000}

    assert measure_peak_bytes(make_intra_site_edges) < BLOCK_BYTES


def test_collapse_ties_peak_memory_with_many_small_components():
    def make_members(idx):
        return {"node": idx // 2, "cluster": hash_to_ids(idx, 2**32), "lowest": -idx}

    assert (
        measure_peak_bytes(make_members, collapse=blocks.collapse_ties) < MEMORY_LIMIT
    )


def test_peak_memory_with_edges_grouped_by_threshold():
    def make_edges(idx):
        threshold = (50 + idx % 5 * 10).astype(np.int32)
        return {
            "threshold": threshold,
            "src": idx // 5,
            "dst": hash_to_ids(idx // 5 + 1),
        }

    assert measure_peak_bytes(make_edges, by=["threshold"]) < MEMORY_LIMIT


def test_peak_memory_with_edges_grouped_by_day():
    def make_edges(idx):
        day = np.datetime64("2025-03-03") + idx % 7
        return {
            "day": day,
            "src": hash_to_ids(idx // 7),
            "dst": hash_to_ids(idx // 7 + 10**8),
        }

    assert measure_peak_bytes(make_edges, by=["day"]) < MEMORY_LIMIT


def test_task_releases_all_arrow_memory():
    def make_edges(idx):
        return {"src": idx // 5, "dst": hash_to_ids(idx + 1)}

    assert measure_peak_bytes(make_edges) < MEMORY_LIMIT
    assert _POOLS[-1].bytes_allocated() == 0


def test_giant_component_members_are_not_buffered():
    def make_members(idx):
        cluster = hash_to_ids(idx, 100)
        return {"node": 100 + idx // 4, "cluster": cluster, "lowest": cluster}

    assert measure_peak_bytes(make_members, collapse=blocks.collapse_ties) < BLOCK_BYTES


def test_collapse_ties_peak_memory_when_grouped_by_threshold():
    def make_members(idx):
        threshold = (50 + idx // 2 % 5 * 10).astype(np.int32)
        cluster = hash_to_ids(idx // 10 * 2 + idx % 2)
        return {
            "threshold": threshold,
            "node": idx // 10,
            "cluster": cluster,
            "lowest": cluster,
        }

    assert (
        measure_peak_bytes(
            make_members, by=["threshold"], collapse=blocks.collapse_ties
        )
        < MEMORY_LIMIT
    )


@pytest.mark.parametrize(
    "collapse, columns",
    [
        (blocks.collapse_edges, lambda idx: {"src": 2 * idx, "dst": 2 * idx + 1}),
        (
            blocks.collapse_ties,
            lambda idx: {"node": idx // 2, "cluster": idx, "lowest": idx},
        ),
    ],
    ids=["edges", "ties"],
)
def test_large_batch_is_split_into_bounded_blocks(monkeypatch, collapse, columns):
    chunk_bytes, block_bytes, id_bytes = 1000, 8000, 8
    monkeypatch.setattr(blocks, "_PIECE_BYTES", chunk_bytes)
    batch = pa.record_batch(columns(np.arange(BATCH_ROWS)))
    result = pa.Table.from_batches(
        collapse([batch], (), seed=0, block_bytes=block_bytes)
    )
    members = result.filter(pc.invert(result["kept"]))
    nodes = members["node"].to_numpy()
    assert sorted(nodes) == list(range(batch.column(1)[-1].as_py() + 1))
    assert np.array_equal(members["lowest"], nodes // 2 * 2)
    nodes_per_block = np.bincount(np.cumsum(members["opens_block"].to_numpy()))
    assert nodes_per_block.max() * id_bytes < block_bytes + chunk_bytes


def test_peak_memory_with_long_label_shared_by_many_nodes():
    def make_aliases(idx):
        ids = [str(i) if i else " " * 20_000 for i in idx]
        return {"src": ids, "dst": pa.repeat("hub", len(idx))}

    assert measure_peak_bytes(make_aliases, input_bytes=2**19) < BLOCK_BYTES


@pytest.mark.parametrize("id_type", [pa.string(), pa.large_string(), pa.binary()])
def test_long_labels_propagate_to_all_members_in_bounded_batches(id_type):
    ids = pa.array([" " * 20_000, *map(str, range(1000))]).cast(id_type)
    path_edges = pa.record_batch({"src": ids[:-1], "dst": ids[1:]})
    batches = list(
        blocks.collapse_edges([path_edges], (), seed=0, block_bytes=BLOCK_BYTES)
    )
    members = pa.Table.from_batches(batches).to_pydict()
    assert sorted(members["node"]) == sorted(ids.to_pylist())
    assert set(members["lowest"]) == {ids[0].as_py()}
    assert sum(members["opens_block"]) == 1
    assert max(batch.nbytes for batch in batches) < 1.1 * blocks._PIECE_BYTES
