"""Test that iterative algorithms shuffle a large graph's edges once, without changing results."""

from skerry.operators import traversal
from tests.helpers import as_dict, edge_table, path, rows


def test_traversal_reuses_partitioned_edges_across_iterations(
    spark, as_if_large, monkeypatch
):
    recorded_arcs = []
    original_advance = traversal._advance

    def advance_spy(frontier, arcs, open_routes):
        recorded_arcs.append(arcs)
        return original_advance(frontier, arcs, open_routes)

    monkeypatch.setattr(traversal, "_advance", advance_spy)
    edges = (
        path(range(5)) * 2 + [(leaf, 4) for leaf in range(5, 200)] + [(3, 3), (3, None)]
    )
    expected = {node: (0, min(node, 5), min(node - 1, 4)) for node in range(1, 200)}
    actual = as_dict(traversal.paths_to_root(edge_table(spark, edges)))
    assert actual == {0: (0, 0, None), **expected}
    assert all(arcs is recorded_arcs[0] for arcs in recorded_arcs[:5])
