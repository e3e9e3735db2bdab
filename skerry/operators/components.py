"""The main call: label the connected components of an undirected graph."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skerry.operators.contraction import contract
from skerry.operators.edges import nodes_of
from skerry.operators.iteration import Mode
from skerry.operators.labels import (
    label_vertices_with_sizes,
    with_root_labels,
    without_roots,
)
from skerry.operators.propagation import MAX_ITERATIONS, propagate
from skerry.sources.tables import common_id_type, edges_from_pairs, edges_from_table

CONTRACTION = "contraction"
METHODS = (CONTRACTION, Mode.PLAIN.value, Mode.SORTED.value)


def connected_components(
    table: DataFrame,
    src: str = "src",
    dst: str = "dst",
    *,
    method: str = CONTRACTION,
    include_roots: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """``(node, component)``, where ``component`` is the smallest id connected to the node.

    Each row of ``table`` is an edge between its ``src`` and ``dst`` columns. Direction and repeats
    do not matter. Self-loops and rows with a null end are ignored, so an id that occurs only in
    such rows gets no label.

    All methods give the same labels. ``"contraction"`` is the fastest and suits any graph shape.
    ``"plain"`` and ``"sorted"`` are the two modes of minimum propagation, which raises
    ``NotConverged`` after ``max_iterations``. Its pairs grow quadratically on long chains.

    The work is done by the time the call returns. The result reads from scratch space and stays
    valid until the application ends.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    edges = edges_from_table(table, src, dst)
    if method == CONTRACTION:
        labels = contract(edges).frame
        return labels if include_roots else without_roots(labels)
    labels = propagate(edges, method, max_iterations).labels
    return with_root_labels(labels) if include_roots else labels


def label_pair_nodes(edges: DataFrame, pairs: Iterable[tuple]) -> DataFrame:
    """``(node, component, n_nodes)`` for the nodes of hand-written pairs, once added to a graph."""
    written = edges_from_pairs(edges.sparkSession, pairs)
    common_id_type(edges.schema["src"].dataType, written.schema["src"].dataType)
    labels = connected_components(edges.select("src", "dst").unionByName(written))
    return label_vertices_with_sizes(nodes_of(written), labels).filter(
        col("n_nodes") > 1
    )
