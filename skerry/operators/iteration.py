"""A single iteration of minimum label propagation and its building blocks.

A node ``k`` is *active* if its minimum neighbour ``m`` is less than ``k``. An active node emits its
*parent pair* ``(k, m)`` and a *neighbour pair* ``(v, m)`` for every other neighbour ``v``. The
distinct pairs become the next iteration's edges and preserve the connected components.

Adjacency lists are never materialized: ``m`` is attached to flat ``(node, neighbour)`` rows.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    min_by,
    when,
    zeroifnull,
)

from skerry.functions.ends import is_non_loop_edge
from skerry.operators.edges import symmetrize
from skerry.operators.neighbors import active_nodes
from skerry.plans import joins
from skerry.plans.scratch import StoredTable


class Mode(str, Enum):
    """Strategy for finding a node's minimum neighbour. Both modes produce the same rows."""

    PLAIN = "plain"
    """Take the minimum over the unsorted neighbours."""

    SORTED = "sorted"
    """Sort the neighbours in ascending order (secondary sort) and take the first."""


def parent_pairs(edges: DataFrame) -> DataFrame:
    """Return the pair ``(k, m)`` for each active node. The rows form a forest."""
    return active_nodes(edges).toDF("src", "dst")


def neighbor_pairs(edges: DataFrame, mode: Mode | str = Mode.PLAIN) -> DataFrame:
    """Return a pair ``(v, m)`` for each entry ``v != m`` in an active node's adjacency list."""
    entries = _active_entries(edges, Mode(mode)).filter(_propagates_label())
    return entries.select(col("dst").alias("src"), col("smallest").alias("dst"))


def emit_pairs(edges: DataFrame, mode: Mode | str = Mode.PLAIN) -> DataFrame:
    """Return all pairs emitted by one iteration, before deduplication."""
    return parent_pairs(edges).unionByName(neighbor_pairs(edges, mode))


def step(edges: DataFrame, mode: Mode | str = Mode.PLAIN) -> DataFrame:
    """Return the next iteration's edge table: the distinct emitted pairs, with ``src > dst``."""
    return _entries_to_pairs(
        _active_entries(edges.filter(is_non_loop_edge()), Mode(mode))
    ).select("src", "dst")


def step_with_counts(pairs: StoredTable, mode: Mode) -> DataFrame:
    """Run :func:`step` on a stored simple graph, counting neighbour pairs in ``new_pairs``."""
    return _entries_to_pairs(_active_entries(pairs.frame, mode, pairs))


def count_new_pairs(edges: DataFrame) -> DataFrame:
    """Compute both variants of the convergence counter for one iteration.

    ``new_pairs`` counts the adjacency entries that differ from ``m``. ``new_pairs_by_degree`` uses
    the degree minus one, which is larger when ``m`` appears more than once.
    """
    entries = symmetrize(edges).groupBy("src", "dst").agg(count("*").alias("copies"))
    adjacency_stats = entries.groupBy("src").agg(
        F.min("dst").alias("smallest"),
        F.sum("copies").alias("length"),
        min_by("copies", "dst").alias("copies_of_smallest"),
    )
    degree = col("length")
    return adjacency_stats.filter(col("smallest") < col("src")).agg(
        zeroifnull(F.sum(degree - col("copies_of_smallest"))).alias("new_pairs"),
        zeroifnull(F.sum(degree - 1)).alias("new_pairs_by_degree"),
    )


def _propagates_label() -> Column:
    return col("dst") != col("smallest")


def _entries_to_pairs(entries: DataFrame) -> DataFrame:
    """Map entry ``m`` to the parent pair and other entries to neighbour pairs, then aggregate."""
    emitted = entries.select(
        when(_propagates_label(), col("dst")).otherwise(col("src")).alias("src"),
        col("smallest").alias("dst"),
        _propagates_label().alias("is_new"),
    )
    return emitted.groupBy("src", "dst").agg(count_if("is_new").alias("new_pairs"))


def _active_entries(
    edges: DataFrame, mode: Mode, stored_edges: StoredTable | None = None
) -> DataFrame:
    """Return ``(src, dst, smallest)`` for each adjacency entry ``dst`` of an active node ``src``.

    To avoid skew, a hub's rows are not shuffled by node; its minimum is pre-aggregated and
    broadcast. Plain mode does this for all nodes if ``stored_edges`` is small enough to broadcast.
    """
    entries = symmetrize(edges)
    if mode is Mode.PLAIN and stored_edges and joins.fits_broadcast(stored_edges.size):
        return entries.join(
            broadcast(active_nodes(edges).toDF("src", "smallest")), "src"
        )

    hubs = joins.find_hot_values(
        entries, "src", most_rows_per_value=stored_edges and stored_edges.rows
    )
    if not hubs:
        return _with_min_neighbor(entries, mode)
    is_hub = col("src").isin(hubs)
    hub_minima = active_nodes(edges).toDF("src", "smallest").filter(is_hub)
    hub_entries = entries.join(broadcast(hub_minima), "src")
    return _with_min_neighbor(entries.filter(~is_hub), mode).unionByName(hub_entries)


def _with_min_neighbor(entries: DataFrame, mode: Mode) -> DataFrame:
    node_window = Window.partitionBy("src")
    if mode is Mode.SORTED:
        ordered_window = node_window.orderBy("dst").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        min_neighbor = first("dst").over(ordered_window)
    else:
        min_neighbor = F.min("dst").over(node_window)
    return entries.withColumn("smallest", min_neighbor).filter(
        col("smallest") < col("src")
    )
