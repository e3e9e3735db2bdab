"""Connected components by iterative graph contraction, with one shuffle per level.

Each task collapses its edges into clusters, one block at a time, and emits one row per node. The
rows are shuffled by node. A node assigned to several clusters links them, and those links are
collapsed in turn into the next, smaller level. When no links remain, joins propagate the labels
back down through the levels.

* A hub produces one row per block, so the shuffle has no hot keys regardless of node degree.
* A cluster's id is that of a pseudo-random representative, and clusters with the same id merge.
  This shrinks long paths by a constant factor per level, whereas using the minimum id would remove
  only one node. The minimum id is tracked separately in ``lowest``.
* A task holds only one block's nodes and a few of its links in memory, whatever the partition size.
* The clusters a task forms depend on row order, which can change on retry. Each task therefore
  writes its clusters directly to a table, so exactly one attempt's output is shuffled.
"""

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if
from pyspark.sql.types import BooleanType, StructField, StructType

from skerry.functions.ends import is_non_loop_edge
from skerry.operators.blocks import collapse_edges, collapse_ties
from skerry.plans.joins import lookup
from skerry.plans.scratch import StoredTable, store
from skerry.sources.folders import ManagedFolder

logger = logging.getLogger(__name__)

BLOCK_BYTES = 32 * 2**20
"""Memory budget per block: about two million nodes with 64-bit ids, plus their clusters."""

MIN_ROWS_PER_TASK = 200_000
"""Target minimum rows per task when coalescing small levels, as fuller blocks contract further."""


def contract(edges: DataFrame, by: Sequence[str] = ()) -> StoredTable:
    """Return ``(*by, node, component)`` for every node that has an edge to another node.

    The ``by`` columns, which must not be null, group the rows into separate graphs. All groups are
    labelled in one run.
    """
    levels = [next_level(edges, [], by)]
    while not is_top_level(levels[-1]):
        levels.append(next_level(edges, levels, by))
        # The first level is the largest and is not needed to propagate labels back down.
        levels[0].discard()
    return resolve_labels(levels, by)


def next_level(
    edges: DataFrame,
    levels: Sequence[StoredTable],
    by: Sequence[str] = (),
    folder: ManagedFolder | None = None,
) -> StoredTable:
    """Build the level that follows ``levels`` and write it to ``folder`` or scratch storage.

    Its metrics count the collapsed ``blocks``, their ``members`` and ``clusters``, and the previous
    level's distinct nodes (``nodes_below``) and clusters (``clusters_below``).
    """
    start_time = time.perf_counter()
    rows, collapse, id_column = _level_input(edges, levels, by)
    collapse_partition = partial(
        collapse, by=list(by), seed=len(levels), block_bytes=BLOCK_BYTES
    )
    is_kept = col("kept")
    is_representative = col("node") == col("cluster")
    level = store(
        rows.mapInArrow(collapse_partition, _level_schema(rows, id_column, by)),
        folder,
        blocks=count_if("opens_block"),
        members=count_if(~is_kept),
        clusters=count_if(~is_kept & is_representative),
        nodes_below=count_if(is_kept),
        clusters_below=count_if(is_kept & is_representative),
    )
    elapsed = time.perf_counter() - start_time
    logger.info(
        "contraction level %d: %d rows, %.1f s", len(levels) + 1, level.rows, elapsed
    )
    return level


def is_top_level(level: StoredTable) -> bool:
    """Return whether the level's clusters come from at most one block."""
    return level.metrics["blocks"] <= 1


def resolve_labels(
    levels: Sequence[StoredTable], by: Sequence[str] = ()
) -> StoredTable:
    """Propagate labels top-down, discarding ``levels`` and recording their count as a metric."""
    labels = _top_labels(levels[-1], by)
    for level in reversed(levels[1:]):
        previous_labels = labels
        labels = store(_propagate_labels_down(labels, level, by))
        previous_labels.discard()
        level.discard()
    return replace(labels, metrics={"levels": len(levels)})


def _level_input(
    edges: DataFrame, levels: Sequence[StoredTable], by: Sequence[str]
) -> tuple[DataFrame, Callable, str]:
    if not levels:
        return (
            edges.filter(is_non_loop_edge()).select(*by, "src", "dst"),
            collapse_edges,
            "src",
        )
    members = (
        _select_level_rows(levels[-1], by, kept=False)
        .repartition(*by, "node")
        .coalesce(math.ceil(levels[-1].metrics["members"] / MIN_ROWS_PER_TASK))
        # Sort each representative's own row first, so it appears exactly once in the kept rows.
        .sortWithinPartitions("node", *by, col("node") != col("cluster"))
    )
    return members, collapse_ties, "node"


def _level_schema(rows: DataFrame, id_column: str, by: Sequence[str]) -> StructType:
    id_type = rows.schema[id_column].dataType
    return StructType(
        [StructField(name, rows.schema[name].dataType) for name in by]
        + [StructField(name, id_type) for name in ("node", "cluster", "lowest")]
        + [StructField(name, BooleanType()) for name in ("kept", "opens_block")]
    )


def _select_level_rows(level: StoredTable, by: Sequence[str], kept: bool) -> DataFrame:
    return level.frame.filter(col("kept") == kept).select(
        *by, "node", "cluster", "lowest"
    )


def _top_labels(level: StoredTable, by: Sequence[str]) -> StoredTable:
    """Label the top level. A single block's clusters are disjoint, so each is a full component."""
    labels = _select_level_rows(level, by, kept=False).select(
        *by, "node", col("lowest").alias("component")
    )
    return replace(level, frame=labels)


def _propagate_labels_down(
    cluster_labels: StoredTable, level: StoredTable, by: Sequence[str]
) -> DataFrame:
    """Assign each node in a level its cluster's label. An unlinked cluster is a full component."""
    label_lookup = cluster_labels.frame.withColumnRenamed("node", "cluster")
    nodes = _select_level_rows(level, by, kept=True)
    joined = lookup(
        nodes, label_lookup, [*by, "cluster"], "left", table_size=cluster_labels.size
    )
    return joined.select(
        *by, "node", coalesce("component", "lowest").alias("component")
    )
