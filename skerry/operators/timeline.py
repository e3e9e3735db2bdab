"""Track daily changes to the connected components of a growing graph."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
)

from skerry.functions.ends import is_non_loop_edge, canonical_endpoints
from skerry.operators.contraction import contract
from skerry.operators.incremental import (
    contract_edges_by_label,
    lookup_endpoint_labels,
    filter_new_nodes,
    propagate_to_members,
)
from skerry.plans.scratch import StoredTable, read_stored_tables, store

DAYS_PER_RUN = 8
"""Number of days labelled in one contraction run. Edges are replicated once per day in the run."""


def label_changes(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Return ``(node, day, component, previous)`` for each day on which a node's label changes.

    ``edges`` are ``(src, dst, day)`` and stay in the graph from that day on. ``previous`` is null
    on a node's first day. ``labels`` is the state before the first day and must include root rows.
    """
    return _compute_label_changes(_store_first_seen_edges(edges), labels)


def label_history(edges: DataFrame) -> DataFrame:
    """Return the SCD Type 2 label history as ``(node, valid_from, valid_to, component)``.

    ``valid_to`` is exclusive, and null for the current label.
    """
    next_change = lead("day").over(Window.partitionBy("node").orderBy("day"))
    return label_changes(edges).select(
        "node",
        col("day").alias("valid_from"),
        next_change.alias("valid_to"),
        "component",
    )


def growth_by_day(edges: DataFrame) -> DataFrame:
    """Return cumulative ``(day, n_nodes, n_edges, n_components, largest)`` for days with edges."""
    first_seen_edges = _store_first_seen_edges(edges)
    node = col("node")
    component = col("component")
    previous = col("previous")
    component_deltas = (
        _compute_label_changes(first_seen_edges, None)
        .groupBy("component", "day")
        .agg(
            count("*").alias("joined"),
            count_if(previous.isNull()).alias("n_nodes"),
            (count_if(node == component) - count_if(node == previous)).alias(
                "n_components"
            ),
        )
    )
    # No node leaves a component while its label exists, so size is a running total of added nodes.
    size = F.sum("joined").over(Window.partitionBy("component").orderBy("day"))
    new_edges = first_seen_edges.frame.select("day", lit(1).alias("n_edges"))
    metric_rows = (
        component_deltas.withColumn("largest", size)
        .unionByName(new_edges, allowMissingColumns=True)
        .unionByName(_filter_dated_edges(edges).select("day"), allowMissingColumns=True)
    )
    # An unpartitioned window is safe here because its input has only one row per day.
    cumulative_window = Window.orderBy("day")
    count_cols = ("n_nodes", "n_edges", "n_components")
    return metric_rows.groupBy("day").agg(
        *(
            F.sum(F.sum(name)).over(cumulative_window).alias(name)
            for name in count_cols
        ),
        F.max(F.max("largest")).over(cumulative_window).alias("largest"),
    )


def _filter_dated_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(is_non_loop_edge() & col("day").isNotNull())


def _store_first_seen_edges(edges: DataFrame) -> StoredTable:
    """Store each edge with its first-seen day, collecting the distinct days as a metric."""
    first_seen = (
        _filter_dated_edges(edges)
        .groupBy(canonical_endpoints())
        .agg(F.min("day").alias("day"))
    )
    return store(first_seen, days=collect_set("day"))


def _compute_label_changes(edges: StoredTable, labels: DataFrame | None) -> DataFrame:
    days = sorted(edges.metrics["days"])
    changes: list[StoredTable] = []
    snapshot: StoredTable | None = None
    for start in range(0, max(len(days), 1), DAYS_PER_RUN):
        if changes:
            old_snapshot = snapshot
            snapshot = store(_apply_label_changes(labels, changes[-1].frame))
            labels = snapshot.frame
            if old_snapshot:
                old_snapshot.discard()
        changes.append(
            _label_changes_for_days(
                days[start : start + DAYS_PER_RUN], edges.frame, labels
            )
        )
    return read_stored_tables(changes)


def _label_changes_for_days(
    days: Sequence[date], edges: DataFrame, labels: DataFrame | None
) -> StoredTable:
    edges = edges.filter(col("day").isin(list(days)))
    if labels is None:
        return _label_changes_from_empty(days, edges)

    batch = store(edges)
    endpoint_labels = lookup_endpoint_labels(labels, batch)
    contracted_changes = _label_changes_from_empty(
        days, contract_edges_by_label(batch.frame, endpoint_labels)
    )
    root_changes = contracted_changes.frame.withColumn(
        "previous", coalesce("previous", "node")
    )
    relabelled_roots = root_changes.filter(col("component") != col("previous"))
    member_changes = propagate_to_members(
        labels, replace(contracted_changes, frame=relabelled_roots)
    )
    changes = store(
        member_changes.unionByName(
            filter_new_nodes(contracted_changes.frame, endpoint_labels)
        )
    )
    for table in (batch, endpoint_labels, contracted_changes):
        table.discard()
    return changes


def _label_changes_from_empty(days: Sequence[date], edges: DataFrame) -> StoredTable:
    """Compute label changes for a graph that is empty before the first of ``days``."""
    edges_by_day = edges.withColumnRenamed("day", "since").withColumn(
        "day", explode(lit(list(days)).cast("array<date>"))
    )
    daily_labels = contract(edges_by_day.filter(col("day") >= col("since")), by=["day"])
    previous_label = lag("component").over(Window.partitionBy("node").orderBy("day"))
    with_previous = daily_labels.frame.select(
        "node", "day", "component", previous_label.alias("previous")
    )
    changes = store(with_previous.filter(~col("component").eqNullSafe(col("previous"))))
    daily_labels.discard()
    return changes


def _apply_label_changes(labels: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Return each node's latest label, which is its minimum because labels only decrease."""
    all_labels = changes.select("node", "component")
    if labels is not None:
        all_labels = all_labels.unionByName(labels.select("node", "component"))
    return all_labels.groupBy("node").agg(F.min("component").alias("component"))
