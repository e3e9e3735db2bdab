"""Apply a change feed of link additions and removals, and update component labels incrementally.

Each directed link takes the change with the latest ``event_time``. Ties go to the higher
``event_id``, then to the removal. Results are unaffected by arrival order or duplicate deliveries.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from skerry.functions.ends import is_non_loop_edge
from skerry.operators.edges import dedup_pairs, simple_edges
from skerry.operators.incremental import (
    contract_edges_by_label,
    lookup_endpoint_labels,
    get_component_members,
    merge_components,
)
from skerry.plans.joins import broadcast_if_small, lookup_endpoints
from skerry.plans.scratch import StoredTable, store
from skerry.sources.feed import ADD, REMOVE, valid_changes
from skerry.sources.keyed_table import Table, filter_matching_rows

LINK_KEYS = ["src", "dst"]


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change per link as ``(src, dst, event_time, event_id, op)``."""
    latest = (
        valid_changes(feed)
        .groupBy(*LINK_KEYS)
        .agg(F.max(_precedence()).alias("change"))
    )
    return latest.select(*LINK_KEYS, "change.*")


def as_baseline_changes(links: DataFrame) -> DataFrame:
    """Convert crawled links to add events with null timestamps, so any change supersedes them."""
    return _range_partition_links(dedup_pairs(links)).withColumns(
        {
            "event_time": lit(None).cast("timestamp"),
            "event_id": lit(None).cast("bigint"),
            "op": lit(ADD),
        }
    )


def filter_newer_changes(changes: DataFrame, existing: Table) -> DataFrame:
    """Return the ``changes`` that supersede their link's ``existing`` record or have none."""
    batch = store(changes)
    batch_keys = replace(batch, frame=batch.frame.select(LINK_KEYS))
    prior_changes = filter_matching_rows(existing, batch_keys).select(
        *LINK_KEYS, _precedence().alias("rival")
    )
    joined = batch.frame.join(prior_changes, LINK_KEYS, "left")
    return joined.filter(col("rival").isNull() | (_precedence() > col("rival"))).drop(
        "rival"
    )


def live(changes: DataFrame) -> DataFrame:
    """Return the active links, given the latest change for each link."""
    return changes.filter(col("op") == ADD).drop("op")


def apply_change_feed(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the change feed to ``links`` and return the distinct active links."""
    changes = store(get_latest_changes(feed))
    added_links = live(changes.frame).select(LINK_KEYS)
    return _get_unchanged_links(dedup_pairs(links), changes).unionByName(added_links)


def relabel(
    labels: Table, links: Table, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the label rows to upsert and the nodes to delete after applying ``changes``.

    ``links`` must hold the latest change for every link, including ``changes``. Only components
    that lost an edge in both directions are recomputed from their links; the others keep their
    labels unless they are merged.
    """
    edge_changes = store(changes.filter(is_non_loop_edge()).select(*LINK_KEYS, "op"))
    endpoint_labels = lookup_endpoint_labels(labels, edge_changes)
    affected_roots = store(_find_affected_roots(links, edge_changes, endpoint_labels))
    stale_labels = store(get_component_members(labels, affected_roots))
    affected_nodes = stale_labels.frame.select("node")
    affected_links = filter_matching_rows(
        links, replace(stale_labels, frame=affected_nodes.toDF("src"))
    )
    remaining_links = _get_unchanged_links(
        live(affected_links).select(LINK_KEYS), edge_changes
    )

    affected_components = broadcast_if_small(
        affected_roots.frame.toDF("component"), affected_roots.size
    )
    valid_labels = replace(
        endpoint_labels,
        frame=endpoint_labels.frame.join(affected_components, "component", "left_anti"),
    )
    added_edges = contract_edges_by_label(
        simple_edges(live(edge_changes.frame)), valid_labels
    )
    new_labels = store(
        merge_components(labels, added_edges.unionByName(remaining_links), valid_labels)
    ).frame
    upserts = new_labels.join(stale_labels.frame, ["node", "component"], "left_anti")
    return upserts, affected_nodes.join(new_labels, "node", "left_anti")


def _range_partition_links(links: DataFrame) -> DataFrame:
    """Range-partition links to co-locate them by node; random partitions contract poorly."""
    return links.repartitionByRange(*LINK_KEYS)


def _get_unchanged_links(links: DataFrame, changes: StoredTable) -> DataFrame:
    """Return the sorted, distinct ``links`` absent from ``changes``, using a single shuffle."""
    combined = links.unionByName(
        changes.frame.select(*LINK_KEYS, "op"), allowMissingColumns=True
    )
    change_counts = (
        _range_partition_links(combined)
        .groupBy(LINK_KEYS)
        .agg(count("op").alias("decisions"))
    )
    return (
        change_counts.filter(col("decisions") == 0)
        .select(LINK_KEYS)
        .sortWithinPartitions(LINK_KEYS)
    )


def _find_affected_roots(
    links: Table, changes: StoredTable, endpoint_labels: StoredTable
) -> DataFrame:
    """Return roots of components containing a removed link that has no active reverse link."""
    removed_links = changes.frame.filter(col("op") == REMOVE).select(LINK_KEYS)
    reverse_links = live(
        filter_matching_rows(
            links, replace(changes, frame=_reverse_links(removed_links))
        )
    )
    deleted_edges = removed_links.join(
        broadcast_if_small(_reverse_links(reverse_links), changes.size),
        LINK_KEYS,
        "left_anti",
    )
    labelled_edges = lookup_endpoints(
        deleted_edges, endpoint_labels.frame, table_size=endpoint_labels.size
    )
    internal_edges = labelled_edges.filter(col("src_component") == col("dst_component"))
    return internal_edges.select(col("src_component").alias("node")).distinct()


def _reverse_links(links: DataFrame) -> DataFrame:
    return links.select("dst", "src").toDF(*LINK_KEYS)


def _precedence() -> Column:
    # Structs compare field by field, and "remove" sorts after "add".
    return struct("event_time", "event_id", "op")
