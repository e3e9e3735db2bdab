"""Incremental label updates for new edges, without reprocessing existing edges.

An existing component can be treated as a single node. The endpoints of the new edges are replaced
by their labels, the resulting small graph is labelled, and changed labels are propagated to the
members of the affected components. A small batch is broadcast, so these steps add no shuffle of the
label table, and members are looked up only if an existing component is relabelled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skerry.functions.ends import explode_endpoints
from skerry.operators.contraction import contract
from skerry.operators.edges import simple_edges
from skerry.operators.labels import component_sizes, label_endpoints
from skerry.plans.joins import broadcast_if_small, lookup
from skerry.plans.scratch import StoredTable, store
from skerry.sources.keyed_table import Table, filter_matching_rows
from skerry.sources.tables import common_id_type


def merge_edges(labels: Table, edges: DataFrame) -> DataFrame:
    """Return the ``(node, component)`` rows to upsert into ``labels`` to incorporate ``edges``.

    ``labels`` must include root rows. Edges already reflected in the labels produce no rows, so
    merging a batch is idempotent.
    """
    batch = store(simple_edges(edges))
    known_labels = lookup_endpoint_labels(labels, batch)
    upserts = merge_components(
        labels, contract_edges_by_label(batch.frame, known_labels), known_labels
    )
    batch.discard()
    return upserts


def merge_components(
    labels: Table, links: DataFrame, known_labels: StoredTable
) -> DataFrame:
    """Return label upserts for ``links`` among new nodes and the components in ``known_labels``."""
    merged = contract(links)
    roots = _join_known_roots(merged.frame, known_labels, "left_semi")
    relabelled_roots = store(roots.filter(col("node") != col("component")))
    return propagate_to_members(labels, relabelled_roots).unionByName(
        filter_new_nodes(merged.frame, known_labels)
    )


def lookup_endpoint_labels(labels: Table, batch: StoredTable) -> StoredTable:
    """Look up the labels of the endpoints in a batch of edges. Raises on incompatible id types."""
    common_id_type(labels.schema["node"].dataType, batch.frame.schema["src"].dataType)
    endpoints = StoredTable(
        batch.frame.select(explode_endpoints()), 2 * batch.rows, batch.size
    )
    return store(
        filter_matching_rows(labels, endpoints)
        .select("node", "component")
        .hint("rebalance")
    )


def get_component_members(labels: Table, roots: StoredTable) -> DataFrame:
    """Return the label rows of components whose roots are in the ``node`` column of ``roots``."""
    component_ids = roots.frame.select(col("node").alias("component"))
    return filter_matching_rows(labels, replace(roots, frame=component_ids)).select(
        "node", "component"
    )


def contract_edges_by_label(edges: DataFrame, known_labels: StoredTable) -> DataFrame:
    """Replace each labelled endpoint with its component label. Expects distinct edges."""
    labelled = label_endpoints(edges, known_labels.frame, known_labels.size).drop(
        "src", "dst"
    )
    return labelled.withColumnsRenamed({"src_component": "src", "dst_component": "dst"})


def propagate_to_members(labels: Table, root_values: StoredTable) -> DataFrame:
    """Copy each root's row in ``root_values`` to every member of its component."""
    members = get_component_members(labels, root_values).withColumnRenamed(
        "component", "root"
    )
    root_lookup = root_values.frame.withColumnRenamed("node", "root")
    return lookup(members, root_lookup, "root", table_size=root_values.size).drop(
        "root"
    )


def filter_new_nodes(df: DataFrame, known_labels: StoredTable) -> DataFrame:
    """Drop known roots from rows keyed by the endpoints of :func:`contract_edges_by_label`."""
    return _join_known_roots(df, known_labels, "left_anti")


def merge_labelings(labelings: DataFrame, source_column: str) -> DataFrame:
    """Merge subgraph labelings, identified by ``source_column``, without reading their edges.

    Returns ``(source_column, local_component, n_nodes, component)`` per component of each labeling.
    """
    merged = contract(labelings.select("node", "component").toDF("src", "dst"))
    local_sizes = component_sizes(labelings, source_column).withColumnRenamed(
        "component", "node"
    )
    joined = lookup(local_sizes, merged.frame, "node", table_size=merged.size)
    return joined.select(
        source_column, col("node").alias("local_component"), "n_nodes", "component"
    )


def _join_known_roots(df: DataFrame, known_labels: StoredTable, how: str) -> DataFrame:
    roots = known_labels.frame.select(col("component").alias("node")).distinct()
    return df.join(broadcast_if_small(roots, known_labels.size), "node", how)
