"""Component aggregations over a page table: ``(node_id, host, size_bytes, fetched_at)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, struct

from skerry.operators.contraction import contract
from skerry.operators.edges import simple_edges
from skerry.operators.labels import (
    label_vertices,
    label_vertices_with_sizes,
    with_root_labels,
)
from skerry.plans.joins import lookup_endpoints
from skerry.plans.scratch import StoredTable, store


def page_rollup(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each component's page count, host count, total size and most recently fetched page."""
    labelled_pages = pages.join(
        with_root_labels(labels).withColumnRenamed("node", "node_id"), "node_id"
    )
    # Bitwise NOT reverses the id order, so ties on fetched_at resolve to the smallest id.
    recency_key = struct("fetched_at", bitwise_not("node_id").alias("inverted_id"))
    host_stats = labelled_pages.groupBy("component", "host").agg(
        count("*").alias("pages"),
        F.sum("size_bytes").alias("bytes"),
        F.max(recency_key).alias("newest"),
    )
    return host_stats.groupBy("component").agg(
        F.sum("pages").alias("n_pages"),
        count("host").alias("n_hosts"),
        F.sum("bytes").alias("total_bytes"),
        bitwise_not(F.max("newest")["inverted_id"]).alias("newest_page"),
    )


def components_per_host(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(host, n_pages, n_components, largest)``, using only intra-host links.

    Each page has one host, so dropping cross-host links lets one run label all hosts independently.
    """
    page_hosts = _store_page_hosts(pages)
    intra_host_links = _join_endpoint_hosts(links, page_hosts).filter(
        col("src_host") == col("dst_host")
    )
    labelled_pages = label_vertices(page_hosts.frame, contract(intra_host_links).frame)
    component_sizes = labelled_pages.groupBy("host", "component").count()
    return component_sizes.groupBy("host").agg(
        F.sum("count").alias("n_pages"),
        count("*").alias("n_components"),
        F.max("count").alias("largest"),
    )


def host_components(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(host, component, n_hosts)`` for the host graph derived from page links."""
    page_hosts = _store_page_hosts(pages)
    host_links = (
        _join_endpoint_hosts(links, page_hosts)
        .select("src_host", "dst_host")
        .toDF("src", "dst")
    )
    labels = contract(simple_edges(host_links)).frame
    labelled_hosts = label_vertices_with_sizes(
        page_hosts.frame.select("host").distinct(), labels, "host"
    )
    return labelled_hosts.withColumnRenamed("n_nodes", "n_hosts")


def _store_page_hosts(pages: DataFrame) -> StoredTable:
    return store(pages.select(col("node_id").alias("node"), "host").dropna())


def _join_endpoint_hosts(links: DataFrame, page_hosts: StoredTable) -> DataFrame:
    return lookup_endpoints(
        simple_edges(links), page_hosts.frame, table_size=page_hosts.size
    )
