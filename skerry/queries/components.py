"""Connected component queries for the crawl's graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan

from skerry.jobs.labelling import label_table
from skerry.operators import pages, subgraphs
from skerry.operators.components import connected_components
from skerry.operators.labels import are_connected, label_vertices_with_sizes
from skerry.operators.shared_keys import shared_key_components, bipartite_components
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.sources.tables import read_table, table_path

HUB_DEGREE = 100
BULK_QUANTITY = 46


def link_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component of every linked page."""
    return connected_components(read_table(spark, data_dir, "web_links"))


LINK_LABELS_SQL = f"SELECT * FROM {sql.labels('web_links')}"


def edge_table_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of every linked page's component, for downstream joins."""
    source_path = table_path(data_dir, "web_links")
    return label_table(spark, source_path, "src", "dst", output_folder(spark, "labels"))


EDGE_TABLE_COMPONENTS_SQL = LINK_LABELS_SQL


def plain_mode_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of every non-root page, using minimum label propagation in plain mode."""
    links = read_table(spark, data_dir, "web_links")
    return connected_components(links, method="plain", include_roots=False)


PLAIN_MODE_COMPONENTS_SQL = f"{LINK_LABELS_SQL} WHERE node <> component"


def sorted_mode_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of every non-root page, using minimum label propagation in sorted mode."""
    links = read_table(spark, data_dir, "web_links")
    return connected_components(links, method="sorted", include_roots=False)


SORTED_MODE_COMPONENTS_SQL = PLAIN_MODE_COMPONENTS_SQL


def string_id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each alias of a resource to its canonical name, the smallest by code point."""
    return connected_components(
        read_table(spark, data_dir, "alias_pairs"), include_roots=False
    )


STRING_ID_COMPONENTS_SQL = (
    f"SELECT * FROM {sql.labels('alias_pairs')} WHERE node <> component"
)


def long_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each page to its listing, using "next page" links that form very long paths."""
    return connected_components(read_table(spark, data_dir, "chain_links"))


LONG_CHAIN_COMPONENTS_SQL = f"SELECT * FROM {sql.labels('chain_links')}"


def label_vertex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page's component and component size; unlinked pages are singletons."""
    fetched_pages = read_table(spark, data_dir, "web_nodes").select("node_id", "host")
    return label_vertices_with_sizes(
        fetched_pages, link_labels(spark, data_dir), "node_id"
    )


LABEL_VERTEX_TABLE_SQL = f"""
SELECT node_id, host, coalesce(component, node_id) AS component, coalesce(n_nodes, 1) AS n_nodes
FROM web_nodes
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY component) AS n_nodes FROM ({LINK_LABELS_SQL}))
  ON node = node_id
"""


def same_component_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two pages of each candidate pair are in the same component."""
    candidate_pairs = read_table(spark, data_dir, "scored_pairs").select(
        "pair_id", "src", "dst"
    )
    return are_connected(candidate_pairs, link_labels(spark, data_dir)).drop(
        "src", "dst"
    )


SAME_COMPONENT_LOOKUP_SQL = f"""
WITH labels AS ({LINK_LABELS_SQL})
SELECT pair_id, coalesce(a.component, src) AS src_component,
       coalesce(b.component, dst) AS dst_component, src_component = dst_component AS connected
FROM scored_pairs LEFT JOIN labels a ON a.node = src LEFT JOIN labels b ON b.node = dst
"""


def components_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the components within each host to identify internally disconnected sites."""
    links = read_table(spark, data_dir, "web_links")
    return pages.components_per_host(links, read_table(spark, data_dir, "web_nodes"))


_HOSTED_LINKS = (
    "web_links JOIN web_nodes a ON a.node_id = src JOIN web_nodes b ON b.node_id = dst"
)
_INTERNAL_LINKS = f"(SELECT src, dst FROM {_HOSTED_LINKS} WHERE a.host = b.host)"

COMPONENTS_PER_HOST_SQL = f"""
SELECT host, sum(size)::BIGINT AS n_pages, count(*) AS n_components, max(size) AS largest
FROM (
    SELECT host, coalesce(component, node_id), count(*) AS size
    FROM web_nodes LEFT JOIN {sql.labels(_INTERNAL_LINKS)} ON node = node_id
    WHERE host IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""


def host_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the host-level link graph."""
    links = read_table(spark, data_dir, "web_links")
    return pages.host_components(links, read_table(spark, data_dir, "web_nodes"))


_HOST_LINKS = f"(SELECT a.host AS src, b.host AS dst FROM {_HOSTED_LINKS})"

HOST_GRAPH_COMPONENTS_SQL = f"""
SELECT host, coalesce(component, host) AS component,
       count(*) OVER (PARTITION BY coalesce(component, host)) AS n_hosts
FROM (SELECT DISTINCT host FROM web_nodes WHERE host IS NOT NULL)
LEFT JOIN {sql.labels(_HOST_LINKS)} ON node = host
"""


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components after removing the links of hubs (pages with over 100 neighbours)."""
    return subgraphs.components_without_hubs(
        read_table(spark, data_dir, "web_links"), HUB_DEGREE
    )


COMPONENTS_WITHOUT_HUBS_SQL = f"""
WITH nodes AS (
    SELECT src AS node, count(DISTINCT dst) > {HUB_DEGREE} AS is_hub
    FROM {sql.symmetric_edges('web_links')} WHERE src <> dst GROUP BY src
), hubs AS (
    SELECT node FROM nodes WHERE is_hub
), remaining AS (
    SELECT src, dst FROM web_links ANTI JOIN hubs a ON a.node = src ANTI JOIN hubs b ON b.node = dst
)
SELECT node, is_hub, if(is_hub, NULL, coalesce(component, node)) AS component
FROM nodes LEFT JOIN {sql.labels('remaining')} USING (node)
"""


def shared_mark_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages that share trackers, certificates or contacts, directly or transitively."""
    marks = read_table(spark, data_dir, "node_marks")
    return shared_key_components(marks, "node_id", ["kind", "mark"])


SHARED_MARK_COMPONENTS_SQL = f"""
WITH links AS (
    SELECT node_id AS src, max(node_id) OVER (PARTITION BY kind, mark) AS dst
    FROM node_marks WHERE kind <> '' AND mark <> ''
)
SELECT node_id, coalesce(component, node_id) AS component,
       count(*) OVER (PARTITION BY coalesce(component, node_id)) AS n_nodes
FROM (SELECT DISTINCT node_id FROM node_marks) LEFT JOIN {sql.labels('links')} ON node = node_id
"""


def mixed_id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bipartite components of orders and bulk-ordered parts, whose key ranges overlap."""
    is_bulk = (col("l_quantity") >= BULK_QUANTITY) & ~isnan("l_quantity")
    purchases = read_table(spark, data_dir, "lineitem").filter(is_bulk)
    return bipartite_components(
        purchases, "l_orderkey", "l_partkey", kinds=("order", "part")
    )


MIXED_ID_COMPONENTS_SQL = f"""
WITH links AS (
    SELECT struct_pack(kind := 'order', id := l_orderkey) AS src,
           struct_pack(kind := 'part', id := l_partkey) AS dst
    FROM lineitem
    WHERE l_quantity >= {BULK_QUANTITY} AND NOT isnan(l_quantity)
      AND l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT node.kind, node.id AS node, component.id AS component FROM {sql.labels('links')}
"""
