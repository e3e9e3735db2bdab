"""Queries for preparing and profiling edge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skerry.operators import edges, neighbors, quality
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.sources.edge_files import write_edge_list
from skerry.sources.tables import edges_from_table, read_table


def customer_geography_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single table of customer-to-nation and nation-to-region edges."""
    customers, nations, regions = (
        read_table(spark, data_dir, name) for name in ("customer", "nation", "region")
    )
    customer_nations = customers.join(nations, col("c_nationkey") == col("n_nationkey"))
    nation_regions = nations.join(
        regions, col("n_regionkey") == col("r_regionkey"), "left"
    )
    return edges_from_table(customer_nations, "c_name", "n_name").unionByName(
        edges_from_table(nation_regions, "n_name", "r_name")
    )


CUSTOMER_GEOGRAPHY_EDGES_SQL = """
SELECT c_name AS src, n_name AS dst FROM customer JOIN nation ON c_nationkey = n_nationkey
UNION ALL
SELECT n_name, r_name FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
"""


def simplify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the links to a simple undirected graph, with the input row count per edge."""
    return edges.counted_edges(read_table(spark, data_dir, "web_links"))


SIMPLIFY_EDGES_SQL = """
SELECT greatest(src, dst) AS src, least(src, dst) AS dst, count(*) AS n_rows
FROM web_links WHERE src <> dst GROUP BY ALL
"""


def dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the links, preserving direction and self-loops."""
    return edges.dedup_pairs(read_table(spark, data_dir, "web_links"))


DEDUP_PAIRS_SQL = """
SELECT DISTINCT src, dst FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in both directions, preserving duplicates."""
    return edges.symmetrize(read_table(spark, data_dir, "web_links"))


SYMMETRIZE_EDGES_SQL = f"SELECT src, dst FROM {sql.symmetric_edges('web_links')}"


def export_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links as edge-list files for the file-based jobs and return the written lines."""
    links = read_table(spark, data_dir, "web_links")
    return write_edge_list(links, output_folder(spark, "edge-files"))


EXPORT_EDGE_FILES_SQL = """
SELECT src || chr(9) || dst AS line FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the link table's nodes, edges and each type of row that does not affect connectivity."""
    return quality.graph_profile(read_table(spark, data_dir, "web_links"))


GRAPH_PROFILE_SQL = f"""
WITH links AS (SELECT DISTINCT src, dst FROM web_links WHERE src <> dst)
SELECT count(*) AS n_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null_rows,
       count(*) FILTER (src = dst) AS n_self_loops,
       count(*) FILTER (src <> dst) - (SELECT count(*) FROM links) AS n_repeats,
       (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src > a.dst) AS n_reciprocal,
       (SELECT count(*) FROM {sql.simple_edges('links')}) AS n_edges,
       (SELECT count(DISTINCT src) FROM {sql.symmetric_edges('links')}) AS n_nodes,
       (SELECT count(id) FROM (SELECT unnest([src, dst]) AS id FROM web_links
                               EXCEPT SELECT unnest([src, dst]) FROM links)) AS n_unlinked
FROM web_links
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by degree to show how much data skew to expect in a run."""
    return quality.degree_distribution(read_table(spark, data_dir, "web_links"))


DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS n_nodes
FROM (
    SELECT count(DISTINCT dst) AS degree
    FROM {sql.symmetric_edges('web_links')} WHERE src <> dst GROUP BY src
)
GROUP BY ALL
"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each name's aliases into an adjacency list."""
    return neighbors.adjacency(read_table(spark, data_dir, "alias_pairs"))


ADJACENCY_LISTS_SQL = f"""
SELECT src AS node, list(dst ORDER BY dst) AS neighbors, count(*) AS degree
FROM {sql.symmetric_edges('alias_pairs')} GROUP BY ALL
"""


def sorted_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's neighbors in ascending order, in chunks of 500."""
    return neighbors.sorted_adjacency(
        read_table(spark, data_dir, "web_links"), chunk_size=500
    )


SORTED_ADJACENCY_SQL = f"""
SELECT node, chunk_no, list(dst ORDER BY dst) AS neighbors, degree
FROM (
    SELECT src AS node, dst, count(*) OVER (PARTITION BY src) AS degree,
           (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 500 AS chunk_no
    FROM {sql.symmetric_edges('web_links')}
)
GROUP BY ALL
"""


def min_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum neighbor ID for each page."""
    return neighbors.min_neighbor(read_table(spark, data_dir, "web_links"))


MIN_NEIGHBOR_SQL = f"""
SELECT src AS node, min(dst) AS min_neighbor FROM {sql.symmetric_edges('web_links')} GROUP BY ALL
"""


def min_neighbor_or_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum ID among each page and its neighbors (its label after one hop)."""
    return neighbors.min_neighbor(
        read_table(spark, data_dir, "web_links"), include_self=True
    )


MIN_NEIGHBOR_OR_SELF_SQL = f"""
SELECT node, least(node, min_neighbor) AS min_neighbor FROM ({MIN_NEIGHBOR_SQL})
"""


def active_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have a neighbor with a smaller ID and therefore propagate a label."""
    return neighbors.active_nodes(read_table(spark, data_dir, "web_links"))


ACTIVE_NODES_SQL = f"SELECT * FROM ({MIN_NEIGHBOR_SQL}) WHERE min_neighbor < node"
