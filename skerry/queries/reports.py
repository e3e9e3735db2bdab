"""Reports on the connected components of the crawl data."""

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import labels, reports, subgraphs
from skerry.operators.components import connected_components
from skerry.operators.pages import page_rollup
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.queries.components import link_labels
from skerry.sources.sinks import replace_table
from skerry.sources.tables import read_table


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of components in the link graph."""
    return reports.component_count(link_labels(spark, data_dir))


COMPONENT_COUNT_SQL = f"SELECT n_components FROM {sql.component_summary('web_links')}"


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages in each component."""
    return labels.component_sizes(link_labels(spark, data_dir))


COMPONENT_SIZES_SQL = f"SELECT * FROM {sql.sizes('web_links')}"


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's pages in ascending order, in chunks of 500."""
    return reports.component_members(link_labels(spark, data_dir), chunk_size=500)


COMPONENT_MEMBERS_SQL = f"""
SELECT component, chunk_no, list(node ORDER BY node) AS members
FROM (
    SELECT *, (row_number() OVER (PARTITION BY component ORDER BY node) - 1) // 500 AS chunk_no
    FROM {sql.labels('web_links')}
)
GROUP BY ALL
"""


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten resources with the most aliases."""
    alias_labels = connected_components(read_table(spark, data_dir, "alias_pairs"))
    return reports.top_components(alias_labels, k=10)


TOP_COMPONENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_nodes DESC, component) AS size_rank, component, n_nodes
FROM {sql.sizes('alias_pairs')} QUALIFY size_rank <= 10
"""


def largest_component_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages in the largest component."""
    return reports.largest_component_size(link_labels(spark, data_dir))


LARGEST_COMPONENT_SIZE_SQL = (
    f"SELECT largest AS n_nodes FROM {sql.component_summary('web_links')}"
)


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component count and share of pages for each component size."""
    return reports.size_histogram(link_labels(spark, data_dir))


COMPONENT_SIZE_HISTOGRAM_SQL = f"""
SELECT n_nodes, count(*) AS n_components, sum(n_nodes) / sum(sum(n_nodes)) OVER () AS node_share
FROM {sql.sizes('web_links')} GROUP BY n_nodes
"""


def component_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute structural metrics per component to distinguish trees, stars and dense clusters."""
    links = read_table(spark, data_dir, "web_links")
    return reports.component_shapes(links, connected_components(links))


COMPONENT_SHAPES_SQL = f"""
SELECT component, count(*) AS n_nodes, (sum(degree) // 2)::BIGINT AS n_edges,
       max(degree) AS max_degree, first(node ORDER BY degree DESC, node) AS hub,
       2 * n_edges / (n_nodes * (n_nodes - 1)) AS density, n_edges = n_nodes - 1 AS is_tree
FROM {sql.labels('web_links')}
JOIN (SELECT src, count(*) AS degree FROM {sql.symmetric_edges(sql.simple_edges('web_links'))} GROUP BY src)
  ON src = node
GROUP BY component
"""


def component_page_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page attributes by component, with the latest page as its representative."""
    return page_rollup(
        read_table(spark, data_dir, "web_nodes"), link_labels(spark, data_dir)
    )


COMPONENT_PAGE_ROLLUP_SQL = f"""
SELECT component, count(*) AS n_pages, count(DISTINCT host) AS n_hosts,
       sum(size_bytes)::BIGINT AS total_bytes,
       first(node_id ORDER BY fetched_at DESC NULLS LAST, node_id) AS newest_page
FROM web_nodes JOIN {sql.labels('web_links')} ON node = node_id
GROUP BY ALL
"""


def largest_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the largest component's links to a table for further analysis and return it."""
    links = read_table(spark, data_dir, "web_links")
    component_links = subgraphs.largest_component_links(
        links, connected_components(links)
    )
    return replace_table(component_links, output_folder(spark, "largest-component"))


LARGEST_COMPONENT_EDGES_SQL = f"""
WITH labels AS {sql.labels('web_links')}
SELECT DISTINCT src, dst FROM web_links JOIN labels ON node = src
WHERE src <> dst AND component = (
    SELECT component FROM labels GROUP BY component ORDER BY count(*) DESC, component LIMIT 1
)
"""


def sample_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of whole components for inspection or testing."""
    links = read_table(spark, data_dir, "web_links")
    return subgraphs.sample_components(links, connected_components(links), fraction=0.1)
