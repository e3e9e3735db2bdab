"""Queries on how the link change feed affects the crawl's connected components."""

from pyspark.sql import DataFrame, SparkSession

from skerry.functions.dates import utc_date
from skerry.jobs.maintenance import LabelTable, StoredGraph
from skerry.operators import lineage, timeline
from skerry.operators.changes import apply_change_feed
from skerry.operators.components import connected_components
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.sources.feed import added_edges
from skerry.sources.sinks import replace_table
from skerry.sources.tables import read_table

_LIVE_LINKS = f"""(
    SELECT src, dst FROM web_links ANTI JOIN {sql.LATEST_LINK_CHANGES} USING (src, dst)
    UNION ALL
    SELECT src, dst FROM {sql.LATEST_LINK_CHANGES} WHERE op = 'add'
)"""

_OVERLAPS = f"""(
    SELECT old.component AS old_component, new.component AS new_component, count(*) AS n_nodes
    FROM {sql.labels('web_links')} old JOIN {sql.labels(_LIVE_LINKS)} new USING (node)
    GROUP BY ALL
)"""

_DAILY_LABELS = sql.grouped_labels(sql.edges_up_to("event_day"), "day")


def merge_new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the crawl's labels, upsert the feed's additions, and return the old and new labels."""
    table = LabelTable(spark, output_folder(spark, "labels"))
    table.merge(read_table(spark, data_dir, "web_links"))
    old_labels = table.read().withColumnRenamed("component", "old_component")
    table.merge(added_edges(read_table(spark, data_dir, "link_feed")))
    return table.read().join(old_labels, "node", "left")


MERGE_NEW_EDGES_SQL = f"""
WITH together AS (SELECT src, dst FROM web_links UNION ALL SELECT src, dst FROM {sql.ADDED_EDGES})
SELECT node, new.component, old.component AS old_component
FROM {sql.labels('together')} new LEFT JOIN {sql.labels('web_links')} old USING (node)
"""


def apply_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the crawl's links and labels, then apply the feed, so components may split or merge."""
    graph = StoredGraph(spark, output_folder(spark, "graph"))
    graph.create(read_table(spark, data_dir, "web_links"))
    graph.apply(read_table(spark, data_dir, "link_feed"), batch_name="link_feed")
    return graph.labels.read()


APPLY_LINK_CHANGES_SQL = f"SELECT * FROM {sql.labels(_LIVE_LINKS)}"


def component_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map components before the feed to those after it, with page counts and split/merge flags."""
    return lineage.component_lineage(*_labels_before_and_after(spark, data_dir))


COMPONENT_LINEAGE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY old_component) > 1 AS was_split,
       count(*) OVER (PARTITION BY new_component) > 1 AS was_merged
FROM {_OVERLAPS}
"""


def carry_component_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published id, if any, that each component retains after the feed's changes."""
    return lineage.carry_component_ids(*_labels_before_and_after(spark, data_dir))


CARRY_COMPONENT_IDS_SQL = f"""
WITH heirs AS (
    SELECT * FROM {_OVERLAPS}
    QUALIFY row_number() OVER (PARTITION BY old_component ORDER BY n_nodes DESC, new_component) = 1
), kept AS (
    SELECT new_component AS component, old_component AS kept_id FROM heirs
    QUALIFY row_number() OVER (PARTITION BY new_component ORDER BY n_nodes DESC, old_component) = 1
)
SELECT component, n_nodes, kept_id FROM {sql.sizes(_LIVE_LINKS)} LEFT JOIN kept USING (component)
"""


def component_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily size and component metrics for the graph built from the feed's additions."""
    growth = timeline.growth_by_day(_dated_edges(spark, data_dir))
    return growth.withColumnRenamed("day", "event_day")


COMPONENT_GROWTH_BY_DAY_SQL = f"""
SELECT day AS event_day, sum(size)::BIGINT AS n_nodes, n_edges, count(*) AS n_components,
       max(size) AS largest
FROM (SELECT grp AS day, component, count(*) AS size FROM {_DAILY_LABELS} GROUP BY ALL)
JOIN (
    SELECT day, count(DISTINCT (least(src, dst), greatest(src, dst))) AS n_edges
    FROM {sql.edges_up_to('event_day')} GROUP BY ALL
) USING (day)
GROUP BY ALL
"""


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each page's component over the days of the feed."""
    history = timeline.label_history(_dated_edges(spark, data_dir))
    return replace_table(history, output_folder(spark, "label-history"))


LABEL_HISTORY_SQL = f"""
SELECT node, min(grp) AS valid_from,
       lead(min(grp)) OVER (PARTITION BY node ORDER BY min(grp)) AS valid_to, component
FROM {_DAILY_LABELS} GROUP BY node, component
"""


def _labels_before_and_after(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    links = read_table(spark, data_dir, "web_links")
    updated_links = apply_change_feed(links, read_table(spark, data_dir, "link_feed"))
    return connected_components(links), connected_components(updated_links)


def _dated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "link_feed")
    return added_edges(feed).select("src", "dst", utc_date("event_time").alias("day"))
