"""Queries over edge files stored as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.labelling import label_each_file
from skerry.jobs.loading import validate_lines
from skerry.operators.incremental import merge_labelings
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.sources.tables import read_table


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would pass a strict load, and its first bad line if not."""
    lines = read_table(spark, data_dir, "edge_lines")
    return validate_lines(lines, output_folder(spark, "bad-lines"))


VALIDATE_EDGE_FILES_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_comment) AS n_comments,
       count(*) FILTER (NOT is_comment AND NOT is_edge) AS n_bad,
       count(*) FILTER (is_edge) AS n_edges,
       min(line_no) FILTER (NOT is_comment AND NOT is_edge) AS first_bad_line, n_bad = 0 AS accepted
FROM {sql.PARSED_LINES} GROUP BY file_name
"""


def merge_file_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each file independently, then merge the stored labels without rereading the edges."""
    lines = read_table(spark, data_dir, "edge_lines")
    return merge_labelings(
        label_each_file(lines, output_folder(spark, "file-labels")), "file_name"
    )


MERGE_FILE_LABELS_SQL = f"""
SELECT grp AS file_name, local.component AS local_component, count(*) AS n_nodes, whole.component
FROM {sql.grouped_labels(sql.FILE_EDGES, 'file_name')} local
JOIN {sql.labels(sql.FILE_EDGES)} whole USING (node)
GROUP BY ALL
"""
