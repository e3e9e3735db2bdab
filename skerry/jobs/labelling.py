"""Build a component label table from edge files or a table. Reruns overwrite the labels."""

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.loading import read_edges
from skerry.operators.components import CONTRACTION, connected_components
from skerry.operators.contraction import contract
from skerry.plans.scratch import scratch_scope
from skerry.sources.edge_files import (
    WITH_HEADERS,
    EdgeFormat,
    extract_edges,
    parse_lines,
)
from skerry.sources.sinks import validate_disjoint_paths, replace_table


def label_edge_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    edge_format: EdgeFormat = WITH_HEADERS,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
    method: str = CONTRACTION,
    include_roots: bool = True,
) -> DataFrame:
    """Label the single graph formed by all text files under ``input_path``."""
    validate_disjoint_paths(spark, input_path, output_path, quarantine_path)
    with scratch_scope(spark):
        edges = read_edges(
            spark, input_path, edge_format, quarantine_path, strict=strict
        )
        labels = connected_components(edges, method=method, include_roots=include_roots)
        return replace_table(labels, output_path)


def label_table(
    spark: SparkSession,
    input_path: str,
    src: str,
    dst: str,
    output_path: str,
    *,
    method: str = CONTRACTION,
    include_roots: bool = True,
) -> DataFrame:
    """Label the graph defined by the ``src`` and ``dst`` columns of a Parquet table."""
    validate_disjoint_paths(spark, input_path, output_path)
    table = spark.read.parquet(input_path)
    with scratch_scope(spark):
        labels = connected_components(
            table, src, dst, method=method, include_roots=include_roots
        )
        return replace_table(labels, output_path)


def label_each_file(
    lines: DataFrame, output_path: str, edge_format: EdgeFormat = WITH_HEADERS
) -> DataFrame:
    """Write ``(file_name, node, component)``, treating each file as a separate graph."""
    edges = extract_edges(parse_lines(lines, edge_format), "file_name")
    with scratch_scope(lines.sparkSession):
        return replace_table(contract(edges, by=["file_name"]).frame, output_path)
