"""Load edge-list text files into tables, tracking every malformed line."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from skerry.functions.ends import has_non_null_endpoints
from skerry.operators.quality import summarize_file_validation
from skerry.plans.scratch import scratch_scope, store
from skerry.sources.edge_files import (
    WITH_HEADERS,
    EdgeFormat,
    is_bad_line,
    parse_lines,
    read_lines,
)
from skerry.sources.sinks import validate_disjoint_paths, replace_table

logger = logging.getLogger(__name__)


class MalformedLinesError(ValueError):
    """Raised when a strict load finds lines that are neither comments nor edges."""


def read_edges(
    spark: SparkSession,
    input_path: str,
    edge_format: EdgeFormat = WITH_HEADERS,
    quarantine_path: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read edges from text files, scanning and parsing the input only once.

    Malformed lines are written to ``quarantine_path`` as ``(file_name, line, reason)``. If there
    are any and ``strict`` is set, :class:`MalformedLinesError` is raised after that write.
    """
    validate_disjoint_paths(spark, input_path, quarantine_path)
    parsed = parse_lines(read_lines(spark, input_path), edge_format)
    quarantine_cols = [
        when(is_bad_line(), col(name)).alias(name) for name in ("file_name", "line")
    ]
    lines = store(
        parsed.select("src", "dst", *quarantine_cols, "reason"), n_bad=count("reason")
    )

    bad_lines = lines.frame.filter(is_bad_line()).drop("src", "dst")
    if quarantine_path:
        replace_table(bad_lines, quarantine_path)
    if n_bad := lines.metrics["n_bad"]:
        if strict:
            file_name, line, reason = bad_lines.first()
            raise MalformedLinesError(
                f"{n_bad} bad lines, such as {line!r} in {file_name}: {reason}"
            )
        logger.warning("skipped %d bad lines in %s", n_bad, input_path)
    return lines.frame.filter(has_non_null_endpoints()).select("src", "dst")


def load_edge_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    edge_format: EdgeFormat = WITH_HEADERS,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the result of :func:`read_edges`."""
    validate_disjoint_paths(spark, input_path, output_path, quarantine_path)
    with scratch_scope(spark):
        edges = read_edges(
            spark, input_path, edge_format, quarantine_path, strict=strict
        )
        return replace_table(edges, output_path)


def validate_lines(
    lines: DataFrame, bad_lines_path: str, edge_format: EdgeFormat = WITH_HEADERS
) -> DataFrame:
    """Validate ``(file_name, line_no, line)`` rows and return a summary per file.

    Malformed lines are written to ``bad_lines_path``.
    """
    parsed = parse_lines(lines.select("file_name", "line_no", "line"), edge_format)
    validated = store(parsed.withColumn("line", when(is_bad_line(), col("line")))).frame
    bad_lines = validated.filter(is_bad_line()).select(
        "file_name", "line_no", "line", "reason"
    )
    replace_table(bad_lines, bad_lines_path)
    return summarize_file_validation(validated)
