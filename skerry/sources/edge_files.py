"""Read and write edge-list text files, where each line holds two delimited integer IDs."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    raise_error,
    replace,
    struct,
    substr,
    substring_index,
    trim,
    try_url_decode,
    url_decode,
    when,
)
from pyspark.sql.types import IntegralType

from skerry.functions.ends import has_non_null_endpoints
from skerry.sources.sinks import replace_table

_ESCAPE_PREFIX = "escaped~"


@dataclass(frozen=True)
class EdgeFormat:
    """Line format of an edge-list file. Fields after the second are always ignored.

    A line containing ``comment`` at any position is a comment. ``padded`` allows spaces around
    an ID. An ID outside the range of ``id_type`` invalidates its line instead of wrapping around.
    """

    id_type: str = "bigint"
    comment: str | None = "#"
    padded: bool = True
    separator: str = "\t"

    def __post_init__(self):
        if self.id_type not in ("int", "bigint"):
            raise ValueError(f"id_type must be 'int' or 'bigint', not {self.id_type!r}")
        if not self.separator:
            raise ValueError("the separator must not be empty")


WITH_HEADERS = EdgeFormat()
"""Format of published graph datasets, with ``#`` comment lines and 64-bit IDs."""

HEADERLESS = EdgeFormat(id_type="int", comment=None, padded=False)
"""Format of cleaned files, with 32-bit IDs and no comments or padding."""


def escape_file_name(file_name: str) -> str:
    """Escape a file name so that Spark reads the file. Readers report the original ``file_name``.

    Spark skips files and folders whose names start with ``_`` or ``.``, treating them as markers
    or incomplete uploads. If a name may start with either, deliver the file under its escaped
    name, appending the compression extension if it has one.
    """
    return _ESCAPE_PREFIX + quote(file_name, safe="").replace(".", "%2E")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line)`` rows from a text file, a glob, or all files under a folder.

    Files whose names start with ``_`` or ``.`` must be renamed with :func:`escape_file_name`.
    """
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def watch_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream ``(file_name, line)`` rows from text files as they arrive under a folder.

    Files whose names start with ``_`` or ``.`` must be renamed with :func:`escape_file_name`.
    """
    reader = spark.readStream.options(**options)
    return _with_file_name(reader.text(folder, recursiveFileLookup=True))


def parse_lines(lines: DataFrame, edge_format: EdgeFormat = WITH_HEADERS) -> DataFrame:
    """Add ``is_comment``, ``reason``, ``src`` and ``dst`` to a DataFrame with a ``line`` column.

    Each line is classified as either a comment, a bad line (``reason`` is set) or an edge (both
    endpoints are set).
    """
    line = col("line")
    is_comment = (
        line.contains(edge_format.comment) if edge_format.comment else lit(False)
    )
    padding = " *" if edge_format.padded else ""
    id_pattern = rf"\A{padding}[+-]?[0-9]+{padding}\z"
    src_field, dst_field = _first_two_fields(line, edge_format.separator)

    flagged_lines = lines.withColumns(
        {
            "is_comment": is_comment,
            "_integers": src_field.rlike(id_pattern) & dst_field.rlike(id_pattern),
        }
    )
    typed_lines = flagged_lines.withColumns(
        {
            "src": when(col("_integers"), src_field.try_cast(edge_format.id_type)),
            "dst": when(col("_integers"), dst_field.try_cast(edge_format.id_type)),
        }
    )
    is_edge = ~col("is_comment") & has_non_null_endpoints()
    reason = (
        when(col("is_comment") | has_non_null_endpoints(), None)
        .when(trim(line) == "", "blank line")
        .when(dst_field.isNull(), "fewer than two fields")
        .when(~col("_integers"), "id is not an integer")
        .otherwise("id is out of range")
    )
    endpoint_cols = {
        col_name: when(is_edge, col(col_name)) for col_name in ("src", "dst")
    }
    return typed_lines.withColumns({"reason": reason, **endpoint_cols}).drop(
        "_integers"
    )


def is_bad_line() -> Column:
    """Return a predicate that matches bad lines in the output of :func:`parse_lines`."""
    return col("reason").isNotNull()


def extract_edges(parsed_lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract the edges from the output of :func:`parse_lines`, retaining ``keep_cols``."""
    # Avoid a filter here: predicate pushdown would cause every line to be parsed twice.
    edge_array = when(has_non_null_endpoints(), array(struct("src", "dst")))
    return parsed_lines.select(*keep_cols, inline(edge_array))


def read_edge_list(
    spark: SparkSession,
    path: str,
    edge_format: EdgeFormat = WITH_HEADERS,
    *,
    strict: bool = True,
) -> DataFrame:
    """Lazily read edges from text files. Bad lines fail the query unless ``strict`` is false."""
    parsed_lines = parse_lines(read_lines(spark, path), edge_format)
    if strict:
        error_message = format_string(
            "bad line in %s, %s: %s", "file_name", "reason", "line"
        )
        validated_src = when(is_bad_line(), raise_error(error_message)).otherwise(
            col("src")
        )
        parsed_lines = parsed_lines.withColumn("src", validated_src)
    return extract_edges(parsed_lines)


def write_edge_list(edges: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the edges as headerless TSV and return the lines read back."""
    if not all(
        isinstance(edges.schema[col_name].dataType, IntegralType)
        for col_name in ("src", "dst")
    ):
        raise TypeError("edge-list files hold integer ids only")
    lines = edges.filter(has_non_null_endpoints()).select(
        concat_ws("\t", "src", "dst").alias("line")
    )
    return replace_table(lines, path, "text")


def _first_two_fields(line: Column, separator: str) -> tuple[Column, Column]:
    """Extract the first two fields, avoiding the per-line regex cost of ``split``.

    The second field is null if the line has no separator.
    """
    second_field = substring_index(substring_index(line, separator, 2), separator, -1)
    return substring_index(line, separator, 1), when(
        line.contains(separator), second_field
    )


def _with_file_name(raw_lines: DataFrame) -> DataFrame:
    # Spark reports URI-encoded names, where "+" is literal and must not be decoded as a space.
    stored_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    encoded_name = substr(
        substring_index(stored_name, ".", 1), lit(len(_ESCAPE_PREFIX) + 1)
    )
    original_name = coalesce(
        when(stored_name.startswith(_ESCAPE_PREFIX), try_url_decode(encoded_name)),
        stored_name,
    )
    return raw_lines.select(
        original_name.alias("file_name"), col("value").alias("line")
    )
