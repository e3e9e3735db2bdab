"""Build edge tables from other tables or from literal pairs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def edges_from_table(table: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Select two columns as an edge table, without filtering or deduplicating rows.

    Integers of different widths are widened. Any other type mismatch is rejected, because a
    cast could change which id is the smallest. Strings compare exactly, whatever their collation.
    """
    missing = [name for name in (src, dst) if name not in table.columns]
    if missing:
        raise ValueError(f"no column {missing[0]!r} among {table.columns}")
    id_type = common_id_type(table.schema[src].dataType, table.schema[dst].dataType)
    return table.select(
        _quoted_col(src).cast(id_type), _quoted_col(dst).cast(id_type)
    ).toDF("src", "dst")


def edges_from_pairs(
    spark: SparkSession, pairs: Iterable[tuple[int, int] | tuple[str, str]]
) -> DataFrame:
    """Create an edge table from literal pairs, either all integers or all strings."""
    pairs = list(pairs)
    ids = [node for pair in pairs for node in pair if node is not None]
    if all(isinstance(node, int) and not isinstance(node, bool) for node in ids):
        return literal_table(spark, pairs, "src bigint, dst bigint")
    if all(isinstance(node, str) for node in ids):
        return literal_table(spark, pairs, "src string, dst string")
    raise TypeError("node ids must be either all integers or all strings")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def common_id_type(left: DataType, right: DataType) -> DataType:
    """Return a common id type that preserves both types' ordering, or raise ``TypeError``."""
    if left in _INTEGERS_BY_WIDTH and right in _INTEGERS_BY_WIDTH:
        return max(left, right, key=_INTEGERS_BY_WIDTH.index)
    if isinstance(left, StringType) and isinstance(right, StringType):
        return StringType()
    if left != right:
        raise TypeError(
            f"unlike id types: {left.simpleString()}, {right.simpleString()}"
        )
    if not isinstance(left, AtomicType):
        raise TypeError(f"{left.simpleString()} cannot be a node id")
    return left


def _quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return col("`" + name.replace("`", "``") + "`")
