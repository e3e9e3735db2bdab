"""Intermediate tables in the cluster's shared checkpoint folder.

Every iterative algorithm in the library writes its state as Parquet and reads it back. This
truncates the lineage, tolerates executor loss, gives the optimizer accurate sizes, and lets the
algorithm delete state it no longer needs.
"""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, octet_length, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from skerry.sources.folders import ManagedFolder

_WORD_BYTES = 8

# Node ids rarely repeat within a file, so dictionary encoding is wasted work.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scratch_by_application: dict[str, ManagedFolder] = {}
_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it is given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skerry-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the shared folder for results that outlive the application."""
    return ManagedFolder(spark, shared_folder(spark), f"skerry-{purpose}").path


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new folder, deleted when the enclosing :func:`scratch_scope` or application ends."""
    parent = _current_scope.get() or _application_scratch(spark)
    return ManagedFolder(spark, parent.path, purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in the block on exit. Required for long-running jobs."""
    folder = scratch_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


@dataclass(frozen=True)
class StoredTable:
    """A materialized table and the metrics collected while writing it.

    ``size`` is the uncompressed size in bytes, which determines whether the table may be broadcast.
    """

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)
    folder: ManagedFolder | None = None

    def discard(self) -> None:
        """Delete the files if this run wrote them. ``frame`` must not be read afterwards."""
        if self.folder:
            self.folder.remove()


def store(
    frame: DataFrame, folder: ManagedFolder | None = None, **metrics: Column
) -> StoredTable:
    """Write ``frame`` to scratch space or ``folder``, computing ``metrics`` in the same job.

    The aggregates are observed in the write stage. Spark counts each task of that stage exactly
    once regardless of retries, which is not guaranteed for the stages before a shuffle.
    """
    spark = frame.sparkSession
    folder = folder or scratch_folder(spark, "table")

    def save(writer: DataFrameWriter) -> DataFrame:
        writer.parquet(folder.path)
        return spark.read.schema(frame.schema).parquet(folder.path)

    return _write_with_metrics(frame, folder, metrics, save)


def store_in_buckets(
    frame: DataFrame, key: str, n_buckets: int, **metrics: Column
) -> StoredTable:
    """Like :func:`store`, but write a bucketed table for joins on ``key``.

    ``frame`` should already be in ``n_buckets`` partitions by ``key``. Spark reads bucketing
    metadata only from its catalog, so the table is registered there and immediately dropped. The
    files and the returned DataFrame remain valid.
    """
    spark = frame.sparkSession
    table_name = f"spark_catalog.default.skerry_{uuid4().hex}"
    folder = scratch_folder(spark, "buckets")

    def save(writer: DataFrameWriter) -> DataFrame:
        try:
            bucketed_writer = writer.bucketBy(n_buckets, key).sortBy(key)
            bucketed_writer.saveAsTable(table_name, format="parquet", path=folder.path)
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    return _write_with_metrics(frame, folder, metrics, save)


def read_stored_tables(tables: Sequence[StoredTable]) -> DataFrame:
    """Read tables written by :func:`store` in a single scan. They must share a schema."""
    first_frame = tables[0].frame
    paths = (table.folder.path for table in tables)
    return first_frame.sparkSession.read.schema(first_frame.schema).parquet(*paths)


def _write_with_metrics(
    frame: DataFrame,
    folder: ManagedFolder,
    metrics: dict[str, Column],
    save: Callable[[DataFrameWriter], DataFrame],
) -> StoredTable:
    aggregates = {
        "rows": count("*"),
        "size": _estimate_row_bytes(frame.schema),
        **metrics,
    }
    metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
    observation = Observation()
    table = save(
        frame.observe(observation, *metric_exprs).write.options(**_WRITE_OPTIONS)
    )
    observed = dict(observation.get)
    return StoredTable(
        table, observed.pop("rows"), observed.pop("size"), observed, folder
    )


def _application_scratch(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        root = ManagedFolder(spark, shared_folder(spark), "skerry-scratch")
        root.remove_at_exit()
        _scratch_by_application[app_id] = root
    return _scratch_by_application[app_id]


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate total bytes: a word per value and array element, plus string and binary lengths."""
    size = count("*") * (len(schema) * _WORD_BYTES)
    for column in schema:
        data_type = column.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size += zeroifnull(F.sum(octet_length(column.name)))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += zeroifnull(F.sum(array_size(column.name))) * _WORD_BYTES
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"the size of {column.simpleString()} cannot be measured")
    return size
