"""Output sinks: replace a whole table, or add a partition to it exactly once.

Rows are written to a hidden staging directory next to the destination, which readers skip, and
then renamed into place. Readers therefore never see partial output.
"""

import logging
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from skerry.sources import folders
from skerry.sources.tables import literal_table

logger = logging.getLogger(__name__)

# Name prefixes of the files and temporary directories that Spark writes to an output directory.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace a previous run's output with ``df`` and return the written rows.

    The previous output stays in place until the new one is complete. It is then archived as
    ``_replaced-...`` in the same parent directory, not deleted. If a run is interrupted mid-swap,
    the next call first restores the previous output.
    """
    spark = df.sparkSession
    parent, prefix = _sibling_parent_and_prefix(spark, path, "outgoing")
    backup_path = f"{parent}/{prefix}"
    _retire_or_restore_backup(spark, backup_path, path)
    allowed_prefixes = (
        *_SPARK_OUTPUT_PREFIXES,
        *(f"{column}=" for column in partition_by),
    )
    for name in folders.children(spark, path):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} holds {name}, which is not an earlier run's output"
            )
    staging_path = _hidden_sibling_path(spark, path, "staging")
    df.write.format(file_format).partitionBy(*partition_by).save(staging_path)
    if folders.exists(spark, path):
        folders.rename(spark, path, backup_path)
    folders.rename(spark, staging_path, path)
    _retire_or_restore_backup(spark, backup_path, path)
    return spark.read.format(file_format).schema(df.schema).load(path)


def publish_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to ``path`` unless the path already exists; return whether it was written."""
    spark = df.sparkSession
    if folders.exists(spark, path):
        return False
    staging_path = _hidden_sibling_path(spark, path, "staging")
    df.write.partitionBy(*partition_by).parquet(staging_path)
    folders.rename(spark, staging_path, path)
    return True


def read_published(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all partitions published under ``folder``; return an empty DataFrame if none exist."""
    empty_df = literal_table(spark, [], schema)
    if not folders.exists(spark, folder):
        return empty_df
    return spark.read.schema(schema).parquet(folder).select(empty_df.columns)


def validate_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``ValueError`` if any input or output path equals or is nested inside another."""
    for outer, inner in permutations(filter(None, paths), 2):
        if folders.contains(spark, outer, inner):
            raise ValueError(f"{inner} must not be or lie inside {outer}")


def _retire_or_restore_backup(spark: SparkSession, backup_path: str, path: str) -> None:
    """Archive the backup of a replaced table, or restore it if ``path`` does not exist."""
    if folders.exists(spark, backup_path):
        target = (
            _hidden_sibling_path(spark, path, "replaced")
            if folders.exists(spark, path)
            else path
        )
        folders.rename(spark, backup_path, target)
        logger.info("the earlier content of %s is now in %s", path, target)


def _hidden_sibling_path(spark: SparkSession, path: str, purpose: str) -> str:
    return folders.ManagedFolder(
        spark, *_sibling_parent_and_prefix(spark, path, purpose)
    ).path


def _sibling_parent_and_prefix(
    spark: SparkSession, path: str, purpose: str
) -> tuple[str, str]:
    parent, name = folders.qualify_path(spark, path).rsplit("/", 1)
    # Spark treats a name containing "=" as a partition, even if it starts with an underscore.
    return parent, f"_{purpose}-{name.replace('=', '-')}"
