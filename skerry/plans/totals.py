"""Distributed running totals that avoid processing a large group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

BUCKETS = 4096
"""Number of hash buckets per group. Rows are summed within each bucket, then across buckets."""


def with_exclusive_prefix_sum(
    rows: DataFrame, group_col: str, key: str, amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows with the same ``group_col``.

    Rows are ordered by a hash of the unique column ``key``, so the order is deterministic. Rows
    with a null group get null.
    """
    bucketed = rows.withColumn("_bucket", pmod(xxhash64(key), lit(BUCKETS)))
    partition_cols = [group_col, "_bucket"]
    total = F.sum(amount)
    running_total = F.sum(total).over(Window.partitionBy(group_col).orderBy("_bucket"))
    bucket_offsets = bucketed.groupBy(partition_cols).agg(
        (running_total - total).alias("_start")
    )
    prefix_sum = (
        col("_start")
        + total.over(Window.partitionBy(partition_cols).orderBy(key))
        - amount
    )
    return bucketed.join(bucket_offsets, partition_cols, "left").select(
        *rows.columns, prefix_sum.alias("before")
    )
