"""Read and validate the link change feed, which has one row per delivered add or remove event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skerry.functions.ends import has_non_null_endpoints, is_non_loop_edge

FEED_SCHEMA = "event_id bigint, src bigint, dst bigint, op string, event_time timestamp, arrived_at timestamp"
ADD = "add"
REMOVE = "remove"


def watch_feed(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream change events from Parquet files as they arrive under a folder."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(**options)
    return reader.parquet(folder, recursiveFileLookup=True)


def added_edges(feed: DataFrame) -> DataFrame:
    """Return the events that add a link between two distinct nodes, regardless of timestamps."""
    return feed.filter((col("op") == ADD) & is_non_loop_edge())


def valid_changes(feed: DataFrame) -> DataFrame:
    """Return the events that have both endpoints, an event time and a recognized operation."""
    return feed.filter(_rejection_reason().isNull())


def invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the events that fail validation, each with its rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def _rejection_reason() -> Column:
    return (
        when(~has_non_null_endpoints(), "missing end")
        .when(col("event_time").isNull(), "missing event time")
        .when(col("op").isNull() | ~col("op").isin(ADD, REMOVE), "unknown op")
    )
