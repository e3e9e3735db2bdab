"""Build sorted lists of any length in chunks, without collecting a long list in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
)

from skerry.plans.joins import find_hot_values
from skerry.plans.scratch import store

VALUES_PER_SLICE = 2**16
"""Maximum distinct values per slice of a long list. Each slice is ranked by one task."""

CHUNKS_PER_SECTION = 100
"""Number of consecutive chunks assembled by the same task."""


def sorted_chunks(rows: DataFrame, key: str, value: str, chunk_size: int) -> DataFrame:
    """Sort each key's values, keeping duplicates, and split them into chunks of ``chunk_size``.

    Returns ``key``, ``chunk_no`` (from 0), ``chunk`` and ``total``, the length of the whole list.
    Neither input column may be null. Ordinary keys need one shuffle; hot keys need a few more.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    hot_keys = find_hot_values(rows, key)
    if not hot_keys:
        return _chunk_short_lists(rows, key, value, chunk_size)
    is_hot = col(key).isin(hot_keys)
    short_list_chunks = _chunk_short_lists(rows.filter(~is_hot), key, value, chunk_size)
    return short_list_chunks.unionByName(
        _chunk_long_lists(rows.filter(is_hot), key, value, chunk_size)
    )


def _chunk_short_lists(
    rows: DataFrame, key: str, value: str, chunk_size: int
) -> DataFrame:
    key_window = Window.partitionBy(key)
    position = row_number().over(key_window.orderBy(value)) - 1
    return (
        rows.withColumn("chunk_no", _int_div(position, chunk_size))
        .groupBy(key, "chunk_no")
        .agg(sort_array(collect_list(value)).alias("chunk"))
        .withColumn("total", F.sum(size("chunk")).over(key_window))
    )


def _chunk_long_lists(
    rows: DataFrame, key: str, value: str, chunk_size: int
) -> DataFrame:
    """Run-length encode the values, then split the runs into sections and those into chunks."""
    section_runs = _split_runs(
        _compute_run_offsets(rows, key, value),
        "section",
        chunk_size * CHUNKS_PER_SECTION,
    )
    chunk_runs = _split_runs(
        section_runs.repartition(key, "section"), "chunk_no", chunk_size
    )
    run_values = array_repeat(value, (col("stop") - col("start")).cast("int"))
    chunks = chunk_runs.groupBy(key, "section", "chunk_no").agg(
        sort_array(flatten(collect_list(run_values))).alias("chunk"),
        F.max("total").alias("total"),
    )
    return chunks.drop("section")


def _compute_run_offsets(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the ``[start, stop)`` offsets of each distinct value in its key's sorted list.

    A distributed sort on key and value splits a long list into ordered slices. A value's offset is
    its offset within its slice plus the lengths of the preceding slices.
    """
    value_counts = store(
        rows.groupBy(key, value)
        .agg(count("*").alias("copies"))
        .repartitionByRange(key, value)
        .sortWithinPartitions(key, value)
        .withColumn("slice", _int_div(monotonically_increasing_id(), VALUES_PER_SLICE))
    ).frame
    key_window = Window.partitionBy(key)
    slice_offsets = (
        value_counts.groupBy(key, "slice")
        .agg(F.sum("copies").alias("length"))
        .withColumn(
            "offset", _exclusive_prefix_sum("length", key_window.orderBy("slice"))
        )
        .withColumn("total", F.sum("length").over(key_window))
    )
    start = col("offset") + _exclusive_prefix_sum(
        "copies", Window.partitionBy(key, "slice").orderBy(value)
    )
    runs = value_counts.join(slice_offsets, [key, "slice"]).withColumn("start", start)
    stop = col("start") + col("copies")
    return runs.select(key, value, "total", "start", stop.alias("stop"))


def _split_runs(runs: DataFrame, segment_col: str, length: int) -> DataFrame:
    """Split runs at multiples of ``length``, adding the segment index as ``segment_col``."""
    start, stop = col("start"), col("stop")
    segment_ids = sequence(_int_div(start, length), _int_div(stop - 1, length))
    return runs.withColumn(segment_col, explode(segment_ids)).withColumns(
        {
            "start": greatest(start, col(segment_col) * length),
            "stop": least(stop, (col(segment_col) + 1) * length),
        }
    )


def _exclusive_prefix_sum(column: str, ordered_window: WindowSpec) -> Column:
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(column).over(cumulative_window) - col(column)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
