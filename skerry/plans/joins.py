"""Skew-aware joins for data where one key holds a large share of the rows.

Hubs and giant components make skew the normal case in a graph. Adaptive query execution splits a
skewed join only in some plan shapes, so this module salts hot keys explicitly.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from skerry.functions.hashing import unit_hash

BROADCAST_BYTES = 16 * 2**20
"""Maximum measured size of a table that may be broadcast."""

HOT_KEY_ROWS = 100_000
"""A key with more rows than this is split across tasks."""

MAX_HOT_KEYS = 10_000
"""Maximum number of hot keys collected. Any key left out has under 1/10,000 of the rows."""

MAX_SPLITS = 10_000
"""Maximum number of salt values per key."""

SAMPLE_ROWS_PER_HOT_KEY = 200
"""Expected number of sampled rows for a key at the hot-key threshold."""

_BITMAP_ROW_BYTES = 32


def fits_broadcast(size: int | None) -> bool:
    """Return whether ``size``, in bytes, is known and within the broadcast threshold."""
    return size is not None and size <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, size: int | None) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is within the threshold."""
    return broadcast(table) if fits_broadcast(size) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    table_size: int | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    The table is broadcast if ``table_size``, in bytes, is small enough. Otherwise the rows are
    sampled to find hot keys, their rows are salted, and their table rows are replicated per salt.
    Sampling affects only the partitioning, never the result. The salt is a hash of the whole row,
    so it is deterministic across task retries. Identical rows get the same salt; if there may
    be many, wrap the join in :func:`join_with_collapsed_duplicates`.

    ``how`` is ``"inner"`` or ``"left"``. ``skewed_like`` is a table to sample instead of ``rows``,
    if those are expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table_size):
        return rows.join(broadcast(table), keys, how)

    # Unlike sample(), a hash filter is pushed down below a distinct, avoiding a full shuffle.
    sample_source = rows if skewed_like is None else skewed_like
    hot_keys = _find_hot_keys(
        sample_source.filter(
            unit_hash(*sample_source.columns, seed="probe") < _sample_fraction()
        ),
        keys,
    )
    if not hot_keys.num_rows:
        return rows.join(table, keys, how)

    splits_by_key = broadcast(rows.sparkSession.createDataFrame(hot_keys))
    n_splits = coalesce("_splits", lit(1))
    salted = rows.join(splits_by_key, keys, "left").select(
        *rows.columns, pmod(xxhash64(*rows.columns), n_splits).alias("_salt")
    )
    replicated = table.join(splits_by_key, keys, "left").select(
        *table.columns, explode(sequence(lit(0), n_splits - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_endpoints(
    edges: DataFrame,
    table: DataFrame,
    how: str = "inner",
    *,
    table_size: int | None = None,
) -> DataFrame:
    """Add each column ``c`` of a table keyed by ``node`` to edges, as ``src_c`` and ``dst_c``."""
    joined = edges
    for endpoint in ("src", "dst"):
        endpoint_table = table.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in table.columns
            )
        )
        joined = lookup(
            joined,
            endpoint_table,
            endpoint,
            how,
            table_size=table_size,
            skewed_like=edges,
        )
    return joined


def prefilter_by_bitmap(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Keep the ``rows`` that match ``filter_keys`` on its columns, allowing false positives.

    This reduces a large table before a join without shuffling it. It broadcasts a bitmap of the
    key hashes, whose size is bounded regardless of the number of keys.
    """
    keys = filter_keys.columns
    if rows.select(keys).dtypes != filter_keys.dtypes:
        return rows
    n_words = max(1, BROADCAST_BYTES // _BITMAP_ROW_BYTES)
    word_index = pmod(shiftright(xxhash64(*keys), 6), lit(n_words))
    bit_index = pmod(xxhash64(*keys), lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def join_with_collapsed_duplicates(
    rows: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Collapse duplicate rows, apply ``join_fn``, then restore the duplicates.

    ``join_fn`` must keep all columns. A collapsed row represents at most ``HOT_KEY_ROWS`` copies,
    and the collapsed rows are repartitioned so that no task has to write all copies of a hot row.
    """
    n_copies = col("_copies")
    batch_offset = col("_bundle")
    collapsed = (
        rows.groupBy(rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_bundle", explode(sequence(lit(0), n_copies - 1, lit(HOT_KEY_ROWS)))
        )
        .withColumn(
            "_copies", least(n_copies - batch_offset, lit(HOT_KEY_ROWS)).cast("int")
        )
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        join_fn(collapsed)
        .repartition(n_partitions, *collapsed.columns)
        .withColumn("_bundle", explode(array_repeat(lit(True), n_copies)))
        .drop("_bundle", "_copies")
    )


def find_hot_values(
    rows: DataFrame, column: str, most_rows_per_value: int | None = None
) -> list:
    """Return up to ``MAX_HOT_KEYS`` hot values of a column, counting duplicate rows too."""
    if most_rows_per_value is not None and most_rows_per_value <= HOT_KEY_ROWS:
        return []
    sample = rows.select(column).sample(_sample_fraction(), seed=0)
    return _find_hot_keys(sample, [column])[column].to_pylist()


def _sample_fraction() -> float:
    return min(1.0, SAMPLE_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)


def _find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Estimate the hot keys from a sample, each with its number of salt values in ``_splits``."""
    return (
        sample.groupBy(*keys)
        .agg(ceil(count("*") / (_sample_fraction() * HOT_KEY_ROWS)).alias("_splits"))
        .filter(col("_splits") > 1)
        .orderBy(desc("_splits"))
        .limit(MAX_HOT_KEYS)
        .withColumn("_splits", least("_splits", lit(MAX_SPLITS)))
        .toArrow()
    )
