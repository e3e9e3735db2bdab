"""Exact top-k inner product search using one KD-tree per shard.

Vectors are hash-partitioned by id into bounded shards, and queries into bounded blocks, so
duplicate vectors do not cause skew. Shards are searched in waves of increasing size. After each
wave, a query's kth best score becomes the threshold that candidates in later shards must beat.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from skerry.llm.kdtree import NO_SCORE, TopKSearch, build_kdtree
from skerry.plans.scratch import StoredTable, store
from skerry.sources.tables import literal_table

SHARD_BYTES = 16 * 2**20
"""Target size in bytes of a vector shard or query block."""

WAVE_GROWTH = 16
"""Factor by which the cumulative number of searched shards grows with each wave."""

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)`` clamped to 64 bits, or to null if not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Ranks start at 1, with
    ties broken by the smaller id. A query never matches its own id. Queries with fewer than ``k``
    candidates return all of them, and an empty input produces no rows. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest vector.

    Rows with a null id, vector or component are dropped. Scores are clamped to the 64-bit integer
    range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = store(_clean_vectors(vectors))
    queries = store(_clean_vectors(queries))
    n_shards = max(
        math.ceil(vectors.size / SHARD_BYTES), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(math.ceil(queries.size / SHARD_BYTES), 1)
    vector_shards = vectors.frame.withColumn("shard", _hash_bucket(n_shards))
    query_blocks = queries.frame.withColumn("block", _hash_bucket(n_blocks))

    top_hits = StoredTable(_rank_top_k(literal_table(spark, [], _HITS_SCHEMA), k), 0, 0)
    wave = range(1)
    while wave:
        new_hits = _search_shards(
            vector_shards,
            _with_score_thresholds(query_blocks, top_hits.frame, k),
            wave,
            range(n_blocks),
            k,
        )
        prev_hits = top_hits
        top_hits = store(
            _rank_top_k(new_hits.unionByName(top_hits.frame.drop("rank")), k)
        )
        prev_hits.discard()
        wave = range(wave.stop, min(wave.stop * WAVE_GROWTH, n_shards))
    for table in (vectors, queries):
        table.discard()
    return top_hits.frame


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _with_score_thresholds(
    queries: DataFrame, top_hits: DataFrame, k: int
) -> DataFrame:
    thresholds = (
        top_hits.filter(col("rank") == k)
        .drop("rank")
        .toDF("vec_id", "floor_id", "floor_score")
    )
    return queries.join(thresholds, "vec_id", "left")


def _search_shards(
    vectors: DataFrame, queries: DataFrame, shards: range, blocks: range, k: int
):
    """Search every (shard, block) pair and return the hits that beat their query's threshold."""

    def explode_range(indices: range) -> Column:
        return explode(sequence(lit(indices[0]), lit(indices[-1])))

    wave_vectors = vectors.filter(col("shard").between(shards[0], shards[-1]))
    return (
        wave_vectors.withColumn("block", explode_range(blocks))
        .groupBy("shard", "block")
        .cogroup(
            queries.withColumn("shard", explode_range(shards)).groupBy("shard", "block")
        )
        .applyInArrow(lambda shard, block: _search_shard(shard, block, k), _HITS_SCHEMA)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vectors, queries = _to_matrices(shard["vector"], block["vector"])
    query_ids = block["vec_id"].to_numpy()
    threshold_scores = block["floor_score"].fill_null(NO_SCORE).to_numpy()
    threshold_ids = block["floor_id"].fill_null(0).to_numpy()
    search = TopKSearch(query_ids, queries, threshold_scores, threshold_ids, k)
    if len(vectors) and len(queries):
        search.run(build_kdtree(shard["vec_id"].to_numpy(), vectors))
    is_new = (search.scores != threshold_scores[:, None]) | (
        search.ids != threshold_ids[:, None]
    )
    hit_query_ids = query_ids[np.nonzero(is_new)[0]]
    hits = [hit_query_ids, search.ids[is_new], search.scores[is_new]]
    return pa.table(hits, ["query_id", "vec_id", "score"])


def _to_matrices(first: pa.ChunkedArray, second: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert both arrays to equal-width matrices, using doubles if inner products stay exact."""
    combined = pa.chunked_array(
        first.chunks + second.chunks, first.type
    ).combine_chunks()
    lengths = combined.value_lengths().to_numpy()
    values = combined.flatten().to_numpy()
    n_dims = int(lengths.max(initial=1))
    fits_double = (
        n_dims * np.square(values, dtype=float).max(initial=0) < _MAX_EXACT_DOUBLE_INT
    )
    matrix = np.zeros((len(combined), n_dims), float if fits_double else object)
    matrix[np.arange(n_dims) < lengths[:, None]] = values
    return np.split(matrix, [len(first)])
