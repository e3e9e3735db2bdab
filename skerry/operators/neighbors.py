"""Adjacency lists, degrees and minimum neighbours, treating edges as undirected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    least,
    sort_array,
)

from skerry.functions.ends import (
    explode_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from skerry.operators.edges import symmetrize
from skerry.plans.chunks import sorted_chunks


def adjacency(edges: DataFrame) -> DataFrame:
    """Return ``(node, neighbors, degree)``, keeping duplicates and sorting lists for determinism.

    Each adjacency list is a single array, so it must fit in one row. For high-degree nodes use
    :func:`sorted_adjacency`. Duplicate edges are shuffled as counts.
    """
    edge_counts = (
        symmetrize(edges).groupBy("src", "dst").agg(count("*").alias("copies"))
    )
    repeated_dst = array_repeat("dst", col("copies").cast("int"))
    return edge_counts.groupBy(col("src").alias("node")).agg(
        sort_array(flatten(collect_list(repeated_dst))).alias("neighbors"),
        F.sum("copies").alias("degree"),
    )


def sorted_adjacency(edges: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Return ``(node, chunk_no, neighbors, degree)``: sorted lists, chunked to fit any degree."""
    chunks = sorted_chunks(symmetrize(edges), "src", "dst", chunk_size)
    return chunks.toDF("node", "chunk_no", "neighbors", "degree")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` by counting endpoints (distinct neighbours in a simple graph)."""
    return (
        edges.select(explode_endpoints())
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )


def min_neighbor(edges: DataFrame, *, include_self: bool = False) -> DataFrame:
    """Return ``(node, min_neighbor)``. With ``include_self``, this is the label after one hop."""
    min_id = F.min(least("src", "dst") if include_self else "dst")
    return (
        symmetrize(edges)
        .groupBy(col("src").alias("node"))
        .agg(min_id.alias("min_neighbor"))
    )


def active_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(node, min_neighbor)`` for nodes that have a smaller neighbour id to propagate.

    Only an edge's larger endpoint can get a lower label, so the edges are not symmetrized.
    """
    return (
        edges.filter(is_non_loop_edge())
        .select(canonical_endpoints())
        .groupBy(col("src").alias("node"))
        .agg(F.min("dst").alias("min_neighbor"))
    )
