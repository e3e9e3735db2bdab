"""Edge table normalization. Edges with a null endpoint are always dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from skerry.functions.ends import (
    explode_both_directions,
    explode_endpoints,
    has_non_null_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, keeping duplicates. A self-loop yields two rows."""
    return edges.filter(has_non_null_endpoints()).select(explode_both_directions())


def dedup_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate ordered pairs, keeping self-loops and both ``(a, b)`` and ``(b, a)``."""
    return edges.filter(has_non_null_endpoints()).select("src", "dst").distinct()


def distinct_links(edges: DataFrame) -> DataFrame:
    """Return the simple directed graph: distinct ordered pairs without self-loops."""
    return dedup_pairs(edges.filter(is_non_loop_edge()))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the simple undirected graph: one row per edge, with ``src > dst``."""
    return _canonicalize_edges(edges).distinct()


def counted_edges(edges: DataFrame) -> DataFrame:
    """Return :func:`simple_edges` with ``n_rows``, the number of input rows per edge."""
    return (
        _canonicalize_edges(edges).groupBy("src", "dst").agg(count("*").alias("n_rows"))
    )


def nodes_of(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null endpoint ids in a ``node`` column."""
    return edges.select(explode_endpoints()).filter(col("node").isNotNull()).distinct()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(is_non_loop_edge()).select(canonical_endpoints())
