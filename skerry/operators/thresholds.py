"""Threshold clustering of scored candidate pairs: ``(pair_id, src, dst, score, verdict)``.

A pair is an edge if its score is at or above the threshold; null scores never qualify.
``verdict`` is the manually assigned ground truth: 1 for a match, 0 for a non-match, otherwise null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from skerry.functions.ends import is_non_loop_edge, canonical_endpoints
from skerry.operators.contraction import contract
from skerry.operators.edges import nodes_of
from skerry.operators.labels import (
    component_sizes,
    label_endpoints,
    label_vertices_with_sizes,
)
from skerry.plans.joins import lookup, lookup_endpoints
from skerry.plans.scratch import StoredTable
from skerry.sources.tables import literal_table


def edges_at_threshold(pairs: DataFrame, threshold: int) -> DataFrame:
    """Return the distinct edges at a threshold, as ``src > dst`` with their maximum ``score``."""
    edges = pairs.filter(is_non_loop_edge() & (col("score") >= threshold))
    return edges.groupBy(canonical_endpoints()).agg(F.max("score").alias("score"))


def threshold_components(pairs: DataFrame, threshold: int) -> DataFrame:
    """Return ``(node, component, n_nodes)`` for every id, even if isolated at the threshold."""
    return label_vertices_with_sizes(
        nodes_of(pairs), _labels_at_threshold(pairs, threshold).frame
    )


def labels_by_threshold(pairs: DataFrame, thresholds: Sequence[int]) -> StoredTable:
    """Compute ``(threshold, node, component)`` for all thresholds in a single run."""
    return contract(_expand_pairs_by_threshold(pairs, thresholds), by=["threshold"])


def threshold_sweep(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return ``(threshold, n_edges, n_nodes, n_components, largest)`` for each threshold."""
    sizes = component_sizes(labels_by_threshold(pairs, thresholds).frame, "threshold")
    component_stats = sizes.groupBy("threshold").agg(
        F.sum("n_nodes").alias("n_nodes"),
        count("*").alias("n_components"),
        F.max("n_nodes").alias("largest"),
    )
    edges = _expand_pairs_by_threshold(
        edges_at_threshold(pairs, min(thresholds)), thresholds
    )
    edge_counts = edges.groupBy("threshold").agg(count("*").alias("n_edges"))
    return _combine_threshold_counts(thresholds, edge_counts, component_stats)


def size_capped_components(
    pairs: DataFrame, thresholds: Sequence[int], max_nodes: int
) -> DataFrame:
    """Return ``(node, threshold, component, n_nodes)``, splitting only oversized components.

    Each node is assigned the lowest threshold at which its component has at most ``max_nodes``
    nodes, falling back to the highest threshold.
    """
    labels = labels_by_threshold(pairs, thresholds)
    sizes = component_sizes(labels.frame, "threshold")
    labels_with_sizes = lookup(
        labels.frame, sizes, ["threshold", "component"], table_size=labels.size
    )
    candidates = (
        nodes_of(pairs)
        .withColumn("threshold", _explode_thresholds(thresholds))
        .join(labels_with_sizes, ["node", "threshold"], "left")
        .withColumn("component", coalesce("component", "node"))
        .fillna({"n_nodes": 1})
    )
    is_max_threshold = col("threshold") == max(thresholds)
    eligible = candidates.filter((col("n_nodes") <= max_nodes) | is_max_threshold)
    min_candidate = F.min(struct("threshold", "component", "n_nodes"))
    return (
        eligible.groupBy("node")
        .agg(min_candidate.alias("taken"))
        .select("node", "taken.*")
    )


def conflicting_components(pairs: DataFrame, threshold: int) -> DataFrame:
    """Find components that contain both endpoints of a known non-match.

    Output columns: ``(component, n_nodes, n_conflicts, first_pair)``.
    """
    labels = _labels_at_threshold(pairs, threshold)
    non_matches = pairs.filter((col("verdict") == 0) & is_non_loop_edge()).select(
        "pair_id", "src", "dst"
    )
    conflicts = (
        label_endpoints(non_matches, labels.frame, labels.size)
        .filter(col("src_component") == col("dst_component"))
        .groupBy(col("src_component").alias("component"))
        .agg(count("*").alias("n_conflicts"), F.min("pair_id").alias("first_pair"))
    )
    return component_sizes(labels.frame).join(conflicts, "component")


def tune_threshold(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Evaluate each threshold's components against the verdicts and flag the best as ``chosen``.

    A pair is a predicted match if its endpoints are in the same component. The best threshold has
    the highest ``f1``; ties go to the higher threshold.
    """
    labels = labels_by_threshold(pairs, thresholds)
    pivot_values = sorted(set(thresholds))
    # Pivot to one column per threshold so the labelled pairs are joined once, not per threshold.
    pivoted = (
        labels.frame.groupBy("node")
        .pivot("threshold", pivot_values)
        .agg(F.min("component"))
    )
    pivoted = pivoted.toDF(
        "node", *(f"at_{index}" for index in range(len(pivot_values)))
    )
    labelled_pairs = pairs.filter(col("verdict").isin(0, 1)).select(
        "pair_id", "src", "dst", "verdict"
    )

    def build_prediction(index: int) -> Column:
        src_label, dst_label = (
            coalesce(f"{endpoint}_at_{index}", endpoint) for endpoint in ("src", "dst")
        )
        return struct(
            lit(pivot_values[index]).alias("threshold"),
            (src_label == dst_label).alias("joined"),
        )

    predictions = lookup_endpoints(
        labelled_pairs, pivoted, "left", table_size=labels.size * len(pivot_values)
    ).select(
        "verdict",
        inline(array([build_prediction(index) for index in range(len(pivot_values))])),
    )
    is_match = col("verdict") == 1
    is_connected = col("joined")
    counts = predictions.groupBy("threshold").agg(
        count_if(is_match & is_connected).alias("true_joins"),
        count_if(~is_match & is_connected).alias("false_joins"),
        count_if(is_match & ~is_connected).alias("missed"),
    )
    numerator = 2 * col("true_joins")
    f1 = zeroifnull(
        try_divide(numerator, numerator + col("false_joins") + col("missed"))
    )
    rank_window = Window.orderBy(desc("f1"), desc("threshold"))
    scored = _combine_threshold_counts(thresholds, counts).withColumn("f1", f1)
    return scored.withColumn("chosen", row_number().over(rank_window) == 1)


def _labels_at_threshold(pairs: DataFrame, threshold: int) -> StoredTable:
    return contract(pairs.filter(col("score") >= threshold))


def _explode_thresholds(thresholds: Sequence[int]) -> Column:
    if not thresholds:
        raise ValueError("give at least one threshold")
    return explode(lit(sorted(set(thresholds))))


def _expand_pairs_by_threshold(
    pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    exploded = pairs.select(
        "src", "dst", "score", _explode_thresholds(thresholds).alias("threshold")
    )
    return exploded.filter(col("score") >= col("threshold"))


def _combine_threshold_counts(
    thresholds: Sequence[int], *count_tables: DataFrame
) -> DataFrame:
    """Left-join tables with at most one row per threshold, filling missing counts with zero."""
    rows = [(threshold,) for threshold in sorted(set(thresholds))]
    combined = literal_table(count_tables[0].sparkSession, rows, "threshold int")
    for counts in count_tables:
        combined = combined.join(broadcast(counts), "threshold", "left")
    return combined.fillna(0)
