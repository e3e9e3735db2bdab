"""Compare the labelings of two snapshots of a graph. Both must include root rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from skerry.operators.labels import component_sizes
from skerry.plans.joins import lookup
from skerry.plans.scratch import store


def component_overlaps(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return ``(old_component, new_component, n_nodes)`` for each component pair sharing nodes."""
    old = old_labels.select("node", col("component").alias("old_component"))
    new = new_labels.select("node", col("component").alias("new_component"))
    shared_nodes = old.join(new, "node").groupBy("old_component", "new_component")
    return shared_nodes.agg(count("*").alias("n_nodes"))


def component_lineage(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return :func:`component_overlaps` with split and merge flags.

    ``was_split`` describes the old component and ``was_merged`` the new one.
    """
    overlaps = store(component_overlaps(old_labels, new_labels))
    lineage = overlaps.frame
    for join_key, flag in (
        ("old_component", "was_split"),
        ("new_component", "was_merged"),
    ):
        flags = overlaps.frame.groupBy(join_key).agg((count("*") > 1).alias(flag))
        lineage = lookup(
            lineage,
            flags,
            join_key,
            table_size=overlaps.size,
            skewed_like=overlaps.frame,
        )
    return lineage.select(*overlaps.frame.columns, "was_split", "was_merged")


def carry_component_ids(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return ``(component, n_nodes, kept_id)``, where ``kept_id`` is the inherited old id, if any.

    Each old id is matched to the new component with the largest overlap. A component matched to
    several old ids keeps the one with the largest overlap. Ties are broken by the smaller id.
    """
    successors = _select_largest_overlap(
        component_overlaps(old_labels, new_labels), "old_component", "new_component"
    )
    inherited_ids = _select_largest_overlap(
        successors, "new_component", "old_component"
    ).select(
        col("new_component").alias("component"), col("old_component").alias("kept_id")
    )
    return component_sizes(new_labels).join(inherited_ids, "component", "left")


def _select_largest_overlap(
    overlaps: DataFrame, group_column: str, match_column: str
) -> DataFrame:
    best_match = min_by(match_column, struct(-col("n_nodes"), match_column))
    return overlaps.groupBy(group_column).agg(
        best_match.alias(match_column), F.max("n_nodes").alias("n_nodes")
    )
