"""Estimate the number of connected components without labelling the nodes.

The edges are scanned once, for the first level of :mod:`skerry.operators.contraction`. After that,
an isolated cluster is a complete component and only needs to be counted, while clusters that still
share nodes give lower and upper bounds on the remainder. Levels shrink steadily, and iteration
stops as soon as both bounds round to the same value. Labels are never propagated back to nodes.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from skerry.operators.contraction import is_top_level, next_level
from skerry.plans.scratch import scratch_scope


def approx_component_count(edges: DataFrame, digits: int = 2) -> int:
    """Return the number of components, rounded to ``digits`` significant digits.

    With two digits the error is under 5%. The estimate depends only on the graph, not on row order
    or partitioning.
    """
    if digits < 1:
        raise ValueError("digits must be at least 1")

    def round_count(count: int) -> int:
        return round(count, digits - len(str(count)))

    with scratch_scope(edges.sparkSession):
        bounds = iter_component_count_bounds(edges)
        return next(
            round_count(lower)
            for lower, upper in bounds
            if round_count(lower) == round_count(upper)
        )


def iter_component_count_bounds(edges: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield ``(lower, upper)`` component count bounds per level. The final bounds are equal."""
    levels = [next_level(edges, [])]
    n_complete = 0
    n_clusters = levels[0].metrics["clusters"]
    yield n_clusters if is_top_level(levels[0]) else 1, n_clusters
    while not is_top_level(levels[-1]):
        levels.append(next_level(edges, levels))
        prev_level, level = levels[-2:]
        prev_level.discard()
        if len(levels) > 2:
            n_complete += (
                prev_level.metrics["clusters_below"] - level.metrics["nodes_below"]
            )
        n_clusters = level.metrics["clusters_below"]
        # Blocks may duplicate a merge, so each merge reduces the component count by at most one.
        n_merges = level.metrics["members"] - level.metrics["clusters"]
        lower = n_complete + max(n_clusters - n_merges, 1)
        yield lower, lower if is_top_level(level) else n_complete + n_clusters
