"""Operators for graphs with out-degree at most one: chains, cycles and rooted trees.

All use pointer doubling, so the iteration count is logarithmic in the length of the longest path.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    stack,
    when,
)

from skerry.operators.contraction import contract
from skerry.plans.joins import lookup
from skerry.plans.scratch import StoredTable, store

Aggregates = Mapping[str, Callable[[str], Column]]


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each node's chain of successors and return ``(node, target, hops, loops)``.

    A node's successor is the smallest other node it links to. ``target`` is the chain's terminal
    node or, if ``loops`` is true, the smallest node of the cycle that the chain enters.
    """
    src, dst = col("src"), col("dst")
    candidates = stack(lit(2), src, nullif(dst, src), dst, lit(None)).alias(
        "node", "ahead"
    )
    pointers = links.select(candidates).dropna(subset="node").groupBy("node")
    pointers = store(pointers.agg(F.min("ahead").alias("ahead"))).frame
    walks = follow_pointers(pointers, lit(1))
    resolved = walks.frame.filter("has_ended").withColumn("loops", lit(False))
    if walks.metrics["ended"] < walks.rows:
        unresolved = walks.frame.filter("not has_ended").select("node", "ahead")
        cycle_labels = contract(
            pointers.join(_find_cycle_nodes(unresolved), "node").toDF("src", "dst")
        ).frame
        chains = pointers.join(unresolved, "node", "left_semi").join(
            cycle_labels, "node", "left"
        )
        is_target = col("node").eqNullSafe(col("component"))
        chains = chains.withColumn("ahead", when(~is_target, col("ahead")))
        cyclic_walks = follow_pointers(chains, lit(1)).frame.withColumn(
            "loops", lit(True)
        )
        resolved = resolved.unionByName(cyclic_walks)
    return resolved.selectExpr("node", "ahead as target", "distance as hops", "loops")


def follow_pointers(pointers: DataFrame, length: Column) -> StoredTable:
    """Find each node's terminal node and the total ``length`` of the path to it.

    ``pointers`` has one ``(node, ahead)`` row per node, with a null ``ahead`` for terminal nodes.
    Returns ``(node, ahead, distance, has_ended)``; ``has_ended`` is false if a walk enters a cycle.
    """
    is_terminal = col("ahead").isNull()
    initial = pointers.select(
        "node",
        coalesce("ahead", "node").alias("ahead"),
        when(is_terminal, 0).otherwise(length).cast("bigint").alias("distance"),
        is_terminal.alias("has_ended"),
    )
    walks = store(initial, ended=count_if("has_ended"))
    previous_n_ended = 0
    # At least one walk terminates per iteration until only cyclic walks remain.
    while previous_n_ended < walks.metrics["ended"] < walks.rows:
        prefixes = (
            walks.frame.filter("not has_ended")
            .drop("has_ended")
            .toDF("node", "joint", "so_far")
        )
        suffixes = walks.frame.withColumnRenamed("node", "joint")
        doubled = lookup(prefixes, suffixes, "joint", table_size=walks.size)
        doubled = doubled.withColumn("distance", col("so_far") + col("distance"))
        updated = walks.frame.filter("has_ended").unionByName(
            doubled.select(initial.columns)
        )
        previous = walks
        walks = store(updated.hint("rebalance"), ended=count_if("has_ended"))
        previous_n_ended = previous.metrics["ended"]
        previous.discard()
    return walks


def aggregate_subtrees(
    tree: DataFrame, values: DataFrame, aggregates: Aggregates
) -> DataFrame:
    """Apply ``aggregates``, keyed by column name, to ``values`` over each node and its descendants.

    ``tree`` gives each node's parent as ``ahead``. In each iteration a node sends its partial
    aggregates to ``ahead`` and doubles its pointer, so a value reaches each ancestor exactly once.
    """

    def merge_state(pointers: DataFrame, partials: DataFrame) -> StoredTable:
        by_node = pointers.unionByName(partials, allowMissingColumns=True).groupBy(
            "node"
        )
        agg_exprs = (
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        )
        return store(
            by_node.agg(F.max("ahead").alias("ahead"), *agg_exprs), open=count("ahead")
        )

    state = merge_state(
        tree.select("node", "ahead"), values.select("node", *aggregates)
    )
    while state.metrics["open"]:
        active = state.frame.dropna(subset="ahead")
        messages = active.select(col("ahead").alias("node"), *aggregates)
        doubled = _double_pointers(active.select("node", "ahead"), state.size)
        previous = state
        state = merge_state(doubled, state.frame.drop("ahead").unionByName(messages))
        previous.discard()
    return state.frame.drop("ahead")


def _find_cycle_nodes(pointers: DataFrame) -> DataFrame:
    """Find nodes on cycles by doubling pointers until the set of targets stops shrinking."""
    state, target_counts = store(pointers), []
    while True:
        targets = state.frame.select(col("ahead").alias("node")).distinct()
        target_counts.append(targets.count())
        if target_counts[-2:] == [target_counts[-1]] * 2:
            return targets
        previous = state
        state = store(_double_pointers(state.frame, state.size))
        previous.discard()


def _double_pointers(pointers: DataFrame, table_size: int) -> DataFrame:
    first_hop = pointers.toDF("node", "halfway")
    second_hop = pointers.toDF("halfway", "ahead")
    return lookup(first_hop, second_hop, "halfway", table_size=table_size).select(
        "node", "ahead"
    )
