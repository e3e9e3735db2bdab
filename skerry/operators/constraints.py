"""Greedy clustering of ranked links under cannot-link constraints.

The result is equivalent to processing the links sequentially, best first, and rejecting any that
would connect a cannot-link pair. Connected components are independent, so each is handled in one of
three ways:

* a component with no internal constraint accepts all its links;
* a component of bounded size is processed in rank order by a single task;
* a larger component accepts, in bulk, the links that sequential processing is guaranteed to accept,
  and is then contracted and reprocessed as a smaller graph of clusters.
"""

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from skerry.functions.ends import (
    explode_both_directions,
    is_non_loop_edge,
    canonical_endpoints,
)
from skerry.operators.contraction import contract
from skerry.operators.edges import nodes_of, simple_edges, symmetrize
from skerry.operators.incremental import contract_edges_by_label
from skerry.operators.labels import label_vertices_with_sizes
from skerry.plans.joins import lookup, lookup_endpoints
from skerry.plans.scratch import StoredTable, read_stored_tables, store

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_ROWS = 200_000
"""Maximum number of links and constraints in a component processed by a single task."""

_RANK_COLUMNS = ["unconfirmed", "weakness", "pair_id"]


def separate_conflicts(pairs: DataFrame, threshold: int) -> DataFrame:
    """Return ``(node, component, n_nodes)`` such that no component has a pair with ``verdict`` 0.

    Links are the pairs with verdict 1 or a score of at least ``threshold``. They are ranked by
    verdict 1 first, then by descending score with nulls last, then by ``pair_id``.
    """
    confirmed = col("verdict").eqNullSafe(1)
    links = pairs.filter(confirmed | (col("score") >= threshold)).withColumns(
        {
            "unconfirmed": ~confirmed,
            "weakness": coalesce(-1.0 * pairs.score, lit(float("inf"))),
        }
    )
    accepted = _accepted_links(links, pairs.filter(col("verdict") == 0))
    return label_vertices_with_sizes(nodes_of(pairs), contract(accepted).frame)


def _accepted_links(links: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return edges that form the same components as the accepted links."""
    accepted = []
    while True:
        constraints = store(simple_edges(constraints)).frame
        rows = _partition_by_component(
            store(_best_allowed_links(links, constraints)), constraints
        )
        is_unconstrained = col("n_bars") == 0
        is_small = col("n_rows") <= TASK_ROWS
        small_components = rows.frame.filter(~is_unconstrained & is_small).groupBy(
            "component"
        )
        greedy_links = small_components.applyInArrow(
            _accept_in_order, constraints.schema
        )
        accepted.append(
            store(
                rows.frame.filter(is_unconstrained)
                .select("src", "dst")
                .union(greedy_links)
            )
        )
        if rows.metrics["largest_contested"] <= TASK_ROWS:
            return read_stored_tables(accepted)

        large_components = rows.frame.filter(~is_unconstrained & ~is_small)
        links = large_components.filter("not is_bar").select(
            "src", "dst", *_RANK_COLUMNS
        )
        constraints = large_components.filter("is_bar").select("src", "dst")
        accepted.append(store(_find_safe_links(links, constraints, rows.size)))
        clusters = contract(accepted[-1].frame)
        links = contract_edges_by_label(links, clusters)
        constraints = contract_edges_by_label(constraints, clusters)


def _best_allowed_links(links: DataFrame, constraints: DataFrame) -> DataFrame:
    by_pair = links.filter(is_non_loop_edge()).groupBy(canonical_endpoints())
    best_links = by_pair.agg(F.min(struct(_RANK_COLUMNS)).alias("rank")).select(
        "src", "dst", "rank.*"
    )
    return best_links.join(constraints, ["src", "dst"], "left_anti")


def _partition_by_component(links: StoredTable, constraints: DataFrame) -> StoredTable:
    """Tag links and intra-component constraints with their component and per-component counts."""
    labels = contract(links.frame)
    internal_constraints = (
        lookup_endpoints(constraints, labels.frame, table_size=labels.size)
        .filter(col("src_component") == col("dst_component"))
        .selectExpr("src", "dst", "src_component as component", "true as is_bar")
    )
    src_labels = labels.frame.toDF("src", "component")
    labelled_links = lookup(links.frame, src_labels, "src", table_size=labels.size)
    labelled_links = labelled_links.withColumn("is_bar", lit(False))
    rows = store(
        labelled_links.unionByName(internal_constraints, allowMissingColumns=True)
    ).frame
    counts = rows.groupBy("component").agg(
        count("*").alias("n_rows"), count_if("is_bar").alias("n_bars")
    )
    return store(
        lookup(rows, counts, "component", table_size=labels.size),
        largest_contested=zeroifnull(F.max(when(col("n_bars") > 0, col("n_rows")))),
    )


def _find_safe_links(links: DataFrame, constraints: DataFrame, size: int) -> DataFrame:
    """Return each node's best link if no earlier link can block it.

    A node is a singleton until its best link is processed. The link is therefore accepted if its
    other endpoint is also still a singleton, or if all of the node's cannot-link neighbours are.
    The top-ranked link always qualifies.
    """
    arcs = links.select(explode_both_directions(), struct(_RANK_COLUMNS).alias("rank"))
    best_links = (
        arcs.groupBy("src")
        .agg(min_by("dst", "rank"), F.min("rank"))
        .toDF(*arcs.columns)
    )
    best_ranks = best_links.select(
        col("src").alias("dst"), col("rank").alias("first_move")
    )
    constraints_by_src = lookup(
        symmetrize(constraints), best_ranks, "dst", table_size=size
    ).groupBy("src")
    return (
        lookup(best_links, best_ranks, "dst", table_size=size)
        .join(
            constraints_by_src.agg(F.min("first_move").alias("first_rival")),
            "src",
            "left",
        )
        .filter("rank = first_move or first_rival is null or rank < first_rival")
        .select("src", "dst")
    )


def _accept_in_order(component: pa.Table) -> pa.Table:
    sort_keys = [
        ("is_bar", "descending"),
        *((name, "ascending") for name in _RANK_COLUMNS),
    ]
    ordered = component.sort_by(sort_keys)
    parent = {}
    constraints_by_root = defaultdict(set)
    accepted_indices = []

    def find_root(node):
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    rows = zip(*(ordered[name].to_pylist() for name in ("src", "dst", "is_bar")))
    for index, (src, dst, is_constraint) in enumerate(rows):
        smaller, larger = sorted(
            (find_root(src), find_root(dst)),
            key=lambda node: len(constraints_by_root[node]),
        )
        if is_constraint:
            constraints_by_root[src].add(index)
            constraints_by_root[dst].add(index)
        elif smaller != larger and constraints_by_root[smaller].isdisjoint(
            constraints_by_root[larger]
        ):
            parent[smaller] = larger
            constraints_by_root[larger] |= constraints_by_root.pop(smaller)
            accepted_indices.append(index)
    return ordered.select(["src", "dst"]).take(accepted_indices)
