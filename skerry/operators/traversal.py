"""Multi-source breadth-first search with no depth limit.

Each step joins the frontier to its outgoing links. A search still running after ``SHORTCUTS_AFTER``
steps has reached long chains, such as paginated listings. It then adds shortcuts spanning
2, 4, 8, ... links, so a chain of length n is traversed in about log(n) steps.

The links of a large graph are bucketed by source once, so each step shuffles only the candidate
routes from the frontier.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skerry.functions.ends import is_non_loop_edge
from skerry.operators.contraction import contract
from skerry.operators.edges import symmetrize
from skerry.operators.shortcuts import add_shortcuts
from skerry.plans.buckets import Bucketed, bucketed, is_large
from skerry.plans.joins import broadcast_if_small, lookup
from skerry.plans.scratch import StoredTable, read_stored_tables, store

SHORTCUTS_AFTER = 24
"""Steps after which shortcuts are worth building. Searches without long chains end much earlier."""

STEPS_PER_PRUNING = 4
"""Steps between pruning passes, which drop links into settled nodes to keep later steps small."""

ARCS_PER_CHECKED_ROUTE = 4
"""Cost ratio used to defer pruning a large graph until route checks have cost about as much."""


def hop_distances(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, hops, start_node)`` for each node reachable over directed ``links``.

    ``start_nodes`` has a ``node`` column. ``start_node`` is the nearest of those nodes, with ties
    broken by the smallest id.
    """
    routes = breadth_first_search(links, start_nodes)
    return routes.select("node", "hops", col("origin").alias("start_node"))


def paths_to_root(edges: DataFrame) -> DataFrame:
    """Return each node's shortest path to its root as ``(node, component, hops, next_node)``.

    Paths follow the original edges. ``next_node`` is the smallest neighbour that is one hop nearer
    the root, and null for a root.
    """
    roots = contract(edges).frame.filter(col("node") == col("component"))
    routes = breadth_first_search(symmetrize(edges), roots)
    renamed = routes.withColumnsRenamed({"origin": "component", "via": "next_node"})
    return renamed.select("node", "component", "hops", "next_node")


def breadth_first_search(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin, via)`` for each node reachable over directed ``links``.

    Each node gets the route with the fewest ``hops``, with ties broken by the smallest start node
    (``origin``), then the smallest predecessor (``via``). The links may contain duplicates. They
    are read several times, so materialize them first if they are expensive to compute.
    """
    id_type = links.schema["src"].dataType
    links = links.filter(is_non_loop_edge()).select("src", "dst")
    arcs = bucketed(links, "src", links.count(), merge=lambda df: df.distinct())
    origins = start_nodes.select(col("node").cast(id_type)).dropna().distinct()
    frontier = _store_routes(
        origins.withColumn("hops", lit(0).cast("bigint"))
        .withColumn("origin", col("node"))
        .withColumn("via", lit(None).cast(id_type))
    )
    frontiers, open_routes, n_checked = [frontier], [frontier], 0
    for step in count(1):
        frontier = _advance(frontier, arcs, open_routes)
        if not frontier.rows:
            break
        frontiers.append(frontier)
        open_routes.append(frontier)
        n_checked += sum(routes.rows for routes in open_routes)
        if _is_pruning_due(arcs, step, n_checked):
            arcs, open_routes = _prune_settled_nodes(
                arcs, open_routes, frontier.metrics["nearest"]
            )
            n_checked = 0
        if step % SHORTCUTS_AFTER == 0:
            old_arcs = arcs
            arcs = _bucket_by_source(add_shortcuts(store(_links_to_arcs(arcs.frame))))
            old_arcs.discard()
    arcs.discard()
    routes = read_stored_tables(frontiers)
    return _select_shortest_routes(routes) if step > SHORTCUTS_AFTER else routes


def _links_to_arcs(links: DataFrame) -> DataFrame:
    """Add ``length`` and ``via`` if missing; they are only stored once shortcuts exist."""
    if "length" in links.columns:
        return links
    return links.withColumns({"length": lit(1).cast("bigint"), "via": col("src")})


def _bucket_by_source(arcs: StoredTable) -> Bucketed:
    if not is_large(arcs.rows):
        return Bucketed("src", [arcs])
    bucketed_arcs = bucketed(arcs.frame, "src", arcs.rows)
    arcs.discard()
    return bucketed_arcs


def _is_pruning_due(arcs: Bucketed, step: int, n_checked: int) -> bool:
    if not arcs.n_buckets:
        return step % STEPS_PER_PRUNING == 0
    return (
        n_checked * ARCS_PER_CHECKED_ROUTE >= arcs.rows or step % SHORTCUTS_AFTER == 0
    )


def _advance(
    frontier: StoredTable, arcs: Bucketed, open_routes: list[StoredTable]
) -> StoredTable:
    """Extend the frontier's routes by one arc, and keep those that improve on all known routes."""
    sources = frontier.frame.select(col("node").alias("src"), "hops", "origin")
    candidates = _links_to_arcs(arcs.lookup(sources, table_size=frontier.size)).select(
        col("dst").alias("node"),
        (col("hops") + col("length")).alias("hops"),
        "origin",
        "via",
    )
    if not open_routes:
        return _store_routes(_select_shortest_routes(candidates))
    known_routes = (
        read_stored_tables(open_routes)
        .select("node", _route_struct())
        .toDF("known", "route")
    )
    known_routes = broadcast_if_small(
        known_routes, sum(routes.size for routes in open_routes)
    )
    is_dominated = (col("node") == col("known")) & (col("route") <= _route_struct())
    return _store_routes(
        _select_shortest_routes(candidates).join(
            known_routes, is_dominated, "left_anti"
        )
    )


def _prune_settled_nodes(
    arcs: Bucketed, open_routes: list[StoredTable], nearest: int
) -> tuple[Bucketed, list[StoredTable]]:
    """Drop the arcs into settled nodes, and stop checking candidates against their routes.

    ``nearest`` is the frontier's minimum hop count. All later routes are longer, so nodes within
    that distance are settled. If the arcs are bucketed, those from already expanded nodes are
    dropped first, because that does not shuffle the arcs.
    """
    known_routes = read_stored_tables(open_routes)
    size = sum(routes.size for routes in open_routes)
    candidate_arcs = arcs.frame
    if arcs.n_buckets:
        expanded = known_routes.filter(col("hops") < nearest).select("node", lit(True))
        candidate_arcs = arcs.lookup(
            expanded.toDF("src", "passed"), "left", table_size=size
        )
        candidate_arcs = candidate_arcs.filter(col("passed").isNull())
    settled = known_routes.filter(col("hops") <= nearest).select("node", lit(True))
    flagged_arcs = lookup(
        candidate_arcs, settled.toDF("dst", "settled"), "dst", "left", table_size=size
    )
    remaining_arcs = store(
        flagged_arcs.filter(col("settled").isNull()).select(arcs.frame.columns)
    )
    arcs.discard()
    remaining_routes = [
        routes for routes in open_routes if routes.metrics["farthest"] > nearest
    ]
    return _bucket_by_source(remaining_arcs), remaining_routes


def _route_struct() -> Column:
    return struct("hops", "origin", "via")


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    return (
        routes.groupBy("node")
        .agg(F.min(_route_struct()).alias("best"))
        .select("node", "best.*")
    )


def _store_routes(routes: DataFrame) -> StoredTable:
    return store(routes, nearest=F.min("hops"), farthest=F.max("hops"))
