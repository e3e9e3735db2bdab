"""Strongly connected components (SCCs): maximal sets of mutually reachable nodes.

Nodes are ranked with high-degree nodes first. Each pass computes the minimum rank among each node's
ancestors and among its descendants. If the two match, the node is in that rank's SCC. A link whose
endpoints have different rank pairs cannot be on a cycle and is dropped, splitting the remaining
graph into subgraphs that the next pass processes together. Any resulting dangling chains and trees
are trimmed entirely, regardless of depth.

A pass propagates ranks along every link several times. For large graphs, the SCC of a high-degree
pivot, usually the giant component, is therefore removed first, using a forward and a backward
breadth-first search that traverse each link once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    stack,
    when,
    xxhash64,
)

from skerry.functions.ends import has_non_null_endpoints, is_non_loop_edge
from skerry.functions.hashing import unit_hash
from skerry.operators.contraction import contract
from skerry.operators.edges import distinct_links
from skerry.operators.traversal import breadth_first_search
from skerry.plans.buckets import Bucketed, bucketed, is_large
from skerry.plans.joins import fits_broadcast, lookup, lookup_endpoints
from skerry.plans.scratch import StoredTable, read_stored_tables, store

PIVOT_PROBE_LINKS = 1_000_000
"""Approximate number of links sampled to select the pivot. Any pivot gives a correct result."""


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)``: the minimum id in each node's SCC (its own if on no cycle)."""
    links = links.filter(is_non_loop_edge()).select("src", "dst")
    n_links = links.count()
    if not is_large(n_links):
        return _label_iteratively(links)
    pivot_scc = _find_pivot_component(_select_pivot(links, n_links), links)
    remaining_links = store(_collapse_component(links, pivot_scc))
    boundary_nodes = remaining_links.frame.filter(~has_non_null_endpoints()).select(
        coalesce("src", "dst").alias("node")
    )
    remaining_labels = boundary_nodes.distinct().join(
        _label_iteratively(remaining_links.frame), "node", "full"
    )
    pivot_label = broadcast(pivot_scc.frame.agg(F.min("node").alias("component")))
    return pivot_scc.frame.crossJoin(pivot_label).unionByName(
        remaining_labels.withColumn("component", coalesce("component", "node"))
    )


def _select_pivot(links: DataFrame, n_links: int) -> DataFrame:
    """Select one ``node`` with high in-degree and out-degree from a sample of the links."""
    sample = links.filter(
        unit_hash("src", "dst", seed="pivot") < PIVOT_PROBE_LINKS / n_links
    )
    return store(
        _min_in_out_degree(sample).orderBy(desc("through"), "node").limit(1)
    ).frame


def _find_pivot_component(pivot: DataFrame, links: DataFrame) -> StoredTable:
    """Return the pivot's SCC: the intersection of its descendants and ancestors."""
    descendants = breadth_first_search(links, pivot).select("node")
    ancestors = breadth_first_search(
        links.select("dst", "src").toDF("src", "dst"), pivot
    ).select("node")
    return store(descendants.join(ancestors, "node", "left_semi"))


def _collapse_component(links: DataFrame, component: StoredTable) -> DataFrame:
    """Set endpoints in ``component`` to null, drop its internal links and deduplicate the rest."""
    masked = links
    for endpoint in ("src", "dst"):
        members = component.frame.select(
            col("node").alias(endpoint), lit(True).alias("is_member")
        )
        masked = lookup(
            masked,
            members,
            endpoint,
            "left",
            table_size=component.size,
            skewed_like=links,
        )
        masked = masked.withColumn(
            endpoint, when(col("is_member").isNull(), col(endpoint))
        )
        masked = masked.select("src", "dst")
    return masked.dropna("all").distinct()


def _label_iteratively(links: DataFrame) -> DataFrame:
    graph = store(distinct_links(links))
    ranks = store(_rank_nodes(graph.frame))
    internal_nodes = ranks.frame.filter("has_both_ways").select("node", "rank")
    ranked_links = lookup_endpoints(graph.frame, internal_nodes, table_size=ranks.size)
    arcs = store(ranked_links.select("src_rank", "dst_rank").toDF("src", "dst"))
    graph.discard()

    pass_results = []
    while arcs.rows or not pass_results:
        min_ranks = _marks(arcs)
        pass_results.append(min_ranks)
        previous = arcs
        arcs = _trim_dead_ends(store(_filter_unresolved_arcs(arcs.frame, min_ranks)))
        previous.discard()

    resolved = read_stored_tables(pass_results).filter(col("behind") == col("ahead"))
    assignments = ranks.frame.join(
        resolved.withColumnRenamed("node", "rank"), "rank", "left"
    )
    members = store(
        assignments.select("node", coalesce("ahead", "rank").alias("group"))
    )
    for table in (ranks, arcs, *pass_results):
        table.discard()
    component_ids = members.frame.groupBy("group").agg(F.min("node").alias("component"))
    return lookup(members.frame, component_ids, "group", table_size=members.size).drop(
        "group"
    )


def _rank_nodes(links: DataFrame) -> DataFrame:
    """Return ``(node, rank, has_both_ways)`` with unique, even ranks.

    Ranking nodes with high in- and out-degree first finds the giant component in the first pass.
    Ties between similar degrees are broken by hash, so long chains split randomly, not at one end.
    """
    degrees = _min_in_out_degree(links)
    log_degree = floor(log2(col("through") + 1))
    return degrees.orderBy(log_degree.desc(), xxhash64("node"), "node").select(
        "node",
        (2 * monotonically_increasing_id()).alias("rank"),
        (col("through") > 0).alias("has_both_ways"),
    )


def _min_in_out_degree(links: DataFrame) -> DataFrame:
    """Return ``(node, through)``: the minimum of each node's in-degree and out-degree."""
    endpoints = links.select(posexplode(array("src", "dst")).alias("is_target", "node"))
    in_degree = F.sum("is_target")
    out_degree = F.sum(1 - col("is_target"))
    return endpoints.groupBy("node").agg(least(in_degree, out_degree).alias("through"))


def _with_reversed_copy(arcs: DataFrame) -> DataFrame:
    """Add a reversed copy of the graph with odd node ids, so one job covers both directions."""
    src, dst = col("src"), col("dst")
    return arcs.select(stack(lit(2), src, dst, dst + 1, src + 1).alias("src", "dst"))


def _original_node_id(id_col: str) -> Column:
    return col(id_col).bitwiseAND(~1)


def _marks(arcs: StoredTable) -> StoredTable:
    """Return the minimum ancestor and descendant ranks as ``(node, behind, ahead)``.

    Only nodes with both incoming and outgoing arcs are included.
    """
    combined_arcs = bucketed(_with_reversed_copy(arcs.frame), "src", 2 * arcs.rows)
    min_ancestors = _find_min_ancestors(combined_arcs)
    combined_arcs.discard()
    is_reversed = col("node") != _original_node_id("node")
    by_node = min_ancestors.frame.groupBy(_original_node_id("node").alias("node")).agg(
        F.min(when(~is_reversed, col("best"))).alias("behind"),
        F.min(when(is_reversed, _original_node_id("best"))).alias("ahead"),
    )
    min_ranks = store(by_node.dropna())
    min_ancestors.discard()
    return min_ranks


def _find_min_ancestors(arcs: Bucketed) -> StoredTable:
    """Label each destination node with ``best``, the minimum id among itself and its ancestors.

    Besides propagating its label along its arcs, each node adopts the label of its ``best`` node.
    This pointer jumping traverses a long chain in far fewer iterations than it has links.
    """
    min_predecessors = arcs.frame.groupBy("dst").agg(F.min("src").alias("offer"))
    state = _store_min_labels(
        min_predecessors.selectExpr("dst AS node", "dst AS best", "offer"), arcs
    )
    while state.metrics["changes"]:
        frontier = (
            state.frame.filter("changed").select("node", "best").toDF("src", "offer")
        )
        frontier_size = state.size * state.metrics["changes"] // state.rows
        messages = (
            arcs.lookup(frontier, table_size=frontier_size).groupBy("dst").min("offer")
        )
        jumps = _store_pointer_jumps(state)
        candidates = (
            lookup(
                state.frame.drop("changed"),
                jumps.frame,
                "best",
                "left",
                table_size=jumps.size,
            )
            .join(messages.toDF("node", "passed"), "node", "left")
            .withColumn("offer", least("passed", "jump"))
        )
        previous = state
        state = _store_min_labels(candidates, arcs)
        previous.discard()
        jumps.discard()
    return state


def _store_pointer_jumps(state: StoredTable) -> StoredTable:
    """Return a ``(best, jump)`` lookup table for nodes whose label is less than their own id.

    If the state is too large to broadcast, keep only ids still used as labels; few remain for long.
    """
    jumps = (
        state.frame.filter("best < node").select("node", "best").toDF("best", "jump")
    )
    if fits_broadcast(state.size):
        return StoredTable(jumps, state.rows, state.size)
    return store(jumps.join(state.frame.select("best").distinct(), "best"))


def _store_min_labels(candidates: DataFrame, arcs: Bucketed) -> StoredTable:
    current, candidate = col("best"), col("offer")
    min_label = least(current, candidate).alias("best")
    changed = (candidate < current).alias("changed")
    labels = candidates.select("node", min_label, changed)
    return arcs.store_beside(labels, "node", changes=count_if("changed"))


def _filter_unresolved_arcs(arcs: DataFrame, min_ranks: StoredTable) -> DataFrame:
    unresolved = min_ranks.frame.filter(col("behind") != col("ahead"))
    return (
        lookup_endpoints(arcs, unresolved, table_size=min_ranks.size)
        .filter(col("src_behind") == col("dst_behind"))
        .filter(col("src_ahead") == col("dst_ahead"))
        .select("src", "dst")
    )


def _trim_dead_ends(arcs: StoredTable) -> StoredTable:
    """Drop nodes whose only backward path ends at a source or only forward path ends at a sink."""
    if not arcs.rows:
        return arcs
    in_degrees = (
        _with_reversed_copy(arcs.frame)
        .groupBy("dst")
        .agg(count("*").alias("ways_in"), F.min("src").alias("src"))
    )
    trees = contract(in_degrees.filter(col("ways_in") == 1))
    sources = trees.frame.join(in_degrees, col("node") == col("dst"), "left_anti")
    dangling = lookup(
        trees.frame, sources.select("component"), "component", table_size=trees.size
    )
    dropped_nodes = (
        dangling.select(_original_node_id("node"), lit(True))
        .toDF("node", "dropped")
        .distinct()
    )
    flagged_arcs = lookup_endpoints(
        arcs.frame, dropped_nodes, "left", table_size=trees.size
    )
    remaining_arcs = flagged_arcs.filter(
        col("src_dropped").isNull() & col("dst_dropped").isNull()
    )
    trimmed = store(remaining_arcs.select("src", "dst"))
    arcs.discard()
    trees.discard()
    return trimmed
