"""Bow-tie decomposition of a directed graph (Broder et al. 2000)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit, when

from skerry.operators.contraction import contract
from skerry.operators.edges import distinct_links
from skerry.operators.reports import rank_components
from skerry.operators.strong import strongly_connected_components
from skerry.operators.traversal import breadth_first_search
from skerry.plans.joins import lookup_endpoints
from skerry.plans.scratch import store


def bow_tie(links: DataFrame) -> DataFrame:
    """Return ``(node, region)`` with the largest SCC as the core, breaking ties by component id.

    Each node gets the first matching region: ``core``, ``in`` (reaches the core), ``out``
    (reachable from the core), ``tube`` (reachable from ``in`` and reaches ``out``), ``tendril``
    (only one of those two), ``attached`` (weakly connected to the core) or ``apart``.
    """
    graph = store(distinct_links(links)).frame
    scc_labels = strongly_connected_components(graph)
    wcc_labels = contract(graph).frame
    core_id = broadcast(
        store(rank_components(scc_labels).limit(1).select("component")).frame
    )
    core = store(
        scc_labels.join(core_id, "component").select("node", lit(True).alias("is_core"))
    )
    core_wcc_id = wcc_labels.join(core_id.toDF("node"), "node").select("component")

    # Searches start from the core's neighbours, so they can skip edges into or out of the core.
    flagged_edges = lookup_endpoints(graph, core.frame, "left", table_size=core.size)
    flagged_edges = store(
        flagged_edges.filter("src_is_core is null or dst_is_core is null")
    ).frame
    forward_edges = flagged_edges.filter(
        "src_is_core is null and dst_is_core is null"
    ).select("src", "dst")
    reverse_edges = forward_edges.select("dst", "src").toDF("src", "dst")
    in_nodes = breadth_first_search(
        reverse_edges,
        flagged_edges.filter("dst_is_core").select(col("src").alias("node")),
    )
    out_nodes = breadth_first_search(
        forward_edges,
        flagged_edges.filter("src_is_core").select(col("dst").alias("node")),
    )
    nodes_by_tag = {
        "core": core.frame,
        "in": in_nodes,
        "out": out_nodes,
        "after_in": breadth_first_search(forward_edges, in_nodes),
        "before_out": breadth_first_search(reverse_edges, out_nodes),
        "attached": wcc_labels.join(broadcast(core_wcc_id), "component"),
        "any": wcc_labels,
    }
    tagged_dfs = (
        nodes.select("node", lit(tag).alias("tag"))
        for tag, nodes in nodes_by_tag.items()
    )
    has_tag = {tag: bool_or(col("tag") == tag) for tag in nodes_by_tag}
    region = (
        when(has_tag["core"], "core")
        .when(has_tag["in"], "in")
        .when(has_tag["out"], "out")
        .when(has_tag["after_in"] & has_tag["before_out"], "tube")
        .when(has_tag["after_in"] | has_tag["before_out"], "tendril")
        .when(has_tag["attached"], "attached")
        .otherwise("apart")
    )
    return (
        reduce(DataFrame.union, tagged_dfs).groupBy("node").agg(region.alias("region"))
    )
