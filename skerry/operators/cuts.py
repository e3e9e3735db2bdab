"""Articulation points: nodes whose removal disconnects a component (Tarjan and Vishkin 1985).

Each node represents the edge to its parent in a spanning tree. Tree edges on a common cycle are
linked in an auxiliary graph, whose components are the biconnected blocks of the original graph.
When a node is removed, its child subtrees stay connected within each block, and those in the node's
own block stay connected to the rest of the component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, stack

from skerry.operators.contraction import contract
from skerry.operators.edges import simple_edges
from skerry.operators.pointers import follow_pointers, aggregate_subtrees
from skerry.operators.traversal import paths_to_root
from skerry.plans.joins import lookup, lookup_endpoints
from skerry.plans.scratch import StoredTable, store
from skerry.plans.totals import with_exclusive_prefix_sum


def find_articulation_points(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, n_pieces, n_cut_off)`` for each articulation point.

    Removing the node splits its component into ``n_pieces`` components, with ``n_cut_off`` nodes
    outside the largest one.
    """
    graph = store(simple_edges(edges))
    tree = _build_preorder_tree(graph.frame)
    blocks = contract(_link_tree_edges_by_cycle(graph.frame, tree)).frame.toDF(
        "node", "block"
    )
    tree_with_blocks = tree.frame.join(blocks, "node", "left")
    tree_with_blocks = store(
        tree_with_blocks.withColumn("block", coalesce("block", "node"))
    )
    split_stats = (
        _with_parent(tree_with_blocks, "block")
        .filter(col("block") != col("parent_block"))
        .groupBy("ahead", "component", "block")
        .agg(F.sum("size").alias("size"))
        .groupBy("ahead", "component")
        .agg(count("*"), F.sum("size"), F.max("size"))
        .toDF("node", "component", "n", "hanging", "largest")
    )
    roots = tree.frame.filter(col("ahead").isNull())
    other_node_counts = roots.select("component", (col("size") - 1).alias("others"))
    n_remaining = col("others") - col("hanging")
    return (
        lookup(
            split_stats,
            other_node_counts,
            "component",
            table_size=tree.size,
            skewed_like=tree.frame,
        )
        .withColumn("n_pieces", col("n") + (n_remaining > 0).cast("int"))
        .withColumn("n_cut_off", col("others") - greatest("largest", n_remaining))
        .filter(col("n_pieces") > 1)
        .select("node", "component", "n_pieces", "n_cut_off")
    )


def _build_preorder_tree(graph: DataFrame) -> StoredTable:
    """Build a spanning forest as ``(node, component, ahead, size, number)``.

    ``number`` is the preorder index, so each subtree spans a contiguous range starting at its root.
    """
    paths = paths_to_root(graph).select(
        "node", "component", col("next_node").alias("ahead")
    )
    subtree_sizes = aggregate_subtrees(
        paths, paths.withColumn("size", lit(1)), {"size": F.sum}
    )
    tree = store(paths.join(subtree_sizes, "node")).frame
    preorder = follow_pointers(
        with_exclusive_prefix_sum(tree, "ahead", "node", col("size")), col("before") + 1
    )
    preorder = preorder.frame.select("node", col("distance").alias("number"))
    return store(tree.join(preorder, "node"))


def _link_tree_edges_by_cycle(graph: DataFrame, tree: StoredTable) -> DataFrame:
    """Link tree edges that share a cycle. Relies on a breadth-first tree having no back edges."""
    edges = lookup_endpoints(
        graph, tree.frame.select("node", "ahead", "number"), table_size=tree.size
    )
    is_tree_edge = col("src_ahead").eqNullSafe(edges.dst) | col("dst_ahead").eqNullSafe(
        edges.src
    )
    cross_edges = store(
        edges.filter(~is_tree_edge).select("src", "dst", "src_number", "dst_number")
    ).frame

    neighbor_preorder = stack(lit(2), "src", "dst_number", "dst", "src_number").alias(
        "node", "low"
    )
    neighbor_preorder = cross_edges.select(neighbor_preorder).withColumn(
        "high", col("low")
    )
    subtree_bounds = aggregate_subtrees(
        tree.frame, neighbor_preorder, {"low": F.min, "high": F.max}
    )
    parent_start = col("parent_number")
    parent_end = col("parent_number") + col("parent_size")
    linked_to_parent = (
        _with_parent(tree, "number", "size")
        .join(subtree_bounds, "node")
        .filter((col("low") < parent_start) | (col("high") >= parent_end))
    )
    return cross_edges.select("src", "dst").union(
        linked_to_parent.select("node", "ahead")
    )


def _with_parent(tree: StoredTable, *columns: str) -> DataFrame:
    """Return non-root nodes with their parent's ``columns`` joined as ``parent_<column>``."""
    parent_columns = (col(name).alias(f"parent_{name}") for name in columns)
    parents = tree.frame.select(col("node").alias("ahead"), *parent_columns)
    return lookup(tree.frame, parents, "ahead", table_size=tree.size)
