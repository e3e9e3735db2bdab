"""Maximum spanning forests and bridge detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    bitwise_not,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
    zeroifnull,
)

from skerry.functions.ends import (
    explode_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from skerry.operators.contraction import contract
from skerry.operators.incremental import contract_edges_by_label
from skerry.operators.pointers import aggregate_subtrees
from skerry.operators.traversal import paths_to_root
from skerry.plans.scratch import read_stored_tables, store

_SIGNATURE_COLUMNS = ("signature_high", "signature_low")


def maximum_spanning_forest(pairs: DataFrame) -> DataFrame:
    """Return the maximum spanning forest as ``(pair_id, src, dst, score)`` rows.

    This is the smallest set of rows that preserves the components at any score threshold. Edges are
    ranked by descending score, then ascending ``pair_id``. In each round of Boruvka's algorithm,
    every tree selects its best edge to another tree and the joined trees are contracted, which at
    least halves their number.
    """
    scored = pairs.filter(col("score").isNotNull()).select(
        "pair_id", "src", "dst", "score"
    )
    candidates = store(_deduplicate_by_best_score(scored))
    selected_edges = []
    while candidates.rows or not selected_edges:
        endpoints = candidates.frame.select("*", explode_endpoints())
        selected_edges.append(
            store(
                endpoints.groupBy("node")
                .agg(_best_pair_agg("src", "dst"))
                .select("best.*")
            )
        )
        trees = contract(selected_edges[-1].frame)
        previous_candidates = candidates
        candidates = store(
            _deduplicate_by_best_score(
                contract_edges_by_label(previous_candidates.frame, trees)
            )
        )
        previous_candidates.discard()
        trees.discard()
    return scored.join(read_stored_tables(selected_edges), "pair_id", "left_semi")


def find_bridges(edges: DataFrame) -> DataFrame:
    """Return the edges of a simple graph (``src > dst``) on no cycle, with their ``component``.

    Each edge outside a spanning tree assigns a 128-bit signature to both endpoints. In the XOR over
    a subtree, internal edges cancel out and only edges leaving it remain. The subtree's parent edge
    is therefore a bridge if that XOR is zero; the false positive probability is 2**-128.
    """
    edges = store(edges).frame
    tree = paths_to_root(edges).withColumnRenamed("next_node", "ahead")
    tree_edges = tree.dropna().withColumns(
        {"src": greatest("node", "ahead"), "dst": least("node", "ahead")}
    )
    signature = (
        xxhash64(lit(name), "src", "dst").alias(name) for name in _SIGNATURE_COLUMNS
    )
    endpoint_signatures = edges.join(tree_edges, ["src", "dst"], "left_anti").select(
        explode_endpoints(), *signature
    )
    subtrees = aggregate_subtrees(
        tree, endpoint_signatures, dict.fromkeys(_SIGNATURE_COLUMNS, bit_xor)
    )
    high, low = map(zeroifnull, _SIGNATURE_COLUMNS)
    bridges = tree_edges.join(
        subtrees.filter((high == 0) & (low == 0)), "node", "left_semi"
    )
    return edges.join(bridges.select("src", "dst", "component"), ["src", "dst"])


def _best_pair_agg(*extra_columns: str) -> Column:
    # Bitwise NOT reverses the id order, so score ties are broken by the lowest pair_id.
    sort_key = struct("score", bitwise_not("pair_id"))
    return max_by(struct("pair_id", "score", *extra_columns), sort_key).alias("best")


def _deduplicate_by_best_score(pairs: DataFrame) -> DataFrame:
    best_pairs = (
        pairs.filter(is_non_loop_edge())
        .groupBy(canonical_endpoints())
        .agg(_best_pair_agg())
    )
    return best_pairs.select("src", "dst", "best.*")
