"""Approximate graph statistics computed from fixed-size sketches."""

import math
from collections import Counter
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from skerry.functions.ends import (
    explode_endpoints,
    has_non_null_endpoints,
    is_non_loop_edge,
)
from skerry.functions.hashing import unit_hash
from skerry.operators.edges import simple_edges, symmetrize
from skerry.plans.buckets import Bucketed, bucketed, is_large
from skerry.plans.joins import lookup
from skerry.plans.scratch import StoredTable, store

# A HyperLogLog sketch with 2**bits registers has a standard error of 1.04 / sqrt(2**bits).
SIZE_SKETCH_BITS = 16
REACH_SKETCH_BITS = 10

SAMPLES_PER_HUB_REACH = 1024
"""With ``n`` nodes counted exactly, the rest are sampled at this value / ``n`` (1.6% error)."""

# A frequent-items sketch with k counters overcounts by at most 3.5 / k of all items.
_COUNTERS_PER_HUB = 16

_SKETCHES_PER_MERGE = 500


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row estimating distinct ``n_nodes`` and ``n_edges`` to about 0.4%, in one scan."""
    max_id = greatest("src", "dst")
    min_id = least("src", "dst")

    def build_sketch(*columns: Column) -> Column:
        return hll_sketch_agg(xxhash64(*columns), SIZE_SKETCH_BITS)

    sketches = {
        "n_nodes": hll_union(build_sketch(max_id), build_sketch(min_id)),
        "n_edges": build_sketch(max_id, min_id),
    }
    partial_sketches = _group_by_partition(edges.filter(is_non_loop_edge())).agg(
        *(sketch.alias(name) for name, sketch in sketches.items())
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketches
    )
    return partial_sketches.agg(*estimates)


def approx_hubs(edges: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(node, n_ends)`` for all nodes with at least ``min_share`` of the edge endpoints.

    Runs in one scan. Nodes with under half that share are never reported. ``n_ends`` includes
    duplicates and overcounts by at most a quarter of ``min_share`` times the total endpoint count.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    max_hubs = math.ceil(2 / min_share)
    counters = math.ceil(_COUNTERS_PER_HUB / min_share)
    partial_sketches = _group_by_partition(
        edges.filter(has_non_null_endpoints()).select(explode_endpoints())
    ).agg(
        expr(f"approx_top_k_accumulate(node, {counters})").alias("sketch"),
        count("*").alias("ends"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no row.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"),
        F.sum("ends").alias("ends"),
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {max_hubs})"))
    candidates = merged.select(frequent_items.alias("node", "n_ends"), "ends")
    return candidates.filter(col("n_ends") >= 0.75 * min_share * col("ends")).drop(
        "ends"
    )


def approx_reach(edges: DataFrame, hops: int = 3) -> DataFrame:
    """Return ``(node, reach)``: the node count within ``hops``, including itself, to about 3%.

    Each node keeps a sketch of its reachable nodes and merges in its neighbours' sketches once per
    hop. The cost scales with the edge count, however many nodes are reachable through a hub.

    Around the largest hub of a large graph, this would send the same full sketch along most edges.
    Instead, nodes reachable through that hub are counted exactly, once per distance from the hub,
    and the sketches hold only a sample of the remaining reachable nodes.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    links = symmetrize(edges.filter(is_non_loop_edge()))
    if not is_large(n_links := links.count()):
        return _reach_by_sketches(symmetrize(store(simple_edges(edges)).frame), hops)
    arcs = bucketed(links, "src", n_links, merge=lambda df: df.distinct())
    degrees = store(arcs.frame.groupBy("src").count(), most=F.max("count"))
    if degrees.metrics["most"] <= SAMPLES_PER_HUB_REACH:
        return _reach_by_sketches(arcs.frame, hops)
    return _reach_around_hub(arcs, degrees, hops).toDF("node", "reach")


def _reach_by_sketches(arcs: DataFrame, hops: int) -> DataFrame:
    sketches = _build_neighborhood_sketches(arcs)
    for _ in range(hops - 1):
        stored_sketches = store(sketches)
        messages = lookup(
            arcs, stored_sketches.frame, "src", table_size=stored_sketches.size
        )
        sketches = _merge_sketches(
            messages.select(col("dst").alias("src"), "sketch").unionByName(
                stored_sketches.frame
            )
        )
    return sketches.select("src", hll_sketch_estimate("sketch")).toDF("node", "reach")


def _reach_around_hub(arcs: Bucketed, degrees: StoredTable, hops: int) -> DataFrame:
    distances = _distances_from_hub(arcs, degrees, hops)
    counts_by_distance = Counter(
        dict(distances.frame.groupBy("distance").count().collect())
    )
    distance = col("distance")
    estimate = zeroifnull(hll_sketch_estimate("sketch"))

    def filter_nodes(condition: Column) -> StoredTable:
        return replace(distances, frame=distances.frame.filter(condition).select("src"))

    results = [
        _build_reach_sketches(arcs, filter_nodes(distance >= hops), hops).select(
            "src", estimate
        )
    ]
    for hub_distance in range(hops):
        targets, remaining_hops = (
            filter_nodes(distance == hub_distance),
            hops - hub_distance,
        )
        reach_via_hub = sum(
            counts_by_distance[depth] for depth in range(remaining_hops + 1)
        )
        if not hub_distance:
            results.append(
                targets.frame.select("src", lit(reach_via_hub).cast("bigint"))
            )
            continue
        sample_rate = min(1.0, SAMPLES_PER_HUB_REACH / reach_via_hub)
        sampled = filter_nodes(
            (distance > remaining_hops) & (unit_hash("src", seed="reach") < sample_rate)
        )
        sketches = _build_neighborhood_sketches(
            sampled.frame.withColumn("dst", col("src"))
        )
        for _ in range(hops - 1):
            sketches = _propagate_sketches(arcs, store(sketches))
        sketches = _gather_neighbor_sketches(arcs, targets, store(sketches))
        reach = reach_via_hub + F.round(estimate / sample_rate).cast("bigint")
        results.append(targets.frame.join(sketches, "src", "left").select("src", reach))
    return reduce(DataFrame.union, results)


def _distances_from_hub(arcs: Bucketed, degrees: StoredTable, hops: int) -> StoredTable:
    """Return ``(src, distance)`` from the largest hub for every node, capped at ``hops + 1``."""
    hub = degrees.frame.orderBy(desc("count"), "src").limit(1)
    distances = store(hub.select("src", lit(0).alias("distance")))
    for hop in range(1, hops + 1):
        frontier = replace(
            distances, frame=distances.frame.filter(col("distance") == hop - 1)
        )
        candidates = distances.frame.union(
            _arcs_from(arcs, frontier).select("dst", lit(hop))
        )
        if hop == hops:
            candidates = candidates.union(degrees.frame.select("src", lit(hops + 1)))
        previous_distances = distances
        distances = store(
            candidates.groupBy("src").agg(F.min("distance").alias("distance"))
        )
        previous_distances.discard()
    return distances


def _build_reach_sketches(arcs: Bucketed, targets: StoredTable, hops: int) -> DataFrame:
    """Build a sketch of all nodes within ``hops`` of each node in ``targets``."""
    if hops == 1:
        return _build_neighborhood_sketches(_arcs_from(arcs, targets))
    neighborhood = store(
        _arcs_from(arcs, targets).select(explode_endpoints()).toDF("src").distinct()
    )
    return _gather_neighbor_sketches(
        arcs, targets, store(_build_reach_sketches(arcs, neighborhood, hops - 1))
    )


def _arcs_from(arcs: Bucketed, nodes: StoredTable) -> DataFrame:
    return arcs.lookup(nodes.frame, table_size=nodes.size)


def _build_neighborhood_sketches(arcs: DataFrame) -> DataFrame:
    neighborhoods = arcs.select("src", explode_endpoints()).groupBy("src")
    return neighborhoods.agg(
        hll_sketch_agg(xxhash64("node"), REACH_SKETCH_BITS).alias("sketch")
    )


def _propagate_sketches(arcs: Bucketed, sketches: StoredTable) -> DataFrame:
    """Extend the sketches by one hop by sending each to all of its node's neighbours."""
    return _merge_sketches(
        sketches.frame.union(_arcs_from(arcs, sketches).select("dst", "sketch"))
    )


def _gather_neighbor_sketches(
    arcs: Bucketed, targets: StoredTable, sketches: StoredTable
) -> DataFrame:
    """Extend by one hop for ``targets`` only. Their neighbours' sketches subsume their own."""
    dst_sketches = sketches.frame.toDF("dst", "sketch")
    return _merge_sketches(
        lookup(_arcs_from(arcs, targets), dst_sketches, "dst", table_size=sketches.size)
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("src").agg(hll_union_agg("sketch").alias("sketch"))


def _group_by_partition(df: DataFrame) -> GroupedData:
    """Group rows by partition id range, so no single task merges every partition's sketch."""
    return df.groupBy(floor(spark_partition_id() / _SKETCHES_PER_MERGE))
