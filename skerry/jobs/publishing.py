"""Write graph tables that are merged or sharded by connected component."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when, zeroifnull

from skerry.functions.ends import is_non_loop_edge
from skerry.operators.contraction import contract
from skerry.operators.edges import simple_edges
from skerry.operators.labels import label_endpoints, without_roots
from skerry.plans.joins import lookup
from skerry.plans.scratch import scratch_scope, store
from skerry.plans.totals import with_exclusive_prefix_sum
from skerry.sources.sinks import validate_disjoint_paths, replace_table


def merge_nodes(
    links: DataFrame, duplicate_pairs: DataFrame, survivors_path: str, output_path: str
) -> DataFrame:
    """Merge each component of ``duplicate_pairs`` into its smallest id and remap ``links``.

    Writes ``(node, survivor)`` to ``survivors_path`` for every replaced id. Writes the result,
    ``(src, dst, n_rows, n_repointed)``, to ``output_path`` for each directed pair of distinct
    survivors. ``n_rows`` counts the pair's source rows in ``links``, and ``n_repointed`` counts
    those with a remapped endpoint.
    """
    validate_disjoint_paths(links.sparkSession, survivors_path, output_path)
    with scratch_scope(links.sparkSession):
        labels = contract(duplicate_pairs)
        replace_table(
            without_roots(labels.frame).toDF("node", "survivor"), survivors_path
        )
        link_counts = links.filter(is_non_loop_edge()).groupBy("src", "dst").count()
        src = col("src_component")
        dst = col("dst_component")
        remapped_count = when((src != col("src")) | (dst != col("dst")), col("count"))
        merged = (
            label_endpoints(link_counts, labels.frame, labels.size)
            .filter(src != dst)
            .groupBy(src, dst)
            .agg(F.sum("count"), F.sum(zeroifnull(remapped_count)))
        )
        return replace_table(
            merged.toDF("src", "dst", "n_rows", "n_repointed"), output_path
        )


def write_shards(edges: DataFrame, output_path: str, n_shards: int) -> DataFrame:
    """Write the simple graph as ``(src, dst, component, shard)``, partitioned by shard.

    Whole components are assigned round-robin in descending order of edge count. Excluding its
    largest component, a shard therefore has no more edges than the smallest shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    with scratch_scope(edges.sparkSession):
        graph = store(simple_edges(edges)).frame
        labels = contract(graph)
        src_labels = labels.frame.toDF("src", "component")
        labelled_edges = store(
            lookup(graph, src_labels, "src", table_size=labels.size)
        ).frame
        ranked = _rank_by_weight(
            store(
                labelled_edges.groupBy("component").agg(count("*").alias("weight"))
            ).frame
        )
        shard = (col("turn") % n_shards).cast("int").alias("shard")
        assignments = store(ranked.select("component", shard))
        sharded_edges = lookup(
            labelled_edges, assignments.frame, "component", table_size=assignments.size
        )
        result = sharded_edges.select("src", "dst", "component", "shard")
        return replace_table(result, output_path, partition_by=["shard"])


def _rank_by_weight(components: DataFrame) -> DataFrame:
    """Add ``turn``, each component's zero-based row number in descending order of weight."""
    # The unpartitioned window has one row per distinct weight, at most sqrt(2n) for n edges.
    running_count = F.sum(count("*")).over(Window.orderBy(desc("weight")))
    offsets = store(
        components.groupBy("weight").agg((running_count - count("*")).alias("heavier"))
    )
    ranked_within_weight = with_exclusive_prefix_sum(
        components, "weight", "component", lit(1)
    )
    joined = lookup(
        ranked_within_weight, offsets.frame, "weight", table_size=offsets.size
    )
    return joined.withColumn("turn", col("heavier") + col("before"))
