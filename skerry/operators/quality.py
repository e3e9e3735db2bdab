"""Data quality checks for edge tables, edge files and label tables, before and after labelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    posexplode,
    when,
    zeroifnull,
)

from skerry.functions.ends import has_non_null_endpoints, canonical_endpoints
from skerry.operators.contraction import contract
from skerry.operators.edges import simple_edges
from skerry.operators.neighbors import degrees
from skerry.plans.joins import lookup_endpoints
from skerry.plans.scratch import store
from skerry.sources.edge_files import is_bad_line


def graph_profile(edges: DataFrame) -> DataFrame:
    """Profile an edge table in a single scan and return one summary row.

    ``n_rows`` is the sum of ``n_null_rows``, ``n_self_loops``, ``n_repeats`` (duplicates of a
    directed link), ``n_reciprocal`` (edges present in both directions) and ``n_edges``.
    ``n_unlinked`` counts isolated ids: those in the table with no edge to another node.
    """
    src = col("src")
    dst = col("dst")
    row_count = col("rows")
    pairs = edges.groupBy(
        *canonical_endpoints(), has_non_null_endpoints().alias("whole")
    ).agg(
        count("*").alias("rows"),
        (bool_or(src < dst) & bool_or(src > dst)).alias("mutual"),
    )
    is_edge = col("whole") & (src != dst)
    metrics = {
        "n_rows": row_count,
        "n_null_rows": when(~col("whole"), row_count),
        "n_self_loops": when(col("whole") & (src == dst), row_count),
        "n_repeats": when(is_edge, row_count - 1 - col("mutual").cast("int")),
        "n_reciprocal": when(is_edge & col("mutual"), 1),
        "n_edges": when(is_edge, 1),
    }
    # Assign each pair's metrics to its first endpoint so the per-node aggregation counts them once.
    endpoints = pairs.select("*", posexplode(array("src", "dst")).alias("end", "node"))
    node_stats = endpoints.groupBy("node").agg(
        bool_or(is_edge).alias("linked"),
        *(
            F.sum(when(col("end") == 0, metric)).alias(name)
            for name, metric in metrics.items()
        ),
    )
    return node_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics),
        count_if("linked").alias("n_nodes"),
        count_if(~col("linked") & col("node").isNotNull()).alias("n_unlinked"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the ``(degree, n_nodes)`` histogram, where degree counts distinct neighbours."""
    return (
        degrees(simple_edges(edges)).groupBy("degree").agg(count("*").alias("n_nodes"))
    )


def summarize_file_validation(parsed_lines: DataFrame) -> DataFrame:
    """Summarize parsed, numbered lines per file, including whether a strict load accepts it."""
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if("is_comment").alias("n_comments"),
        count_if(is_bad_line()).alias("n_bad"),
        count_if(has_non_null_endpoints()).alias("n_edges"),
        F.min(when(is_bad_line(), col("line_no"))).alias("first_bad_line"),
        (count_if(is_bad_line()) == 0).alias("accepted"),
    )


def audit_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Validate ``labels``, one ``(node, component)`` row per node, and return one summary row.

    ``n_missing`` counts unlabelled nodes, including roots, and ``n_extra`` counts labels for ids
    that are not in the graph. ``n_crossing`` counts edges whose endpoints have different labels.
    """
    stored_labels = store(
        labels.select("node", col("component").alias("claim")).dropna()
    )
    n_crossing = lookup_endpoints(
        simple_edges(edges), stored_labels.frame, table_size=stored_labels.size
    ).select(count_if(col("src_claim") != col("dst_claim")))
    actual = col("claim")
    expected = col("component")
    counts = (
        contract(edges)
        .frame.join(stored_labels.frame, "node", "full")
        .agg(
            count_if(actual == expected).alias("n_right"),
            count_if(actual != expected).alias("n_wrong"),
            count_if(actual.isNull()).alias("n_missing"),
            count_if(expected.isNull()).alias("n_extra"),
        )
    )
    is_valid = col("n_wrong") + col("n_missing") + col("n_extra") == 0
    return counts.withColumns({"n_crossing": n_crossing.scalar(), "valid": is_valid})
