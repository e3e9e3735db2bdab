"""Label table utilities. Every function accepts labels with or without root rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from skerry.plans.joins import join_with_collapsed_duplicates, lookup, lookup_endpoints


def without_roots(labels: DataFrame) -> DataFrame:
    """Drop root rows, where the node id equals the component id."""
    return labels.filter(col("node") != col("component"))


def with_root_labels(labels: DataFrame) -> DataFrame:
    """Return the labels with exactly one ``(root, root)`` row per component."""
    roots = labels.select("component").distinct().withColumn("node", col("component"))
    return without_roots(labels).select("node", "component").unionByName(roots)


def component_sizes(labels: DataFrame, *by: str) -> DataFrame:
    """Return ``(*by, component, n_nodes)``, where ``n_nodes`` includes the root."""
    n_non_roots = count_if(col("node") != col("component"))
    return labels.groupBy(*by, "component").agg((n_non_roots + 1).alias("n_nodes"))


def label_vertices(
    vertices: DataFrame, labels: DataFrame, key: str = "node"
) -> DataFrame:
    """Add ``component`` to a table with one row per node. An isolated node is its own component."""
    joined = vertices.join(
        labels.select(col("node").alias(key), "component"), key, "left"
    )
    return joined.select(
        *vertices.columns, coalesce("component", key).alias("component")
    )


def label_vertices_with_sizes(
    vertices: DataFrame, labels: DataFrame, key: str = "node"
) -> DataFrame:
    """Apply :func:`label_vertices` and add ``n_nodes``, including nodes not in ``vertices``."""
    labelled = label_vertices(vertices, labels, key)
    with_sizes = lookup(
        labelled, component_sizes(labels), "component", "left", skewed_like=labels
    )
    return with_sizes.select(
        *labelled.columns, coalesce("n_nodes", lit(1)).alias("n_nodes")
    )


def label_endpoints(
    pairs: DataFrame, labels: DataFrame, labels_size: int | None = None
) -> DataFrame:
    """Add ``src_component`` and ``dst_component`` to distinct pairs of arbitrary node ids."""
    joined = lookup_endpoints(
        pairs, labels.select("node", "component"), "left", table_size=labels_size
    )
    component_columns = (
        coalesce(f"{end}_component", end).alias(f"{end}_component")
        for end in ("src", "dst")
    )
    return joined.select(*pairs.columns, *component_columns)


def are_connected(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply :func:`label_endpoints` and add a ``connected`` flag.

    ``pairs`` may contain duplicates. A node is always connected to itself.
    """
    labelled = join_with_collapsed_duplicates(
        pairs, lambda distinct_pairs: label_endpoints(distinct_pairs, labels)
    )
    return labelled.withColumn(
        "connected", col("src_component") == col("dst_component")
    )
