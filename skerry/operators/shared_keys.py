"""Connected components of records linked by a shared key.

Instead of generating all pairs of records that share a key, link each record to the key's minimum
record id, its *anchor*. This gives the same components with only one edge per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skerry.operators.contraction import contract
from skerry.operators.labels import label_vertices, label_vertices_with_sizes
from skerry.plans.joins import lookup
from skerry.plans.scratch import StoredTable, store


def shared_key_components(
    records: DataFrame, id_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``(<id_col>, component, n_nodes)`` for every record in a table of records and keys.

    Keys with a null or empty value in any column do not link records.
    """
    valid_records = records
    for key_col in key_cols:
        valid_records = valid_records.filter(col(key_col).cast("string") != "")
    _, labels = _link_records_by_key(valid_records, id_col, key_cols)
    return label_vertices_with_sizes(
        records.select(id_col).dropna().distinct(), labels.frame, id_col
    )


def bipartite_components(
    links: DataFrame, left_col: str, right_col: str, kinds: tuple[str, str]
) -> DataFrame:
    """Return ``(kind, node, component)`` for a bipartite graph whose two id spaces may overlap.

    ``kinds`` names the node types in ``left_col`` and ``right_col``. A component is labelled with
    its minimum left id. Right ids act as shared keys, so no id has to be re-encoded.
    """
    anchors, labels = _link_records_by_key(links, left_col, [right_col])
    left_nodes = (
        links.dropna(subset=[left_col, right_col])
        .select(col(left_col).alias("node"))
        .distinct()
    )
    anchor_labels = labels.frame.withColumnRenamed("node", "anchor")
    right_labels = lookup(
        anchors.frame, anchor_labels, "anchor", "left", table_size=labels.size
    ).select(
        col(right_col).alias("node"), coalesce("component", "anchor").alias("component")
    )
    left_labels = label_vertices(left_nodes, labels.frame).select(
        lit(kinds[0]).alias("kind"), "*"
    )
    return left_labels.unionByName(right_labels.withColumn("kind", lit(kinds[1])))


def _link_records_by_key(
    records: DataFrame, id_col: str, key_cols: Sequence[str]
) -> tuple[StoredTable, StoredTable]:
    """Return each key's anchor and the component labels of records that share a key."""
    record_keys = records.select(id_col, *key_cols).dropna()
    anchors = store(record_keys.groupBy(*key_cols).agg(F.min(id_col).alias("anchor")))
    anchor_edges = lookup(
        record_keys.distinct(), anchors.frame, key_cols, table_size=anchors.size
    )
    return anchors, contract(anchor_edges.select(id_col, "anchor").toDF("src", "dst"))
