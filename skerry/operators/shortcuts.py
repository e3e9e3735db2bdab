"""Shortcut arcs along chains, computed by pointer doubling.

An *arc* ``(src, dst, length, via)`` represents an existing walk of ``length`` links with
penultimate node ``via``. Shortcuts preserve shortest paths but let a search use fewer iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from skerry.plans.joins import lookup
from skerry.plans.scratch import StoredTable, read_stored_tables, store


def add_shortcuts(arcs: StoredTable) -> StoredTable:
    """Replace an arc table with its single-link arcs plus new shortcuts of 2, 4, 8, ... links.

    A walk is extended while it has exactly one successor, excluding backtracking and dead ends.
    """
    columns = arcs.frame.columns
    links = arcs.frame.filter(col("length") == 1)
    extendable_links = store(
        _with_successor_counts(links, arcs.size)
        .filter(col("ways_on") > 0)
        .select(columns)
    )
    walk_tables = [store(_links_to_walks(extendable_links))]
    # Walks on a cycle never terminate, but none needs to be longer than the number of links.
    while walk_tables[-1].rows and 2 ** len(walk_tables) <= extendable_links.rows:
        walk_tables.append(store(_double_walks(walk_tables[-1])))

    shortcuts = (
        read_stored_tables(walk_tables).filter(col("length") > 1).select(columns)
    )
    augmented_arcs = store(links.unionByName(shortcuts))
    for table in (arcs, extendable_links, *walk_tables):
        table.discard()
    return augmented_arcs


def _with_successor_counts(links: DataFrame, table_size: int) -> DataFrame:
    """Add the successor count (``ways_on``) and a candidate successor (``onward``) of ``dst``.

    The count excludes links back to ``src``. It is exact at 0 and 1, the only values that matter.
    """
    out_stats = links.groupBy("src").agg(count("*"), F.min("dst"), F.max("dst"))
    out_stats = out_stats.toDF("dst", "exits", "low", "high")
    src = col("src")
    min_successor = col("low")
    max_successor = col("high")
    n_reverse_links = ((min_successor == src) | (max_successor == src)).cast("int")
    return lookup(links, out_stats, "dst", "left", table_size=table_size).select(
        *links.columns,
        zeroifnull(col("exits") - n_reverse_links).alias("ways_on"),
        when(min_successor == src, max_successor)
        .otherwise(min_successor)
        .alias("onward"),
    )


def _links_to_walks(links: StoredTable) -> DataFrame:
    """Convert links to walks keyed by ``(src, second)``, with any unique successor as ``next``."""
    return _with_successor_counts(links.frame, links.size).select(
        *links.frame.columns,
        col("dst").alias("second"),
        when(col("ways_on") == 1, col("onward")).alias("next"),
    )


def _double_walks(walks: StoredTable) -> DataFrame:
    """Concatenate each walk with the equal-length walk that continues it."""
    prefixes = walks.frame.select("src", "second", "dst", "next").dropna()
    prefixes = prefixes.withColumnsRenamed({"dst": "joint", "next": "turn"})
    suffixes = walks.frame.withColumnsRenamed({"src": "joint", "second": "turn"})
    joined = lookup(prefixes, suffixes, ["joint", "turn"], table_size=walks.size)
    return joined.withColumn("length", col("length") * 2).select(walks.frame.columns)
