"""Column expressions for the ``src`` and ``dst`` endpoints of an edge table."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, greatest, least, lit, stack


def has_non_null_endpoints() -> Column:
    """Return a predicate that is true when neither endpoint is null."""
    return col("src").isNotNull() & col("dst").isNotNull()


def is_non_loop_edge() -> Column:
    """Return a predicate that filters out self-loops and edges with a null endpoint."""
    return col("src") != col("dst")


def canonical_endpoints() -> list[Column]:
    """Order endpoints as ``src >= dst`` so both directions of an edge share a canonical form."""
    return [greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")]


def explode_both_directions() -> Column:
    """Explode each edge into ``(src, dst)`` and ``(dst, src)`` rows in a single scan."""
    return stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")


def explode_endpoints() -> Column:
    """Explode each edge into one ``node`` row per endpoint."""
    return explode(array("src", "dst")).alias("node")
