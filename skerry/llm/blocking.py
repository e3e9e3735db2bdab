"""Partition candidate groups into bounded blocks and select the block pairs (tiles) to compare.

*Members* are ``(doc_id, band, pivot)`` rows. A member's *block assignment* adds its ``block``
within the group and the range of blocks, ``first`` to ``last``, that it is compared with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from skerry.plans.joins import broadcast_if_small, lookup
from skerry.plans.scratch import StoredTable, store

BLOCK_SETS = 2048
"""Target maximum number of sets per block."""

BLOCK_SHINGLES = 2**19
"""Target maximum number of shingles per block, unless a single set exceeds it."""

# Up to this many blocks, all-pairs comparison needs no more tiles per set than adjacent-only.
_MAX_SMALL_GROUP_BLOCKS = 3
_GROUP_KEYS = ["band", "pivot"]


class Blocking:
    """Builds the members' block assignments for each comparison strategy."""

    def __init__(self, members: StoredTable):
        groups = members.frame.groupBy(_GROUP_KEYS).agg(
            _n_blocks(count("*")).alias("blocks")
        )
        self._members = members
        self._split = store(
            groups.filter("blocks > 1"), large=count_if(_is_large_group())
        )

    @property
    def has_large_groups(self) -> bool:
        """Whether :meth:`adjacent_blocks` skips any pair of blocks within a group."""
        return self._split.metrics["large"] > 0

    def all_blocks(self) -> StoredTable:
        """Assign blocks so that each pair of members in a group is compared in exactly one tile."""
        return self._within(col("blocks"))

    def adjacent_blocks(self) -> StoredTable:
        """Assign each member to at most three tiles per group, regardless of group size."""
        return self._within(when(_is_large_group(), 1).otherwise(col("blocks")))

    def around_strays(self, labels: StoredTable) -> StoredTable:
        """Assign blocks for the tiles that can still merge components.

        ``labels`` are the component labels from the adjacent-block pass. The *core* of a large
        group is its largest component. Edges within the core are redundant, so only non-core
        members (*strays*) need to be compared with the whole group.
        """
        large_groups = self._split.frame.filter(_is_large_group()).select(_GROUP_KEYS)
        components = broadcast_if_small(
            labels.frame.toDF("doc_id", "component"), labels.size
        )
        labelled = store(
            lookup(
                self._members.frame,
                large_groups,
                _GROUP_KEYS,
                table_size=self._split.size,
            )
            .join(components, "doc_id", "left")
            .withColumn("component", coalesce("component", "doc_id"))
        )
        component_sizes = labelled.frame.groupBy(*_GROUP_KEYS, "component").count()
        groups = component_sizes.groupBy(_GROUP_KEYS).agg(
            F.max(struct("count", "component"))["component"].alias("core"),
            _n_blocks(F.max("count")).alias("core_blocks"),
            _n_blocks(F.sum("count") - F.max("count")).alias("stray_blocks"),
        )
        mixed_groups = store(groups.filter("stray_blocks > 0"))
        in_core = col("component") == col("core")
        non_core_blocks = col("stray_blocks")
        core_blocks = col("core_blocks")
        assignments = lookup(
            labelled.frame,
            mixed_groups.frame,
            _GROUP_KEYS,
            table_size=mixed_groups.size,
        ).select(
            "doc_id",
            *_GROUP_KEYS,
            when(in_core, non_core_blocks + _assign_block(core_blocks))
            .otherwise(_assign_block(non_core_blocks))
            .alias("block"),
            lit(0).alias("first"),
            (
                when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
                - 1
            ).alias("last"),
        )
        return store(assignments)

    def _within(self, max_distance: Column) -> StoredTable:
        members, split_groups = self._members, self._split
        n_blocks = col("blocks")
        block = _assign_block(col("blocks"))
        with_block_counts = lookup(
            members.frame,
            split_groups.frame,
            _GROUP_KEYS,
            "left",
            table_size=split_groups.size,
        )
        assignments = with_block_counts.fillna({"blocks": 1}).select(
            "doc_id",
            *_GROUP_KEYS,
            block.alias("block"),
            greatest(block - max_distance, lit(0)).alias("first"),
            least(block + max_distance, n_blocks - 1).alias("last"),
        )
        return StoredTable(assignments, members.rows, 2 * members.size)


def _is_large_group() -> Column:
    return col("blocks") > _MAX_SMALL_GROUP_BLOCKS


def _n_blocks(n_sets: Column) -> Column:
    return ceil(
        n_sets / least(lit(BLOCK_SETS), ceil(BLOCK_SHINGLES / F.pow(2, "band")))
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)
