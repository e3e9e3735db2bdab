"""A Parquet table with a primary key, for incrementally updated state."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by
from pyspark.sql.types import StructType

from skerry.plans.joins import (
    broadcast_if_small,
    fits_broadcast,
    prefilter_by_bitmap,
    lookup,
)
from skerry.plans.scratch import StoredTable, store
from skerry.sources import folders
from skerry.sources.tables import literal_table

MAX_CHANGE_SETS = 16
"""Once a read would open this many change sets, the newest are merged into one."""

MAX_CHANGED_FRACTION = 0.5
"""A new snapshot is written once change sets exceed this fraction of the last snapshot's size."""

MIN_SNAPSHOT_BYTES = 16 * 2**20
"""Floor on the snapshot size in the compaction check, to avoid frequent small-table rewrites."""

MAX_PUSHED_KEYS = 64
"""Maximum number of lookup values to push down to the Parquet reader as a predicate."""

_DELETED, _VERSION = "_deleted", "_version"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"

RowFilter = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A directory holding the rows written by versions ``first`` through ``last``."""

    kind: str
    first: int
    last: int

    @property
    def name(self) -> str:
        range_start = f"-{self.first:08d}" if self.kind == _MERGED else ""
        return f"{self.kind}{range_start}-{self.last:08d}"


class KeyedTable:
    """A merge-on-read table whose upserts and deletes write only the changed rows.

    Each commit adds a ``changes-N`` segment. Small segments are compacted into ``merged-M-N``, and
    the table is rewritten to ``snapshot-N`` only once a fixed fraction of it has changed. Segments
    are immutable and published atomically, so an interrupted job leaves the previous version
    readable. Concurrent writers are not supported.

    Reading a table that was never written is an error, unless ``empty_schema`` is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        empty_schema: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.empty_schema = empty_schema
        self._schema: StructType | None = None

    @property
    def version(self) -> int | None:
        """The latest version, or ``None`` if the table has no commits."""
        return max((segment.last for segment in self._parts()), default=None)

    @property
    def schema(self) -> StructType:
        """The table schema. Requires at least one commit."""
        return self._load(self._chain()[0]).drop(_DELETED, _VERSION).schema

    def read(self) -> DataFrame:
        """Return all rows of the latest version. Later commits do not change the result.

        This is a scan if Spark can broadcast the changes since the snapshot, else a shuffle join.
        """
        if self.empty_schema and self.version is None:
            return literal_table(self.spark, [], self.empty_schema)
        return self._resolved(self._chain(), lambda rows: rows)

    def matching(self, lookup_table: StoredTable) -> DataFrame:
        """Return the current rows that match a row of ``lookup_table`` on all of its columns.

        Segments are filtered before their versions are reconciled, so if ``lookup_table`` and its
        matches can be broadcast, only the matches are shuffled. The row count and size of
        ``lookup_table`` may be upper bounds.
        """
        chain = self._chain()
        prefilter = _build_prefilter(lookup_table)
        if (
            len(chain) == 1
            or not lookup_table.rows
            or set(lookup_table.frame.columns) <= set(self.key)
        ):
            return self._resolved(chain, prefilter)
        # A later version must supersede a matching row even if that version no longer matches.
        candidates = store(prefilter(self._load(*chain)))
        keys = broadcast_if_small(candidates.frame.select(self.key), candidates.size)
        changes = self._load(*chain[1:]).join(keys, self.key, "left_semi")
        return prefilter(self._current(candidates.frame.unionByName(changes)))

    def upserts_after(self, version: int) -> DataFrame:
        """Return the current rows that were inserted or updated after ``version``."""
        segments = [
            seg for seg in self._parts() if seg.kind == _CHANGES and seg.last > version
        ]
        return (
            self._current(self._load(*segments)) if segments else self.read().limit(0)
        )

    def commit(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Atomically upsert the rows in ``upserts`` and delete the keys in ``deletes``.

        A key may occur at most once across both inputs. Returns the table's version: ``version``
        if given, otherwise the next version, or the current one if the commit is empty.
        """
        latest_version = self.version
        has_explicit_version = version is not None
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        if latest_version is not None and version <= latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, so {version} is not new"
            )

        rows = upserts.withColumn(_DELETED, lit(False))
        if latest_version is None:
            self._publish(self._stage(rows), _Segment(_SNAPSHOT, version, version))
            return version
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias(_DELETED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        if sorted(rows.dtypes) != sorted(
            self._load(self._chain()[0]).drop(_VERSION).dtypes
        ):
            raise TypeError(
                f"the columns {upserts.dtypes} do not match those of {self.path}"
            )
        # Rebalance, or changes filtered from a table scan would produce one tiny file per task.
        staged = self._stage(rows.hint("rebalance"))
        if not (staged.rows or has_explicit_version):
            staged.discard()
            return latest_version
        self._publish(staged, _Segment(_CHANGES, version, version))
        self._compact(version)
        return version

    def _compact(self, version: int) -> None:
        chain = self._chain()
        snapshot_size, *sizes = (
            folders.size(self.spark, f"{self.path}/{seg.name}") for seg in chain
        )
        if sum(sizes) > MAX_CHANGED_FRACTION * max(snapshot_size, MIN_SNAPSHOT_BYTES):
            rows = (
                self.read()
                .repartitionByRange(*self.key)
                .withColumn(_DELETED, lit(False))
            )
            self._publish(self._stage(rows), _Segment(_SNAPSHOT, version, version))
        elif len(sizes) >= MAX_CHANGE_SETS:
            # Limit write amplification: add a segment only if the newer ones total at least its size.
            n_to_merge = 2
            while n_to_merge < len(sizes) and sizes[-n_to_merge - 1] <= sum(
                sizes[-n_to_merge:]
            ):
                n_to_merge += 1
            rows = self._latest(self._load(*chain[-n_to_merge:]))
            self._publish(
                self._stage(rows), _Segment(_MERGED, chain[-n_to_merge].first, version)
            )

    def _parts(self) -> list[_Segment]:
        split_names = (
            name.split("-") for name in folders.children(self.spark, self.path)
        )
        return [
            _Segment(kind, int(versions[0]), int(versions[-1]))
            for kind, *versions in split_names
            if kind in (_SNAPSHOT, _CHANGES, _MERGED)
        ]

    def _chain(self) -> list[_Segment]:
        """Return the last snapshot and the fewest segments covering later changes, oldest first."""
        segments = self._parts()
        chain = [segment for segment in segments if segment.kind == _SNAPSHOT][-1:]
        if not chain:
            raise FileNotFoundError(f"no table at {self.path}")
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if segment.first > chain[-1].last:
                chain.append(segment)
        return chain

    def _stage(self, rows: DataFrame) -> StoredTable:
        staging = folders.ManagedFolder(self.spark, self.path, "_staging")
        return store(rows.sortWithinPartitions(self.key), staging)

    def _publish(self, staged: StoredTable, segment: _Segment) -> None:
        folders.rename(self.spark, staged.folder.path, f"{self.path}/{segment.name}")

    def _load(self, *segments: _Segment) -> DataFrame:
        segment_dfs = []
        for segment in segments:
            reader = (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            )
            rows = reader.parquet(f"{self.path}/{segment.name}")
            self._schema = rows.schema
            segment_dfs.append(rows.withColumn(_VERSION, lit(segment.last)))
        return reduce(DataFrame.unionByName, segment_dfs)

    def _resolved(self, chain: list[_Segment], prefilter: RowFilter) -> DataFrame:
        snapshot = prefilter(self._load(chain[0])).drop(_DELETED, _VERSION)
        if len(chain) == 1:
            return snapshot
        changes = prefilter(self._load(*chain[1:]))
        return snapshot.join(changes, self.key, "left_anti").unionByName(
            self._current(changes)
        )

    def _latest(self, versioned_rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versioned_rows.columns if name not in (*self.key, _VERSION)
        ]
        return versioned_rows.groupBy(*self.key).agg(
            *(max_by(name, _VERSION).alias(name) for name in value_cols)
        )

    def _current(self, versioned_rows: DataFrame) -> DataFrame:
        return self._latest(versioned_rows).filter(~col(_DELETED)).drop(_DELETED)


Table = DataFrame | KeyedTable


def filter_matching_rows(table: Table, lookup_table: StoredTable) -> DataFrame:
    """Filter a keyed table or a plain DataFrame as :meth:`KeyedTable.matching` does."""
    return (
        table.matching(lookup_table)
        if isinstance(table, KeyedTable)
        else _build_prefilter(lookup_table)(table)
    )


def _build_prefilter(lookup_table: StoredTable) -> RowFilter:
    join_keys, predicate = lookup_table.frame.columns, lit(True)
    if lookup_table.rows <= MAX_PUSHED_KEYS:
        predicate = _equals_any(
            col(join_keys[0]), [row[0] for row in lookup_table.frame.collect()]
        )

    def prefilter(rows: DataFrame) -> DataFrame:
        rows = rows.filter(predicate)
        if fits_broadcast(lookup_table.size):
            return rows.join(
                broadcast(lookup_table.frame), join_keys, "left_semi"
            ).select(rows.columns)
        candidates = prefilter_by_bitmap(rows, lookup_table.frame)
        matches = lookup(
            candidates, lookup_table.frame.distinct(), join_keys, skewed_like=rows
        )
        return matches.select(rows.columns)

    return prefilter


def _equals_any(column: Column, values: list) -> Column:
    """Build an OR of equalities: Parquet checks each one, but a long ``IN`` list only by range."""
    mid = len(values) // 2
    if not mid:
        return column == values[0] if values else lit(False)
    return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])
