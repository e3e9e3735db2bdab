"""Update stored labels incrementally as the graph changes, avoiding a full recompute."""

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.changes import (
    LINK_KEYS,
    as_baseline_changes,
    get_latest_changes,
    live,
    filter_newer_changes,
    relabel,
)
from skerry.operators.contraction import contract
from skerry.operators.incremental import merge_edges
from skerry.plans.scratch import scratch_scope
from skerry.sources.feed import invalid_changes
from skerry.sources.keyed_table import KeyedTable
from skerry.sources.sinks import publish_once


class LabelTable(KeyedTable):
    """Versioned table of ``(node, component)`` rows, including roots."""

    def __init__(self, spark: SparkSession, path: str, empty_schema: str | None = None):
        super().__init__(spark, path, ["node"], empty_schema)

    def current(self) -> DataFrame | None:
        """Return the current labels, or ``None`` before the first commit."""
        return None if self.version is None else self.read()

    def merge(self, edges: DataFrame) -> None:
        """Merge new edges into the labels without reading earlier edges. This is idempotent."""
        with scratch_scope(self.spark):
            self.commit(
                contract(edges).frame
                if self.version is None
                else merge_edges(self, edges)
            )


class LinkTable(KeyedTable):
    """Versioned table of the latest change for each directed link.

    A removed link is kept as a tombstone so that a late-arriving older addition cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str, empty_schema: str | None = None):
        super().__init__(spark, path, LINK_KEYS, empty_schema)

    def live(self) -> DataFrame:
        """Return ``(src, dst, event_id, event_time)`` for the currently active links."""
        return live(self.read()).select(*LINK_KEYS, "event_id", "event_time")

    def apply(self, feed: DataFrame) -> None:
        """Upsert the valid rows of a change feed. This is idempotent and order-independent."""
        latest_changes = get_latest_changes(feed)
        with scratch_scope(self.spark):
            self.commit(
                latest_changes
                if self.version is None
                else filter_newer_changes(latest_changes, self)
            )


class StoredGraph:
    """A graph's ``links`` and ``labels`` in one directory, kept in sync on additions and removals.

    Labels are committed with the version of the links they were computed from. If a job stops
    between the two commits, the next job detects the version gap and refreshes the labels.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self.links = LinkTable(spark, f"{self.folder}/links")
        self.labels = LabelTable(spark, f"{self.folder}/labels")

    def create(self, links: DataFrame) -> None:
        """Write a crawl's links and their labels as the initial snapshot."""
        if self.links.version is not None:
            raise FileExistsError(f"{self.folder} already holds a graph")
        self.links.commit(as_baseline_changes(links))
        self.refresh_labels()

    def apply(self, feed: DataFrame, batch_name: str) -> None:
        """Apply a batch of link changes. Invalid rows go to ``quarantine/batch=<batch_name>``."""
        if self.links.version is None:
            raise FileNotFoundError(f"{self.folder} holds no graph")
        publish_once(
            invalid_changes(feed), f"{self.folder}/quarantine/batch={batch_name}"
        )
        self.links.apply(feed)
        self.refresh_labels()

    def refresh_labels(self) -> None:
        """Update the labels to match the latest version of the links."""
        labels_version = self.labels.version
        links_version = self.links.version
        with scratch_scope(self.links.spark):
            if labels_version is None:
                self.labels.commit(
                    contract(self.links.live()).frame, version=links_version
                )
            elif labels_version < links_version:
                changes = self.links.upserts_after(labels_version)
                upserts, deletes = relabel(self.labels, self.links, changes)
                self.labels.commit(upserts, deletes, version=links_version)
