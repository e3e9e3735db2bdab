"""Streaming jobs that publish one result per UTC day. The feed must be in ``arrived_at`` order."""

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from skerry.functions.dates import utc_date
from skerry.jobs.maintenance import LabelTable
from skerry.operators.contraction import contract
from skerry.operators.timeline import label_changes
from skerry.plans.scratch import scratch_scope
from skerry.sources import folders
from skerry.sources.feed import added_edges
from skerry.sources.sinks import publish_once, read_published
from skerry.streaming.base import StreamJob


class DailyJob(StreamJob):
    """Buffers edges in ``pending``, partitioned by day, until arrival times pass the day's end.

    A day's edges are stored in a table rather than in streaming state, because they are labelled
    by a distributed job and may be far too many for one task. Only partitions due to close are read.
    """

    grace = timedelta(0)
    """Allowed lateness: how long a day stays open after it ends."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Buffer the batch's edges and close the days that ended before its latest arrival."""
        edges = self.admit(added_edges(batch), batch_id).select("src", "dst", "day")
        self._put_aside(edges, batch_id)
        watermark_day = batch.agg(utc_date(F.max("arrived_at"), self.grace)).first()[0]
        if watermark_day:
            self._close_pending(before=watermark_day)

    def finish(self) -> None:
        with scratch_scope(self.spark):
            self._close_pending(before=date.max)

    def _put_aside(self, edges: DataFrame, batch_id: int) -> None:
        """Stage the batch exactly once, then move each day partition; a replay moves the rest."""
        staging_path = f"{self.folder}/intake/batch={batch_id}"
        publish_once(edges, staging_path, partition_by=["day"])
        for day in self.days_under(staging_path, "day"):
            target_path = f"{self.folder}/pending/day={day}/batch={batch_id}"
            folders.rename(self.spark, f"{staging_path}/day={day}", target_path)

    def _close_pending(self, before: date) -> None:
        pending_path = f"{self.folder}/pending"
        last_closed = self.last_closed_day()
        days = self.days_under(pending_path, "day")
        due_days = [
            day
            for day in days
            if day < before and (last_closed is None or day > last_closed)
        ]
        if due_days:
            paths = [f"{pending_path}/day={day}" for day in due_days]
            schema = "src bigint, dst bigint, day date"
            edges = self.spark.read.load(
                paths, "parquet", schema, basePath=pending_path
            )
            self.close(edges.select("src", "dst", "day"), max(due_days))

    def days_under(self, folder: str, partition_col: str) -> list[date]:
        """List the dates of the ``<partition_col>=<day>`` partitions directly under ``folder``."""
        split_names = (
            name.partition("=") for name in folders.children(self.spark, folder)
        )
        return [
            date.fromisoformat(day)
            for prefix, _, day in split_names
            if prefix == partition_col
        ]

    def open_day_from(self, day: Column) -> Column:
        """Return ``day``, or the first open day if ``day`` is already closed."""
        last_closed = self.last_closed_day()
        return greatest(day, date_add(lit(last_closed), 1)) if last_closed else day

    @abstractmethod
    def last_closed_day(self) -> date | None:
        """Return the latest day whose results are published."""

    @abstractmethod
    def admit(self, edges: DataFrame, batch_id: int) -> DataFrame:
        """Return the accepted feed rows, each assigned to an open ``day``."""

    @abstractmethod
    def close(self, edges: DataFrame, last_day: date) -> None:
        """Publish results for the ``(src, dst, day)`` rows of all open days up to ``last_day``."""


class DailyComponents(DailyJob):
    """Writes the connected components of each event day's edges to ``labels``, one graph per day.

    Rows that arrive ``grace`` or more after the end of their day go to ``late`` instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self.grace = grace

    def last_closed_day(self) -> date | None:
        return max(self.days_under(f"{self.folder}/labels", "through"), default=None)

    def admit(self, edges: DataFrame, batch_id: int) -> DataFrame:
        dated_edges = edges.withColumn("day", utc_date("event_time"))
        cutoff = self.open_day_from(utc_date("arrived_at", self.grace))
        publish_once(
            dated_edges.filter(col("day") < cutoff),
            f"{self.folder}/late/batch={batch_id}",
        )
        return dated_edges.filter(col("day") >= cutoff)

    def close(self, edges: DataFrame, last_day: date) -> None:
        labels = contract(edges, by=["day"]).frame.withColumnRenamed("day", "event_day")
        publish_once(labels, f"{self.folder}/labels/through={last_day}")

    def result(self) -> DataFrame:
        schema = "event_day date, node bigint, component bigint"
        return read_published(self.spark, f"{self.folder}/labels", schema)


class ComponentMerges(DailyJob):
    """Appends the component merges caused by each arrival day's edges to ``log``.

    A row is ``(old_component, arrival_day, new_component, n_nodes)``, with the old component's size
    before that day. ``labels`` describes the graph up to the last closed day and has that day's
    ordinal as its version. It is committed after the log, so a failure in between retries the close.

    Rows received after their arrival day was closed are assigned to the first open day, so that no
    edge is lost, and are recorded in ``late`` with that ``day``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.labels = LabelTable(spark, f"{self.folder}/labels")

    def last_closed_day(self) -> date | None:
        version = self.labels.version
        return None if version is None else date.fromordinal(version)

    def admit(self, edges: DataFrame, batch_id: int) -> DataFrame:
        dated_edges = edges.withColumn(
            "day", self.open_day_from(utc_date("arrived_at"))
        )
        late_edges = dated_edges.filter(col("day") != utc_date("arrived_at"))
        publish_once(late_edges, f"{self.folder}/late/batch={batch_id}")
        return dated_edges

    def close(self, edges: DataFrame, last_day: date) -> None:
        changes = label_changes(edges, self.labels.current())
        merges = changes.dropna().groupBy("previous", "day", "component").count()
        merge_log = merges.toDF(
            "old_component", "arrival_day", "new_component", "n_nodes"
        )
        publish_once(merge_log, f"{self.folder}/log/through={last_day}")
        latest_labels = changes.groupBy("node").agg(
            F.min("component").alias("component")
        )
        self.labels.commit(latest_labels, version=last_day.toordinal())

    def result(self) -> DataFrame:
        schema = "old_component bigint, arrival_day date, new_component bigint, n_nodes bigint"
        return read_published(self.spark, f"{self.folder}/log", schema)
