"""Streaming jobs that maintain one current row per node of the link feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skerry.functions.ends import explode_both_directions
from skerry.jobs.maintenance import LabelTable
from skerry.sources.feed import added_edges
from skerry.sources.keyed_table import KeyedTable
from skerry.streaming.base import StreamJob


class LiveComponents(StreamJob):
    """Maintains the component ``labels`` for all edges added so far. Removals are ignored.

    Replays are idempotent: the batch's edges are already merged, so no label changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.labels = LabelTable(
            spark, f"{self.folder}/labels", "node bigint, component bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return added_edges(stream).select("src", "dst")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.labels.merge(batch)

    def result(self) -> DataFrame:
        return self.labels.read()


class MinNeighbors(StreamJob):
    """Maintains each node's smallest neighbour and latest event time in ``nodes``.

    Each batch upserts the affected nodes, and a replay writes the same values again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "node bigint, min_neighbor bigint, last_seen timestamp"
        self.nodes = KeyedTable(spark, f"{self.folder}/nodes", ["node"], schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            added_edges(stream)
            .select(explode_both_directions(), "event_time")
            .groupBy(col("src").alias("node"))
            .agg(
                F.min("dst").alias("min_neighbor"),
                F.max("event_time").alias("last_seen"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.nodes.commit(batch)

    def result(self) -> DataFrame:
        return self.nodes.read()
