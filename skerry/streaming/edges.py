"""Streaming jobs that maintain edge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from skerry.functions.ends import has_non_null_endpoints, canonical_endpoints
from skerry.jobs.maintenance import LinkTable
from skerry.plans.scratch import store
from skerry.sources.edge_files import WITH_HEADERS, EdgeFormat, is_bad_line, parse_lines
from skerry.sources.feed import FEED_SCHEMA, added_edges, invalid_changes
from skerry.sources.sinks import publish_once, read_published
from skerry.streaming.base import StreamJob


class EdgeFileLoader(StreamJob):
    """Parses a stream of ``(file_name, line)`` and appends each line to ``edges`` exactly once.

    Malformed lines go to ``quarantine`` with their file name and the rejection reason.
    """

    def __init__(
        self, spark: SparkSession, folder: str, edge_format: EdgeFormat = WITH_HEADERS
    ):
        super().__init__(spark, folder)
        self.edge_format = edge_format

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_lines(stream, self.edge_format)
        return parsed.withColumn("line", when(is_bad_line(), col("line")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = store(batch).frame
        edges = parsed.filter(has_non_null_endpoints()).select(
            "file_name", "src", "dst"
        )
        publish_once(edges, f"{self.folder}/edges/batch={batch_id}")
        bad_lines = parsed.filter(is_bad_line()).select("file_name", "line", "reason")
        publish_once(bad_lines, f"{self.folder}/quarantine/batch={batch_id}")

    def result(self) -> DataFrame:
        id_type = self.edge_format.id_type
        schema = f"file_name string, src {id_type}, dst {id_type}"
        return read_published(self.spark, f"{self.folder}/edges", schema)


class DistinctEdges(StreamJob):
    """Deduplicates the link feed, appending each undirected edge to ``edges`` when first seen.

    Duplicates may arrive arbitrarily late, so there is no watermark and the state holds every edge.
    For a large graph, use the RocksDB state store.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicate edges before the shuffle.
        # In a stream, current_timestamp is the micro-batch timestamp and is stable across replays.
        batch_time = current_timestamp().alias("batch")
        edges = added_edges(stream).select(*canonical_endpoints(), batch_time)
        seen = edges.groupBy("src", "dst").agg(
            (F.min("batch") == F.max("batch")).alias("is_new")
        )
        return seen.filter("is_new").drop("is_new")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not publish_once(batch, f"{self.folder}/edges/batch={batch_id}"):
            # An already published batch must still run on replay, to commit the state store.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return read_published(
            self.spark, f"{self.folder}/edges", "src bigint, dst bigint"
        )


class LiveLinks(StreamJob):
    """Applies additions and removals to ``links``, handling late, duplicate or out-of-order events.

    Invalid rows go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.links = LinkTable(spark, f"{self.folder}/links", empty_schema=FEED_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        publish_once(
            invalid_changes(batch), f"{self.folder}/quarantine/batch={batch_id}"
        )
        self.links.apply(batch)

    def result(self) -> DataFrame:
        return self.links.live()
