"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skerry.plans.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores all of its state in ``folder``.

    A new instance on the same directory resumes from the checkpoint. Spark replays the in-flight
    micro-batch, so every job must be idempotent: a replay must not lose or duplicate data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Flush buffered results. Call this only when no more input will arrive."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)
