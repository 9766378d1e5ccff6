"""Base class for streaming jobs that handles checkpoint and table locations, triggers and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plugatlas.session import STREAM_SETTINGS, temporary_defaults
from plugatlas.storage.scratch import scratch_folder
from plugatlas.storage.tables import Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and resumes from it on restart.

    Spark replays interrupted micro-batches, so every sink is either Spark's built-in file sink, which commits
    each batch exactly once, or an idempotent merge.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or scratch_folder(spark, "stream"))

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer.trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        # A streaming query copies the session config at startup.
        with temporary_defaults(self.spark, STREAM_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the full output."""
        self.start(stream_df).awaitTermination()
        return self.result()
