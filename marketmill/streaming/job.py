"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketmill.session import default_settings


class StreamJob(ABC):
    """A streaming query and the output directory it maintains.

    The checkpoint and state are stored in the same directory, so a new job on the same path resumes the previous one.
    The query starts with the job's ``state_settings``; values already set on the session take precedence.
    """

    state_settings: Mapping[str, str] = {}

    # Whether correctness requires that no batch contains a record that arrived before those of an earlier batch.
    needs_arrival_order = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer from the input stream to the output directory."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.path}/_checkpoint"
        )
        with default_settings(stream_df.sparkSession, self.state_settings):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all pending input and block until the query finishes."""
        self.start(stream_df).awaitTermination()
