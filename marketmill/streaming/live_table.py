"""Tables of live metrics, updated after every micro-batch of stream records."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from marketmill.operators.frames import cached, get_distinct_dates
from marketmill.operators.joins import join_aggregates
from marketmill.sources.updatable import PartitionedTable
from marketmill.streaming.events import decode_events
from marketmill.streaming.job import StreamJob


class LiveTable(StreamJob):
    """A keyed table partitioned by date. Each micro-batch rewrites only the affected partitions, exactly once.

    Subclasses define ``schema`` and ``keys`` (date column first) and implement ``changes`` to aggregate events.
    """

    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = PartitionedTable(spark, path, self.schema, self.keys[0])

    @abstractmethod
    def changes(self, events_df: DataFrame) -> DataFrame:
        """Return a streaming aggregation whose updated rows are passed to ``write_batch``."""

    def merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert the changed rows by key and return the new contents of the affected partitions."""
        return join_aggregates(
            existing_df, changes_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(changes_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, since Spark may replay it after a restart."""
        with cached(batch_df) as changes_df:
            # This also fully evaluates a replayed batch, which Spark requires in order to commit its state.
            dates = get_distinct_dates(changes_df, self.keys[0])
            if self.table.recover() != batch_id and dates:
                self.table.rewrite(
                    self.merged(self.table.read(dates), changes_df), dates, batch_id
                )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.changes(decode_events(stream_df))
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class AdditiveLiveTable(LiveTable):
    """A live table whose changes are deltas to add to the existing metrics."""

    def merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return existing_df.unionByName(changes_df).groupBy(*self.keys).agg(*sum_exprs)
