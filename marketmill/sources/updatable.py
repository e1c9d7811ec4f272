"""Plain Parquet tables updated in place with Spark's dynamic partition overwrite.

Dynamic overwrite replaces partitions one at a time, so a job that fails partway through could lose rows it was
moving. New rows are therefore staged and recorded in a marker file before they are published, and the next writer
completes any pending change first. All changes share one staging directory, so the next change cleans up data left
by a failed one. A table supports one writer at a time and can be read by any Parquet reader.
"""

import uuid
from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_set, concat, lit
from pyspark.sql.types import StringType, StructField, StructType

from marketmill.operators.frames import empty_dataframe
from marketmill.sources.files import Folder, StagingFolder
from marketmill.sources.parquet import (
    NULL_PARTITION,
    read_parquet,
    rebalance_for_write,
    write_parquet,
)

PartitionValue = date | int | str | None

_STAGING_DIR = "_staged"
_STARTED_MARKER_FILE = "_started_change.json"
_FINISHED_MARKER_FILE = "_finished_change.json"


class PartitionedTable:
    """A Parquet table partitioned by ``partition_column``. It reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        self.spark = spark
        self.schema = schema
        self.partition_column = partition_column
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        partition_dirs = (
            [""] if partitions is None else map(self._folder_name, partitions)
        )
        paths = [
            f"{self.path}/{name}"
            for name in partition_dirs
            if self._folder.exists(name)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be derived from this table."""
        write_parquet(self._arranged(df), self.path, self.partition_column)

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite the given partitions. ``df`` must not be derived from this table.

        A listed partition with no rows in ``df`` is truncated. If interrupted, retry the same call.
        """
        self._swap_in(self._arranged(df), map(self._folder_name, partitions))

    def append(self, df: DataFrame) -> None:
        """Append rows without repartitioning them or modifying existing files."""
        df.to(self.schema).write.mode("append").partitionBy(
            self.partition_column
        ).parquet(self.path)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        progress: object = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Like ``overwrite_partitions``, but ``df`` may derive from the table. Call ``recover`` before reading it.

        ``progress`` is any JSON value to commit together with the data. ``arrange`` distributes the rows across
        write tasks, each of which writes one file per partition.
        """
        staging = StagingFolder(self.spark, self.path, _STAGING_DIR)
        write_parquet(df.to(self.schema), staging.path)
        change = {
            "id": uuid.uuid4().hex,
            "folders": list(map(self._folder_name, partitions)),
            "progress": progress,
        }
        self._folder.write_note(_STARTED_MARKER_FILE, change)
        self._publish(change, arrange or self._arranged)
        staging.discard()

    def recover(self) -> object:
        """Complete any interrupted ``rewrite`` and return the last committed ``progress``."""
        if change := self._unfinished_change():
            self._publish(change, self._arranged)
        return self._folder.read_note(_FINISHED_MARKER_FILE).get("progress")

    def read_settled(self) -> DataFrame:
        """Read the table as if any pending ``rewrite`` had completed. Intended for read-only callers."""
        if not (change := self._unfinished_change()):
            return self.read()
        partition_value = coalesce(
            col(self.partition_column).cast("string"), lit(NULL_PARTITION)
        )
        is_unchanged = ~concat(lit(f"{self.partition_column}="), partition_value).isin(
            change["folders"]
        )
        return self.read().filter(is_unchanged).union(self._staged())

    def _unfinished_change(self) -> dict:
        started_change = self._folder.read_note(_STARTED_MARKER_FILE)
        return (
            {}
            if started_change == self._folder.read_note(_FINISHED_MARKER_FILE)
            else started_change
        )

    def _staged(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{_STAGING_DIR}", self.schema)

    def _publish(self, change: dict, arrange: Callable[[DataFrame], DataFrame]) -> None:
        self._swap_in(arrange(self._staged()), change["folders"])
        self._folder.write_note(_FINISHED_MARKER_FILE, change)

    def _swap_in(self, df: DataFrame, partition_dirs: Iterable[str]) -> None:
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(array(self.partition_column)).alias("values")
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition_column).parquet(self.path)
        for name in set(partition_dirs) - {
            self._folder_name(value) for (value,) in observation.get["values"]
        }:
            if self._folder.exists(name):
                write_parquet(
                    empty_dataframe(self.spark, self.schema).drop(
                        self.partition_column
                    ),
                    f"{self.path}/{name}",
                )

    def _folder_name(self, value: PartitionValue) -> str:
        return f"{self.partition_column}={NULL_PARTITION if value is None else value}"

    def _arranged(self, df: DataFrame) -> DataFrame:
        return rebalance_for_write(
            df.select(self.schema.names).to(self.schema), self.partition_column
        )


class SnapshotTable:
    """A table that is replaced atomically. After a failure, readers see either the old snapshot or the new one."""

    _COLUMN, _CURRENT = "snapshot", "current"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        partitioned_schema = StructType(
            [*schema, StructField(self._COLUMN, StringType())]
        )
        self._table = PartitionedTable(spark, path, partitioned_schema, self._COLUMN)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._table.read_settled().drop(self._COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the snapshot. ``df`` must not be derived from this table."""
        self.recover()
        self.rewrite(df)

    def rewrite(self, df: DataFrame, progress: object = None) -> None:
        """Replace the snapshot with rows that may derive from it. Call ``recover`` before reading it."""
        self._table.rewrite(
            df.withColumn(self._COLUMN, lit(self._CURRENT)), [self._CURRENT], progress
        )

    def recover(self) -> object:
        """Complete any interrupted ``rewrite`` and return the last committed ``progress``."""
        return self._table.recover()
