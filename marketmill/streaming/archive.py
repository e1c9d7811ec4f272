"""Append-only archive of the stream: typed events partitioned by date, plus dead letters."""

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    from_json,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from marketmill import schemas
from marketmill.errors import InvalidRequestError, UnreadableInputError
from marketmill.functions.measures import money_sum
from marketmill.operators.frames import cached, get_distinct_dates
from marketmill.sources.files import Folder
from marketmill.sources.updatable import PartitionedTable
from marketmill.streaming.events import decode_records
from marketmill.streaming.job import StreamJob

TARGET_FILE_BYTES = 128 * 2**20

_LAST_STARTED_BATCH_FILE = "_last_batch.json"
_EVENTS_SCHEMA = schemas.extend_schema(schemas.STREAM_EVENTS, batch_id=schemas.BIGINT)
_DEAD_LETTERS_SCHEMA = schemas.extend_schema(
    schemas.STREAM_RECORDS, batch_id=schemas.BIGINT, reason=schemas.TEXT
)


def _repartition_into_files(
    files_per_day: dict[date, int], rows: DataFrame
) -> DataFrame:
    file_counts_json = json.dumps(
        {day.isoformat(): num_files for day, num_files in files_per_day.items()}
    )
    num_files = from_json(lit(file_counts_json), "map<string, int>")[
        col("event_date").cast("string")
    ]
    file_bucket = pmod(xxhash64("sequence_no", "shard"), num_files)
    return rows.repartition(sum(files_per_day.values()), "event_date", file_bucket)


class EventArchive(StreamJob):
    """Writes valid records to ``kind=event``, partitioned by ``event_date``, and invalid ones to ``kind=dead_letter``.

    Every row is tagged with its batch ID. A retried batch replaces the rows from its earlier attempt, even if
    ``compact`` has since moved them. The archive supports one writer at a time, so stop the stream before compacting.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._folder = Folder(spark, path)
        self._events = PartitionedTable(
            spark, f"{path}/kind=event", _EVENTS_SCHEMA, "event_date"
        )
        self._letters = PartitionedTable(
            spark, f"{path}/kind=dead_letter", _DEAD_LETTERS_SCHEMA, "reason"
        )

    def write_batch(self, records_df: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch once and route each record to either the event table or the dead-letter table."""
        is_retry = (
            self._folder.read_note(_LAST_STARTED_BATCH_FILE).get("batch") == batch_id
        )
        if not is_retry:
            self._folder.write_note(_LAST_STARTED_BATCH_FILE, {"batch": batch_id})
        with cached(
            decode_records(records_df).withColumn("batch_id", lit(batch_id))
        ) as decoded_df:
            for table, condition in (
                (self._events, isnull("reason")),
                (self._letters, isnotnull("reason")),
            ):
                df = decoded_df.filter(condition).to(table.schema)
                table.recover()
                if not is_retry:
                    table.append(df)
                elif partitions := get_distinct_dates(df, table.partition_column):
                    table.rewrite(
                        table.read(partitions)
                        .filter(col("batch_id") != batch_id)
                        .union(df),
                        partitions,
                    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write_batch)

    def read(self) -> DataFrame:
        self._require_archive()
        return self._events.read_settled().drop("batch_id")

    def dead_letters(self) -> DataFrame:
        """Return each distinct invalid record, unmodified, with its ``reason`` and ``deliveries`` count."""
        self._require_archive()
        grouped = self._letters.read_settled().groupBy(
            *schemas.STREAM_RECORDS.names, "reason"
        )
        return grouped.agg(count("*").alias("deliveries"))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact date partitions that have more files than their size requires. Safe to rerun after a failure."""
        if file_bytes < 1:
            raise InvalidRequestError(
                f"files must have a positive size, not {file_bytes}"
            )
        self._require_archive()
        self._events.recover()
        target = ceil(col("stored_bytes") / file_bytes)
        # Compacted files are smaller than their inputs combined, so another pass may reduce the file count further.
        while plan := dict(
            self._files()
            .filter(col("file_count") > target)
            .select("event_date", target)
            .collect()
        ):
            self._events.rewrite(
                self._events.read(plan),
                plan,
                arrange=partial(_repartition_into_files, plan),
            )

    def inventory(self) -> DataFrame:
        """Summarize each ``event_date``: rows, distinct records, total amount, last arrival, file count and bytes."""
        daily_stats_df = (
            self.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("sequence_no", "shard").alias("distinct_records"),
                money_sum("amount").alias("total_amount"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )
        return daily_stats_df.join(self._files(), "event_date", "left")

    def _files(self) -> DataFrame:
        Folder(self.spark, self._events.path).create()
        df = (
            self.spark.read.schema(_EVENTS_SCHEMA)
            .option("basePath", self._events.path)
            .parquet(self._events.path)
        )
        files_df = df.select(
            "event_date", "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        agg_exprs = count("*").alias("file_count"), F.sum("file_size").alias(
            "stored_bytes"
        )
        return files_df.groupBy("event_date").agg(*agg_exprs)

    def _require_archive(self) -> None:
        if not self._folder.exists():
            raise UnreadableInputError(f"no event archive at {self.path}")
