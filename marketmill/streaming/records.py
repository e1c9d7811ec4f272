"""Sources of stream records. Any streaming DataFrame with the ``schemas.STREAM_RECORDS`` schema also works."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketmill import schemas
from marketmill.functions.measures import null_to_zero
from marketmill.sources.files import Folder, StagingFolder, opening
from marketmill.sources.parquet import rebalance_for_write, write_parquet
from marketmill.streaming.job import StreamJob

DEFAULT_BATCH_BYTES = 64 * 2**30

_ARRIVAL_HOUR_COLUMN = "arrival_hour"
_SORTED_BATCH_FILE = "_batch.json"


def read_record_stream(
    spark: SparkSession, path: str, batch_bytes: int | None = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream records from a Parquet file or directory in micro-batches of at most ``batch_bytes``."""
    reader = spark.readStream.schema(schemas.STREAM_RECORDS)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if Folder(spark, path).is_file():
        # The file stream source rejects a single file's path but accepts a glob that matches it.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    with opening("stream records", path):
        return reader.parquet(path)


class ArrivalOrderedJob(StreamJob):
    """Wraps a job so that it receives records in ``arrived_at`` order, regardless of the input file layout.

    New records are partitioned by arrival hour in one pass, under ``_arrivals`` in the job's directory. The partitions
    are then released to the job in order, as many per batch as fit in ``batch_bytes`` (at least one). A restart resumes
    from the first hour the job has not finished. Each run deletes only the staged data that it wrote itself.
    """

    def __init__(self, job: StreamJob, batch_bytes: int = DEFAULT_BATCH_BYTES):
        super().__init__(job.spark, f"{job.path}/_arrivals")
        self._job, self._batch_bytes = job, batch_bytes
        self._sorted, self._released = (
            Folder(job.spark, f"{self.path}/{name}") for name in ("sorted", "released")
        )

    def write_batch(self, records_df: DataFrame, batch_id: int) -> None:
        """Partition the backlog by hour, unless a previous attempt did, and run the wrapped job over all of it."""
        self._released.create()
        reader = self.spark.readStream.schema(schemas.STREAM_RECORDS).option(
            "recursiveFileLookup", True
        )
        released_df = reader.parquet(self._released.path)
        is_retry = self._sorted.read_note(_SORTED_BATCH_FILE).get("batch") == batch_id
        if is_retry:
            self._job.catch_up(released_df)
        else:
            hourly_df = records_df.withColumn(
                _ARRIVAL_HOUR_COLUMN,
                null_to_zero(floor(unix_seconds("arrived_at") / 3600)),
            )
            write_parquet(
                rebalance_for_write(hourly_df, _ARRIVAL_HOUR_COLUMN),
                self._sorted.path,
                _ARRIVAL_HOUR_COLUMN,
            )
            self._sorted.write_note(_SORTED_BATCH_FILE, {"batch": batch_id})
        for hour_dirs in self._batches():
            batch_dir = StagingFolder(self.spark, self._released.path, uuid.uuid4().hex)
            for hour_dir in hour_dirs:
                self._sorted.move(hour_dir, batch_dir)
            self._job.catch_up(released_df)
            if not is_retry:
                batch_dir.discard()

    def _batches(self) -> Iterator[list[str]]:
        pending_dirs = [
            name
            for name, _ in self._sorted.entries()
            if name.startswith(_ARRIVAL_HOUR_COLUMN)
        ]
        hour_dirs, total_bytes = [], 0
        for hour_dir in sorted(
            pending_dirs, key=lambda name: int(name.partition("=")[2])
        ):
            size_bytes = self._sorted.size(hour_dir)
            if hour_dirs and total_bytes + size_bytes > self._batch_bytes:
                yield hour_dirs
                hour_dirs, total_bytes = [], 0
            hour_dirs = [*hour_dirs, hour_dir]
            total_bytes = total_bytes + size_bytes
        if hour_dirs:
            yield hour_dirs

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write_batch)

    def read(self) -> DataFrame:
        return self._job.read()


def start_record_stream(
    job: StreamJob,
    path: str,
    interval: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Start a job on the records at ``path``, in size-limited batches and in arrival order if the job requires it."""
    if job.needs_arrival_order:
        return ArrivalOrderedJob(job, batch_bytes).start(
            read_record_stream(job.spark, path, batch_bytes=None), interval
        )
    return job.start(read_record_stream(job.spark, path, batch_bytes), interval)
