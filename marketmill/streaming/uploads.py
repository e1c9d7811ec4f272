"""Incremental cleaning and ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketmill.jobs.merge import date_partitioned_table, upsert
from marketmill.plans import cleaning
from marketmill.streaming.job import StreamJob


class UploadIngest(StreamJob):
    """Maintains a typed table from a stream of raw rows, such as ``sources.csv.stream_uploads``.

    Upserts use the same precedence as batch deduplication, so the table always matches the result of batch cleaning
    all uploads so far, regardless of their order. Replaying a micro-batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: cleaning.CleaningRules = cleaning.TRANSACTIONS,
    ):
        super().__init__(spark, path)
        self._rules = rules
        self._table = date_partitioned_table(spark, rules, path)

    def write_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        """Clean a micro-batch and upsert it into the table."""
        upsert(
            self._table,
            cleaning.clean(raw_df, self._rules),
            self._rules.key,
            self._rules.latest,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write_batch)

    def read(self) -> DataFrame:
        return self._table.read()
