"""Live counters with a per-counter time to live (TTL) that resets on every update."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, unix_micros, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from marketmill import schemas
from marketmill.functions.measures import money_sum
from marketmill.plans import live
from marketmill.sources.updatable import SnapshotTable
from marketmill.streaming.events import decode_events
from marketmill.streaming.job import StreamJob


def update_counters(existing_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Apply newer events to existing counters. An update at or after a counter's expiry restarts it from zero.

    Updates are pre-aggregated into time buckets one TTL wide, so a counter cannot expire between updates in the same
    bucket. This leaves only a few rows per counter, even for hot keys, in which to find the latest reset.
    """
    ttl_bucket = floor(
        unix_seconds("arrived_at") / live.COUNTER_LIFETIME.total_seconds()
    )
    updates_df = (
        live.counter_updates(events_df)
        .groupBy("metric_date", "metric_hour", "sk", ttl_bucket)
        .agg(
            money_sum("increment").alias("metric_value"),
            F.min("arrived_at").alias("first_updated"),
            F.max("arrived_at").alias("last_updated"),
        )
    )
    counter_window = Window.partitionBy("pk", "sk")
    first_updated = col("first_updated")
    is_unexpired = first_updated < lag("expires_at").over(
        counter_window.orderBy(first_updated, "last_updated")
    )
    return (
        existing_df.withColumn("first_updated", col("last_updated"))
        .unionByName(
            live.with_counter_keys(updates_df).select(
                *existing_df.columns, first_updated
            )
        )
        .withColumn("fresh_start", when(is_unexpired, None).otherwise(first_updated))
        .withColumn("counting_since", F.max("fresh_start").over(counter_window))
        .filter(first_updated >= col("counting_since"))
        .groupBy("pk", "sk", "metric_date")
        .agg(
            money_sum("metric_value").alias("metric_value"),
            F.max("last_updated").alias("last_updated"),
            F.max("expires_at").alias("expires_at"),
        )
    )


class ExpiringCounters(StreamJob):
    """Counters that expire based on stream time (the latest ``arrived_at``). Batches must be in arrival order.

    The output table doubles as the job's state, so an expired counter leaves no state behind. Stream time is
    committed with the table and never decreases.
    """

    needs_arrival_order = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._alive = SnapshotTable(spark, path, schemas.LIVE_COUNTERS)

    def write_batch(self, records_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it is already committed. Invalid records also advance stream time."""
        progress = self._alive.recover() or {}
        if progress.get("batch") == batch_id:
            return
        latest_arrival = records_df.agg(unix_micros(F.max("arrived_at"))).first()[0]
        if latest_arrival is not None:
            now = max(latest_arrival, progress.get("clock", latest_arrival))
            counters_df = update_counters(self._alive.read(), decode_events(records_df))
            self._alive.rewrite(
                counters_df.filter(unix_micros("expires_at") > now),
                {"batch": batch_id, "clock": now},
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write_batch)

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return unexpired counters. Pass ``now`` to also exclude those that expired while the stream was idle."""
        counters_df = self._alive.read()
        return counters_df.filter(col("expires_at") > now) if now else counters_df
