"""Live metrics that count each event or session once, no matter how often or how late duplicates arrive.

Spark's streaming ``dropDuplicates`` keeps an arbitrary row and shuffles all duplicates of a key to one task. These
jobs track keys in an aggregation instead, which combines duplicates before the shuffle. Each key stores the
timestamp of the batch that introduced it, and a batch adds only the keys that match its own timestamp. Spark
reuses that timestamp when it retries the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    when,
)

from marketmill.functions.measures import money_sum
from marketmill.functions.parsing import empty_to_null
from marketmill.operators.frames import cached
from marketmill.plans import funnels, live
from marketmill.schemas import (
    BIGINT,
    DATE,
    FUNNEL_STAGES,
    INT,
    MONEY_TOTAL,
    TEXT,
    schema_of,
)
from marketmill.sources.updatable import PartitionedTable
from marketmill.streaming.live_table import AdditiveLiveTable

# State holds a row for every key ever seen, so keep it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class SessionFunnel(AdditiveLiveTable):
    """Exact session counts for each funnel stage, by date and platform."""

    schema = schema_of(
        event_date=DATE,
        platform=TEXT,
        **dict.fromkeys(funnels.STAGE_COLUMNS.values(), BIGINT),
    )
    keys = ("event_date", "platform")
    state_settings = _ROCKSDB_STATE_CONF

    def changes(self, events_df: DataFrame) -> DataFrame:
        # Non-funnel events share a null key, which only ensures that their date and platform appear in the output.
        is_funnel_event = col("event_type").isin(*FUNNEL_STAGES) & isnotnull(
            "session_id"
        )
        dedup_keys = (
            when(is_funnel_event, col(name)).alias(name)
            for name in ("event_type", "session_id")
        )
        return (
            events_df.withColumn("batch_time", current_timestamp())
            .groupBy(*self.keys, *dedup_keys)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stage = col("event_type")
        stage_counts = (
            count_if(stage == name).alias(column)
            for name, column in funnels.STAGE_COLUMNS.items()
        )
        super().write_batch(
            batch_df.filter("is_new").groupBy(*self.keys).agg(*stage_counts), batch_id
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn(
                "overall_conversion_pct",
                funnels.conversion_rate("overall_conversion_pct"),
            )
        )


class DeduplicatedMetrics(AdditiveLiveTable):
    """Hourly totals with redeliveries and producer retries deduplicated.

    The deduplication key is ``event_id``, falling back to ``sequence_no`` and ``shard`` when it is missing. The
    record with the earliest ``arrived_at`` is counted, with ties broken by lowest ``sequence_no``, then ``shard``.
    If a later batch contains an earlier duplicate, the previously counted record is retracted.
    """

    schema = schema_of(
        metric_date=DATE,
        metric_hour=INT,
        gmv=MONEY_TOTAL,
        order_count=BIGINT,
        event_count=BIGINT,
    )
    keys = ("metric_date", "metric_hour")
    state_settings = _ROCKSDB_STATE_CONF

    def changes(self, events_df: DataFrame) -> DataFrame:
        event_key = coalesce(
            concat(lit("event:"), empty_to_null(col("event_id"))),
            concat_ws(":", lit("record"), "sequence_no", "shard"),
        )
        purchase_amount = when(live.is_purchase(), col("amount")).alias("purchase")
        record = struct(
            "arrived_at",
            "sequence_no",
            "shard",
            "batch_time",
            *live.hour_keys(),
            purchase_amount,
        )
        return (
            events_df.withColumn("batch_time", current_timestamp())
            .groupBy(event_key.alias("event_key"))
            .agg(
                F.min(record).alias("standing"),
                F.min(struct("batch_time", record.alias("copy")))["copy"].alias(
                    "first_counted"
                ),
                F.max("batch_time").alias("now"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("standing.batch_time = now")) as upserts_df:
            signed_df = upserts_df.select("standing.*", lit(1).alias("sign"))
            updates_df = upserts_df.filter("first_counted.batch_time < now")
            if updates_df.count():
                signed_df = signed_df.union(
                    self._displaced_by(updates_df, batch_id).select(
                        "standing.*", lit(-1)
                    )
                )
            sign = col("sign")
            purchase_amount = col("purchase")
            deltas_df = signed_df.groupBy(*self.keys).agg(
                money_sum(sign * purchase_amount).alias("gmv"),
                F.sum(when(purchase_amount.isNotNull(), sign).otherwise(0)).alias(
                    "order_count"
                ),
                F.sum(sign).alias("event_count"),
            )
            super().write_batch(deltas_df, batch_id)

    def merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return super().merged(existing_df, changes_df).filter("event_count > 0")

    def _displaced_by(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the record to retract for each updated event: the first one counted, or its latest replacement."""
        entries_df = updates_df.select(
            "event_key", "standing", lit(batch_id).cast(BIGINT).alias("batch_id")
        )
        history = PartitionedTable(
            self.spark, f"{self.path}/_overtaking", entries_df.schema, "batch_id"
        )
        history.overwrite_partitions(entries_df, [batch_id])
        previous_df = (
            history.read()
            .filter(col("batch_id") < batch_id)
            .join(updates_df, "event_key", "left_semi")
        )
        candidates_df = previous_df.drop("batch_id").union(
            updates_df.select("event_key", "first_counted")
        )
        return candidates_df.groupBy("event_key").agg(
            F.min("standing").alias("standing")
        )
