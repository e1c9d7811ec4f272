"""Hourly revenue, order and activity counters.

Running totals are held in Spark's aggregation state. Each task partially aggregates its records to one row per hour
before the shuffle, so the current hour does not cause skew even though it receives nearly all records.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from marketmill import schemas
from marketmill.functions.clock import to_microseconds
from marketmill.functions.measures import money_sum
from marketmill.functions.sketches import estimate_distinct_count
from marketmill.plans import live
from marketmill.schemas import BIGINT, DATE, TIMESTAMP, INT, MONEY_TOTAL, schema_of
from marketmill.streaming.live_table import LiveTable


class HourlyCounters(LiveTable):
    """Live counters keyed by ``pk`` and ``sk``. Every valid record is counted, however late, and nothing expires."""

    schema = schemas.LIVE_COUNTERS
    keys = ("metric_date", "pk", "sk")

    def changes(self, events_df: DataFrame) -> DataFrame:
        return live.hourly_counters(events_df)


class ActiveUsers(LiveTable):
    """Hourly event counts and approximate distinct users. The state for each hour is one bounded-size sketch."""

    schema = schema_of(
        metric_date=DATE, metric_hour=INT, event_count=BIGINT, active_users=BIGINT
    )
    keys = ("metric_date", "metric_hour")

    def changes(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*live.hour_keys()).agg(
            count("*").alias("event_count"),
            estimate_distinct_count("user_id").alias("active_users"),
        )


class WatermarkedMetrics(LiveTable):
    """Hourly totals with bounded state: a window closes once event time is ``delay`` past its end.

    A closed window keeps its stored totals and drops late events. An event timestamped implausibly far ahead of
    its arrival would advance the watermark and close every open window. Its state is therefore keyed by its
    arrival hour, ``open_hour``, while it still counts toward the hour in its own timestamp.
    """

    schema = schema_of(
        metric_date=DATE,
        metric_hour=INT,
        open_hour=TIMESTAMP,
        gmv=MONEY_TOTAL,
        order_count=BIGINT,
        event_count=BIGINT,
    )
    keys = ("metric_date", "metric_hour", "open_hour")
    needs_arrival_order = True

    def __init__(
        self, spark: SparkSession, path: str, delay: timedelta = timedelta(hours=48)
    ):
        super().__init__(spark, path)
        self.delay = delay

    def changes(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.withColumn("clock", live.watermark_event_time())
            .withWatermark("clock", f"{to_microseconds(self.delay)} microseconds")
            .groupBy(window("clock", "1 hour"), *live.hour_keys())
            .agg(*live.event_totals())
            .withColumn("open_hour", col("window.start"))
            .drop("window")
        )

    def read(self) -> DataFrame:
        """Return one row per hour. As in the live counters, ``active_users`` is an event count."""
        return (
            self.table.read()
            .groupBy("metric_date", "metric_hour")
            .agg(
                money_sum("gmv").alias("gmv"),
                F.sum("order_count").alias("order_count"),
                F.sum("event_count").alias("active_users"),
            )
        )
