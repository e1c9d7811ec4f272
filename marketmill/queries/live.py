"""Queries that run the streaming jobs over all retained stream records and report on their output tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans import live
from marketmill.queries.inputs import read_stream_events
from marketmill.queries.periods import DAY
from marketmill.sources.parquet import (
    read_parquet,
    read_table,
    table_path,
    write_parquet,
)
from marketmill.sources.scratch import new_scratch_path
from marketmill.streaming.archive import EventArchive
from marketmill.streaming.counters import (
    ActiveUsers,
    HourlyCounters,
    WatermarkedMetrics,
)
from marketmill.streaming.distinct import DeduplicatedMetrics, SessionFunnel
from marketmill.streaming.expiry import ExpiringCounters
from marketmill.streaming.job import StreamJob
from marketmill.streaming.records import start_record_stream


def _run_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    start_record_stream(job, table_path(data_dir, "stream_records")).awaitTermination()
    return job.read()


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real-time revenue, order and activity counters per hour."""
    return _run_and_read(
        HourlyCounters(spark, new_scratch_path(spark, "counters")), data_dir
    ).drop("metric_date")


def realtime_metrics_lookup(
    spark: SparkSession, data_dir: str, day: date = DAY, hour: int | None = None
) -> DataFrame:
    """Look up a day's counters in the output table, one row per hour, filling missing counters with zero."""
    return live.look_up(
        _run_and_read(
            HourlyCounters(spark, new_scratch_path(spark, "counters")), data_dir
        ),
        day,
        hour,
    )


def stream_metric_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired counters, given a TTL of 48 hours from each counter's last update."""
    return _run_and_read(
        ExpiringCounters(spark, new_scratch_path(spark, "counters")), data_dir
    ).drop("metric_date")


def stream_metrics_bounded_lateness(
    spark: SparkSession, data_dir: str, delay: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Compute hourly totals with a watermark to bound state, counting events that are up to ``delay`` late."""
    return _run_and_read(
        WatermarkedMetrics(spark, new_scratch_path(spark, "metrics"), delay), data_dir
    )


def stream_deduplicated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals, deduplicating redeliveries and producer retries."""
    return _run_and_read(
        DeduplicatedMetrics(spark, new_scratch_path(spark, "metrics")), data_dir
    )


def stream_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and approximate distinct user count per hour."""
    return _run_and_read(
        ActiveUsers(spark, new_scratch_path(spark, "active-users")), data_dir
    )


def stream_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real-time conversion funnel per day and platform."""
    return _run_and_read(
        SessionFunnel(spark, new_scratch_path(spark, "funnel")), data_dir
    )


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all parseable records by date as typed events, and return the archive."""
    return _run_and_read(
        EventArchive(spark, new_scratch_path(spark, "events")), data_dir
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job and return the unparseable records routed to the dead-letter output."""
    archive = EventArchive(spark, new_scratch_path(spark, "events"))
    _run_and_read(archive, data_dir)
    return archive.dead_letters()


def hourly_metrics_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and write hourly metrics in batch mode, by UTC hour and with exact distinct user counts."""
    metrics = live.utc_hourly_metrics(read_stream_events(spark, data_dir))
    output = new_scratch_path(spark, "metrics")
    write_parquet(metrics, output)
    return read_parquet(spark, output, metrics.schema)


def live_vs_booked_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the real-time counters' daily revenue and order counts with completed transactions."""
    counters = live.hourly_counters(read_stream_events(spark, data_dir))
    return live.reconcile_counters_with_orders(
        counters, read_table(spark, data_dir, "transactions")
    )


def stream_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of events and revenue per shard, to help choose a watermark delay."""
    return live.lateness_profile(read_stream_events(spark, data_dir))
