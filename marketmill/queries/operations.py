"""Operational queries for batch run monitoring and the dashboard."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill.jobs import tables
from marketmill.jobs.dashboard import (
    create_counters_job,
    serve_dashboard,
    store_shop_events,
)
from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.frames import union_all
from marketmill.plans import dashboard, live, runs, summary
from marketmill.plans.requests import validate_requests
from marketmill.queries.inputs import (
    read_tables,
    read_stream_events,
    compute_scores_and_segments,
)
from marketmill.queries.periods import DASHBOARDS, DAY, HOUR, YEAR, Period
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import read_table, table_path
from marketmill.sources.scratch import new_scratch_path
from marketmill.sources.updatable import SnapshotTable
from marketmill.streaming.records import start_record_stream


def run_step_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each step in each batch run, and each run's current step."""
    return runs.step_states(read_table(spark, data_dir, "run_events"))


def run_step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, hangs and durations per step across all batch runs."""
    return runs.step_reliability(read_table(spark, data_dir, "run_events"))


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch run's status, timestamps, current step and last error."""
    return runs.run_statuses(read_table(spark, data_dir, "run_events"))


def request_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to the runs they triggered, and report the run time spent on invalid requests."""
    requests, events = read_tables(spark, data_dir, "ingest_requests", "run_events")
    return runs.request_outcomes(validate_requests(requests), events)


def recent_runs(
    spark: SparkSession, data_dir: str, limit: int = runs.DEFAULT_RUN_LIMIT
) -> DataFrame:
    """Return the most recently started batch runs with their status and timestamps."""
    return runs.recent_runs(read_table(spark, data_dir, "run_events"), limit)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for all five dashboard widgets, write them to a snapshot table and read them back."""
    orders, parcels = read_tables(spark, data_dir, "transactions", "shipments")
    seller_scores, user_segments = compute_scores_and_segments(spark, data_dir)
    sources = dashboard.DashboardSources(
        counters=live.hourly_counters(read_stream_events(spark, data_dir)),
        daily_summary=summary.daily_summary(orders, parcels),
        user_events=read_table(spark, data_dir, "user_events"),
        seller_scores=seller_scores,
        user_segments=user_segments,
    )
    snapshot = SnapshotTable(
        spark, new_scratch_path(spark, "dashboard"), dashboard.SCHEMA
    )
    snapshot.overwrite(dashboard.widget_figures(sources, DAY, HOUR, *YEAR))
    return snapshot.read()


def dashboard_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    requests: Iterable[tuple[date, int, Period | None]] = DASHBOARDS,
) -> DataFrame:
    """Load a warehouse once, then serve each (day, hour, period) dashboard request using only its tables."""
    orders, parcels, events = read_tables(
        spark, data_dir, "transactions", "shipments", "user_events"
    )
    feature_loads = zip(
        (table.without_limits() for table in tables.FEATURE_TABLES),
        compute_scores_and_segments(spark, data_dir),
    )
    table_loads = [
        (tables.DAILY_SUMMARY, summary.daily_summary(orders, parcels)),
        *feature_loads,
    ]
    with Warehouse.scratch(spark) as warehouse:
        warehouse.create_namespaces()
        load_tasks = [
            lambda: start_record_stream(
                create_counters_job(warehouse), table_path(data_dir, "stream_records")
            ).awaitTermination(),
            partial(store_shop_events, warehouse, events),
            *(
                partial(warehouse.replace_rows, *table_load)
                for table_load in table_loads
            ),
        ]
        run_in_parallel(spark, load_tasks)
        return union_all(serve_dashboard(warehouse, *request) for request in requests)
