"""Serve the dashboard for any day from a warehouse's stored tables.

The batch pipeline maintains the summary and both feature tables. A streaming job maintains the live counters, and
``store_shop_events`` writes the exported shop events.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketmill import schemas
from marketmill.errors import UnreadableInputError
from marketmill.functions.parsing import written_date
from marketmill.jobs import tables
from marketmill.plans.dashboard import DashboardSources, widget_measures
from marketmill.plans.summary import DEFAULT_PERIOD_DAYS
from marketmill.sources.catalog import Warehouse
from marketmill.sources.files import Folder
from marketmill.sources.parquet import read_date_range, write_partitioned_by_day
from marketmill.streaming.counters import HourlyCounters

COUNTERS = "live/counters"
SHOP_EVENTS = "live/shop_events"


def create_counters_job(warehouse: Warehouse) -> HourlyCounters:
    """Create the streaming job that maintains the warehouse's live counters."""
    return HourlyCounters(warehouse.spark, warehouse.path(COUNTERS))


def store_shop_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the stored shop events with ``events`` as is, partitioned by the local date in ``event_timestamp``."""
    write_partitioned_by_day(
        events.withColumn("day", written_date(col("event_timestamp"))),
        warehouse.path(SHOP_EVENTS),
        "day",
    )


def serve_dashboard(
    warehouse: Warehouse, day: date, hour: int, period: tuple[date, date] | None = None
) -> DataFrame:
    """Return the metrics for all widgets. Sales cover ``period``, by default ``day`` and the preceding 30 days.

    This is read-only, and reads only that day's partitions of the counters and events. Raises
    ``UnreadableInputError`` with the table name if a table is missing.
    """
    for table in (COUNTERS, SHOP_EVENTS):
        if not Folder(warehouse.spark, warehouse.root).exists(table):
            raise UnreadableInputError(
                f"the warehouse at {warehouse.root} has no table {table}"
            )
    sources = DashboardSources(
        counters=create_counters_job(warehouse).table.read([day]),
        daily_summary=warehouse.read_stored(tables.DAILY_SUMMARY),
        user_events=read_date_range(
            warehouse.spark, warehouse.path(SHOP_EVENTS), schemas.USER_EVENTS, day, day
        ),
        seller_scores=warehouse.read_stored(tables.SELLER_SCORES),
        user_segments=warehouse.read_stored(tables.USER_SEGMENTS),
    )
    return widget_measures(
        sources, day, hour, *(period or (day - timedelta(DEFAULT_PERIOD_DAYS), day))
    )
