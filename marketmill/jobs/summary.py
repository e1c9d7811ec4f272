"""Full and incremental refreshes of the stored daily summaries."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.jobs import tables
from marketmill.jobs.load import LoadResult, outcome_of
from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.frames import get_distinct_dates, filter_by_dates
from marketmill.operators.joins import upsert_by_key, prefilter_by_keys
from marketmill.plans import summary
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import read_parquet, write_parquet
from marketmill.sources.scratch import checkpointed
from marketmill.sources.updatable import PartitionedTable


def refresh_summary(
    warehouse: Warehouse,
    transactions: DataFrame,
    shipments: DataFrame,
    hot_keys: Sequence[str] | None = None,
) -> LoadResult:
    """Fully rebuild ``reporting.daily_summary``. On failure, the table keeps its existing rows."""

    def refresh() -> None:
        warehouse.create_namespaces()
        warehouse.replace_rows(
            tables.DAILY_SUMMARY,
            summary.daily_summary(transactions, shipments, crowded=hot_keys),
        )

    return outcome_of(tables.DAILY_SUMMARY, refresh)


def refresh_from_staging(warehouse: Warehouse) -> LoadResult:
    """Rebuild the summary from the staging tables, whose bucketing avoids a shuffle in the join."""
    staging_tables = (tables.TRANSACTIONS, tables.SHIPMENTS)
    hot_keys = sorted(
        {key for table in staging_tables for key in warehouse.version(table).crowded}
    )
    return refresh_summary(warehouse, *map(warehouse.read, staging_tables), hot_keys)


def partitioned_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily summary table, partitioned by order date so that dates can be refreshed individually."""
    return PartitionedTable(spark, path, schemas.DAILY_SUMMARY, "order_date")


def refresh_affected_dates(
    table: PartitionedTable,
    orders: DataFrame,
    shipments: DataFrame,
    new_orders: DataFrame,
    new_shipments: DataFrame,
) -> list[date | None]:
    """Recompute and overwrite only the date partitions affected by a cleaned upload, and return those dates.

    ``orders`` and ``shipments`` are the existing rows before the upload is merged into them.
    """
    checkpoint_tasks = [partial(checkpointed, df) for df in (new_orders, new_shipments)]
    new_orders, new_shipments = run_in_parallel(table.spark, checkpoint_tasks)
    replaced_shipments = checkpointed(
        summary.find_replaced_parcels(shipments, new_shipments)
    )
    dates = get_distinct_dates(
        summary.find_affected_dates(
            orders, new_orders, new_shipments, replaced_shipments
        ),
        "order_date",
    )
    existing_orders = filter_by_dates(orders, "order_date", dates).select(
        *summary.ORDER_COLUMNS
    )
    affected_orders = checkpointed(
        upsert_by_key(existing_orders, new_orders, "transaction_id")
    )
    all_shipments = shipments.unionByName(new_shipments.select(shipments.columns))
    affected_shipments = checkpointed(
        prefilter_by_keys(
            all_shipments.select(*summary.PARCEL_COLUMNS),
            affected_orders,
            "transaction_id",
        )
    )
    table.overwrite_partitions(
        summary.daily_summary(
            affected_orders, affected_shipments, withdrawn=replaced_shipments
        ),
        dates,
    )
    return dates


def write_buyer_sketches(transactions: DataFrame, path: str) -> DataFrame:
    """Overwrite the daily buyer sketches at ``path`` and read them back."""
    sketches = summary.daily_buyer_sketches(transactions)
    write_parquet(sketches, path)
    return read_parquet(transactions.sparkSession, path, sketches.schema)
