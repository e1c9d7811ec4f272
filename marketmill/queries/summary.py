"""Materialized daily summaries and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.jobs import summary as summary_jobs
from marketmill.jobs import tables
from marketmill.plans import cleaning, summary
from marketmill.queries.inputs import read_cleaned_upload, read_tables
from marketmill.queries.periods import YEAR, Period
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import read_table
from marketmill.sources.scratch import new_scratch_path


def _read_orders_and_parcels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "transactions", "shipments")


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reporting table of orders and shipments by date, category, province and payment method."""
    with Warehouse.scratch(spark) as warehouse:
        summary_jobs.refresh_summary(
            warehouse, *_read_orders_and_parcels(spark, data_dir)
        ).check()
        return warehouse.read(tables.DAILY_SUMMARY)


def daily_summary_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary without join fan-out, so an order with multiple shipments is counted once."""
    return summary.daily_summary(
        *_read_orders_and_parcels(spark, data_dir), count_per_parcel=False
    )


def daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary partitioned by date, then refresh only the dates affected by the upload."""
    existing_dfs = _read_orders_and_parcels(spark, data_dir)
    upload_dfs = (
        read_cleaned_upload(spark, data_dir, rules)
        for rules in (cleaning.TRANSACTIONS, cleaning.SHIPMENTS)
    )
    table = summary_jobs.partitioned_summary_table(
        spark, new_scratch_path(spark, "daily-summary")
    )
    table.overwrite(summary.daily_summary(*existing_dfs))
    summary_jobs.refresh_affected_dates(table, *existing_dfs, *upload_dfs)
    return table.read()


def sales_report_by_category(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Report sales by category for a period, using the materialized summary."""
    return summary.sales_report(
        daily_summary_refresh(spark, data_dir), "category", *period
    )


def sales_report_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by buyer province for the last 30 days, using the materialized summary."""
    return summary.sales_report(daily_summary_refresh(spark, data_dir), "province")


def sales_report_weighted(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compare actual revenue and order value per category with the standard report's figures."""
    return summary.weighted_sales_report(
        *_read_orders_and_parcels(spark, data_dir), *period
    )


def summary_buyer_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and approximate distinct buyers per week and month from persisted daily sketches."""
    transactions = read_table(spark, data_dir, "transactions")
    return summary.buyers_per_period(
        summary_jobs.write_buyer_sketches(
            transactions, new_scratch_path(spark, "sketches")
        )
    )
