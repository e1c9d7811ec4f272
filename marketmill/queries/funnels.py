"""Conversion funnels over the exported shop events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.jobs.export import export_csv
from marketmill.plans import buyers, funnels
from marketmill.queries.inputs import read_tables
from marketmill.queries.periods import DAY
from marketmill.schemas import ALL
from marketmill.sources.parquet import read_table
from marketmill.sources.scratch import new_scratch_path


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel stage per day and platform, with conversion rates."""
    return funnels.session_funnel(read_table(spark, data_dir, "user_events"))


def funnel_event_counts(
    spark: SparkSession, data_dir: str, day: date = DAY, platform: str = ALL
) -> DataFrame:
    """Count one day's users and events per event type, in funnel order, and export the result as CSV."""
    counts = funnels.event_counts(
        read_table(spark, data_dir, "user_events"), day, platform
    )
    return export_csv(counts, new_scratch_path(spark, "results"))


def user_funnel_for_day(
    spark: SparkSession, data_dir: str, day: date = DAY
) -> DataFrame:
    """Compute one day's funnel by distinct users, overall and per platform."""
    return funnels.user_funnel(read_table(spark, data_dir, "user_events"), day)


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach view, cart, checkout and purchase in that order, with time to convert."""
    return funnels.ordered_funnel(read_table(spark, data_dir, "user_events"))


def funnel_by_user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each buyer segment and for visitors with no completed orders."""
    segments = buyers.user_segments(read_table(spark, data_dir, "transactions"))
    return funnels.funnel_by_segment(
        read_table(spark, data_dir, "user_events"), segments
    )


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, carts, abandoned carts and completed revenue per product."""
    return funnels.product_conversion(
        *read_tables(spark, data_dir, "user_events", "transactions")
    )
