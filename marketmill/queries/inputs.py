"""Shared inputs for the predefined queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketmill.functions.measures import is_completed
from marketmill.jobs.parallel import run_in_parallel
from marketmill.plans import buyers, cleaning, sellers
from marketmill.plans.cleaning import CleaningRules
from marketmill.sources.parquet import read_table
from marketmill.streaming.events import decode_events


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in table_names]


def read_raw_upload(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    """Read a dataset's raw upload, in which all columns are strings."""
    return read_table(spark, data_dir, f"raw_{rules.name}")


def read_cleaned_upload(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    """Read a dataset's raw upload and apply its cleaning rules."""
    return cleaning.clean(read_raw_upload(spark, data_dir, rules), rules)


def read_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stream records in batch mode and decode them into events."""
    return decode_events(read_table(spark, data_dir, "stream_records"))


def compute_scores_and_segments(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Compute seller scores and buyer segments in parallel, without writing the feature datasets."""
    orders, seller_profiles = read_tables(spark, data_dir, "transactions", "sellers")
    order_date = col("order_date")
    latest_order_date, latest_completed_date = orders.agg(
        F.max(order_date), F.max(when(is_completed(), order_date))
    ).first()
    score_sellers = partial(
        sellers.seller_scores, orders, seller_profiles, latest_order_date
    )
    return run_in_parallel(
        spark,
        [score_sellers, partial(buyers.user_segments, orders, latest_completed_date)],
    )
