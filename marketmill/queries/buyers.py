"""Queries that analyze buyers and order values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from marketmill.jobs.features import train_repurchase_model
from marketmill.operators.ranking import ntile_from_rank, global_rank
from marketmill.operators.scaling import min_max_scale
from marketmill.plans import buyers, clusters
from marketmill.sources.parquet import read_table
from marketmill.sources.scratch import new_scratch_path


def min_max_scaled_orders(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("quantity", "unit_price", "total_amount"),
) -> DataFrame:
    """Min-max scale the given numeric order columns to the range [0, 1]."""
    scaled_names = {name: f"{name}_scaled" for name in columns}
    return min_max_scale(
        read_table(spark, data_dir, "transactions"), scaled_names
    ).select("transaction_id", *scaled_names.values())


def order_value_quartiles(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Rank all orders by descending value and split them into equal-sized groups."""
    orders = read_table(spark, data_dir, "transactions").select(
        "transaction_id", "total_amount"
    )
    ranked, row_count = global_rank(
        orders, [desc("total_amount"), "transaction_id"], "value_rank"
    )
    quartile = (
        ntile_from_rank(col("value_rank"), row_count, groups)
        .cast("int")
        .alias("quartile")
    )
    return ranked.select("value_rank", *orders.columns, quartile)


def buyer_rfm_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) z-scores and combined score."""
    return buyers.rfm_scores(read_table(spark, data_dir, "transactions"))


def user_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by approximate score quartiles instead of a global ranking."""
    return buyers.estimated_user_segments(read_table(spark, data_dir, "transactions"))


def user_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer transitions between segments since the end of the previous month."""
    return buyers.segment_migration(read_table(spark, data_dir, "transactions"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of first-time buyers."""
    return buyers.cohort_retention(read_table(spark, data_dir, "transactions"))


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active buyers and revenue for each day over a rolling 90-day window."""
    return buyers.rolling_activity(read_table(spark, data_dir, "transactions"))


def rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means clusters that the four equal-sized buyer segments approximate."""
    return clusters.refine_segments(read_table(spark, data_dir, "transactions"))


def rfm_cluster_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers with k from 2 to 8 to evaluate whether four is the right number of clusters."""
    return clusters.compare_cluster_counts(read_table(spark, data_dir, "transactions"))


def buyer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted repurchase probability and actual outcome for the final 30-day holdout."""
    return train_repurchase_model(
        read_table(spark, data_dir, "transactions"),
        new_scratch_path(spark, "repurchase-model"),
    )
