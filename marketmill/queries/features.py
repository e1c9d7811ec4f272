"""Queries for seller scores, buyer segments, their feature tables and the reports derived from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.jobs import features, load, tables
from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.frames import empty_dataframe
from marketmill.plans import buyers, cleaning, segments, sellers
from marketmill.queries.inputs import (
    read_cleaned_upload,
    read_tables,
    compute_scores_and_segments,
)
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import read_parquet, read_table, table_path
from marketmill.sources.scratch import new_scratch_path


def _score_sellers(
    spark: SparkSession, data_dir: str, output: str
) -> features.FeatureReport | None:
    return features.score_sellers(
        spark,
        table_path(data_dir, "transactions"),
        table_path(data_dir, "sellers"),
        output,
    )


def _segment_buyers(
    spark: SparkSession, data_dir: str, output: str
) -> features.FeatureReport:
    return features.segment_buyers(spark, table_path(data_dir, "transactions"), output)


def seller_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every seller, write the feature dataset and read it back."""
    output = new_scratch_path(spark, "seller-scores")
    if not _score_sellers(spark, data_dir, output):
        return empty_dataframe(spark, schemas.SELLER_SCORES)
    return read_parquet(spark, output, schemas.SELLER_SCORES)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split buyers into four equal-sized segments, write the feature dataset and read it back."""
    output = new_scratch_path(spark, "user-segments")
    _segment_buyers(spark, data_dir, output)
    return read_parquet(spark, output, schemas.USER_SEGMENTS)


def seller_score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled revenue, completion and growth features used to score each seller."""
    return sellers.score_inputs(
        *read_tables(spark, data_dir, "transactions", "sellers")
    )


def seller_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller scores as of each month, along with the previous month's segment."""
    return sellers.score_history(
        *read_tables(spark, data_dir, "transactions", "sellers")
    )


def feature_tables_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate both feature tables from newly written scores and segments, and return their row counts."""
    with Warehouse.scratch(spark) as warehouse:
        jobs = {"seller_scores": _score_sellers, "user_segments": _segment_buyers}
        output_paths = {name: warehouse.path("features", name) for name in jobs}
        run_in_parallel(
            spark,
            [
                partial(job, spark, data_dir, output_paths[name])
                for name, job in jobs.items()
            ],
        )
        return load.reload_feature_tables(warehouse, output_paths)


def feature_table_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segment table from existing orders, then truncate and reload it from the upload only."""
    with Warehouse.scratch(spark) as warehouse:
        warehouse.create_namespaces()
        warehouse.create(tables.USER_SEGMENTS)
        order_dfs = (
            read_table(spark, data_dir, "transactions"),
            read_cleaned_upload(spark, data_dir, cleaning.TRANSACTIONS),
        )
        for segments_df in run_in_parallel(
            spark, [partial(buyers.user_segments, orders) for orders in order_dfs]
        ):
            warehouse.replace_rows(tables.USER_SEGMENTS.without_limits(), segments_df)
        return warehouse.read(tables.USER_SEGMENTS)


def seller_recommendations(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = None,
    limit: int = segments.DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top sellers by score, overall and per segment, from the written scores."""
    return segments.recommended_sellers(seller_scores(spark, data_dir), segment, limit)


def user_recommendations(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = None,
    limit: int = segments.DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top buyers by recent spend, overall and per segment, from the written segments."""
    return segments.recommended_users(user_segments(spark, data_dir), segment, limit)


def seller_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller count and mean score per segment."""
    scores = sellers.seller_scores(
        *read_tables(spark, data_dir, "transactions", "sellers")
    )
    return segments.seller_segment_summary(scores)


def user_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count and mean recent spend per segment."""
    return segments.user_segment_summary(
        buyers.user_segments(read_table(spark, data_dir, "transactions"))
    )


def segment_gmv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by buyer segment and seller segment."""
    return segments.revenue_matrix(
        read_table(spark, data_dir, "transactions"),
        *compute_scores_and_segments(spark, data_dir)
    )
