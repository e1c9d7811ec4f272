"""Tests that compare each predefined query with its SQL definition on realistic, edge-case and empty tables."""

from pathlib import Path

import pytest

from marketmill import schemas
from marketmill.errors import InsufficientDataError
from marketmill.queries import load_sql_definition
from marketmill.queries.listing import all_queries
from tests.support.compare import assert_matches_sql
from tests.support.rows import write_parquet_file

# Error bounds for these queries are tested in test_estimates.py and test_models.py. All others need a SQL definition.
QUERIES_WITHOUT_SQL = {
    "category_performance_approx",
    "summary_buyer_sketches",
    "user_segments_approx",
    "stream_active_users_approx",
    "stream_metrics_bounded_lateness",
    "rfm_kmeans",
    "rfm_cluster_count_search",
    "buyer_repurchase_model",
}

# These queries depend on buyer segmentation, which requires at least four buyers.
QUERIES_REQUIRING_BUYERS = {
    "user_segments",
    "user_segments_approx",
    "user_segment_summary",
    "user_segment_migration",
    "user_recommendations",
    "rfm_kmeans",
    "segment_gmv_matrix",
    "funnel_by_user_segment",
    "feature_tables_reload",
    "feature_table_truncate_reload",
    "dashboard_snapshot",
    "dashboard_from_warehouse",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name, schema in schemas.TABLES.items():
        write_parquet_file(base_dir / f"{table_name}.parquet", schema, [])
    return str(base_dir)


def _assert_query_matches_sql(spark, query_name: str, data_dir: str) -> None:
    assert_matches_sql(
        all_queries()[query_name](spark, data_dir),
        data_dir,
        load_sql_definition(query_name),
    )


def _assert_handles_empty_input(spark, query_name: str, empty_dir: str) -> None:
    if query_name in QUERIES_REQUIRING_BUYERS:
        with pytest.raises(InsufficientDataError):
            all_queries()[query_name](spark, empty_dir)
    elif query_name in QUERIES_WITHOUT_SQL:
        assert all_queries()[query_name](spark, empty_dir).count() == 0
    else:
        _assert_query_matches_sql(spark, query_name, empty_dir)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        query_name for query_name in all_queries() if f"`{query_name}`" not in docs_text
    ] == []
