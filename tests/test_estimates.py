"""Tests that compare approximate queries with exact results."""

from collections import Counter

from pyspark.sql.functions import col

from marketmill.functions.sketches import estimate_distinct_count
from marketmill.queries import buyers, live, sales, load_sql_definition, summary
from marketmill.schemas import BUYER_SEGMENTS
from tests.support.compare import rows_of, fetch_sql_rows


def _assert_estimates_within_tolerance(
    df, exact_rows: list[tuple], estimates: int
) -> None:
    """Assert that the last ``estimates`` columns are within max(5%, 2) of the exact values and the rest are equal."""
    rows = rows_of(df)
    estimates_by_key = {row[:-estimates]: row[-estimates:] for row in rows}
    assert len(rows) == len(exact_rows) > 0
    for row in exact_rows:
        for estimate, exact in zip(
            estimates_by_key[row[:-estimates]], row[-estimates:]
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2), row


def test_approx_category_performance_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT
            category, count(*), sum(total_amount),
            count(DISTINCT transaction_id), count(DISTINCT seller_id), count(DISTINCT buyer_id)
        FROM transactions
        GROUP BY category
    """
    _assert_estimates_within_tolerance(
        sales.category_performance_approx(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
        estimates=3,
    )


def test_weekly_and_monthly_buyers_from_daily_sketches_are_within_tolerance(
    spark, data_dir
):
    exact_rows = fetch_sql_rows(
        data_dir, load_sql_definition("exact_buyers_per_period")
    )
    _assert_estimates_within_tolerance(
        summary.summary_buyer_sketches(spark, data_dir), exact_rows, estimates=1
    )


def test_approx_hourly_active_users_are_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(data_dir, load_sql_definition("exact_hourly_users"))
    _assert_estimates_within_tolerance(
        live.stream_active_users_approx(spark, data_dir), exact_rows, estimates=1
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    ids_df = spark.range(0, 300_000, numPartitions=1).select(col("id").cast("string"))
    estimate, estimate_with_duplicates = (
        df.agg(estimate_distinct_count("id")).first()[0]
        for df in (ids_df, ids_df.union(ids_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates
    assert abs(estimate - 300_000) < 0.03 * 300_000


def test_approx_segments_are_ordered_by_score_and_balanced(spark, data_dir):
    scores = {
        row[:4]: round(row[-1], 9)
        for row in fetch_sql_rows(data_dir, load_sql_definition("buyer_rfm_zscores"))
    }
    rows = rows_of(buyers.user_segments_approx(spark, data_dir))
    assert sorted(row[:4] for row in rows) == sorted(scores)
    assert all(label == BUYER_SEGMENTS[cluster] for *_, cluster, label in rows)

    ranked_clusters = sorted({(-scores[row[:4]], row[4]) for row in rows})
    assert len(ranked_clusters) == len(set(scores.values()))
    assert [cluster for _, cluster in ranked_clusters] == sorted(
        cluster for _, cluster in ranked_clusters
    )
    tolerance = 0.01 * len(rows) + 1 + max(Counter(scores.values()).values())
    for quartile in (1, 2, 3):
        assert (
            abs(sum(row[4] < quartile for row in rows) - quartile * len(rows) / 4)
            <= tolerance
        )


def test_bounded_lateness_drops_only_late_events(spark, data_dir):
    metrics_by_hour = {
        row[:2]: row[2:]
        for row in rows_of(live.stream_metrics_bounded_lateness(spark, data_dir))
    }
    for day, hour, gmv, order_count, event_count, late_count in fetch_sql_rows(
        data_dir, load_sql_definition("timely_hourly_totals")
    ):
        actual = metrics_by_hour.pop((day, hour), (0, 0, 0))
        dropped_count = event_count - actual[2]
        assert 0 <= order_count - actual[1] <= dropped_count <= late_count
        assert dropped_count or actual == (gmv, order_count, event_count)
    assert not metrics_by_hour
