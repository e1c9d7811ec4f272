"""Tests for seller scoring and buyer segmentation."""

from datetime import date

import pytest

from marketmill import schemas
from marketmill.errors import InsufficientDataError, UnreadableInputError
from marketmill.jobs.features import FeatureReport, score_sellers, segment_buyers
from marketmill.plans import buyers, segments, sellers
from marketmill.queries.inputs import read_tables
from tests.support.compare import assert_same_rows, collect_by_key, rows_of
from tests.support.rows import days_ago, make_df, order, seller, write_parquet_file

LAST_MONTH = date(2024, 5, 1)


def _make_orders_df(spark, *rows):
    return make_df(spark, schemas.TRANSACTIONS, rows)


def _make_sellers_df(spark, *seller_ids):
    return make_df(spark, schemas.SELLERS, map(seller, seller_ids))


def test_growth_rate_is_clamped_and_zero_when_either_month_is_missing(spark):
    monthly_amounts = {
        "soars": (1, 100),
        "halves": (10, 5),
        "refunds": (10, -30),
        "lapsed": (10, None),
        "new": (None, 10),
    }
    rows = [
        order(seller_id=seller_id, order_date=day, total_amount=amount)
        for seller_id, amounts in monthly_amounts.items()
        for day, amount in zip((LAST_MONTH, days_ago(0)), amounts)
        if amount
    ]
    growth_rates = collect_by_key(
        sellers.score_inputs(
            _make_orders_df(spark, *rows), _make_sellers_df(spark, *monthly_amounts)
        ),
        "seller_id",
        "growth_rate",
    )
    assert growth_rates == {
        "soars": 5,
        "halves": -0.5,
        "refunds": -1,
        "lapsed": 0,
        "new": 0,
    }


def test_lookback_includes_day_90_and_seller_window_ends_at_latest_order_of_any_status(
    spark,
):
    orders_df = _make_orders_df(
        spark,
        order(status="PENDING"),
        order(order_date=days_ago(90)),
        order(order_date=days_ago(91), total_amount=5),
    )
    assert rows_of(
        sellers.score_inputs(orders_df, _make_sellers_df(spark, "s1")).select("gmv_90d")
    ) == [(10,)]
    assert rows_of(
        buyers.rfm_scores(orders_df).select("recency_days", "monetary", "rfm_score")
    ) == [(0, 15, 0)]


def test_segment_label_uses_unrounded_score(spark):
    amounts = {"best": 10_000, "on the edge": 6250, "just below": 6249}
    orders_df = _make_orders_df(
        spark,
        *(
            order(seller_id=seller_id, total_amount=amount)
            for seller_id, amount in amounts.items()
        ),
    )
    sellers_df = _make_sellers_df(spark, *amounts).union(
        make_df(spark, schemas.SELLERS, [seller("idle", rating=1)])
    )
    assert collect_by_key(
        sellers.seller_scores(orders_df, sellers_df),
        "seller_id",
        "composite_score",
        "segment_label",
    ) == {
        "best": (0.9, "TOP"),
        "on the edge": (0.75, "TOP"),
        "just below": (0.75, "GROWING"),
        "idle": (0, "AT_RISK"),
    }


def test_later_orders_do_not_change_historical_scores(spark, awkward_dir):
    orders_df, sellers_df = read_tables(spark, awkward_dir, "transactions", "sellers")
    expected_df = sellers.score_history(
        orders_df.filter("order_date < DATE'2024-06-01'"), sellers_df
    )
    actual_df = sellers.score_history(orders_df, sellers_df).filter(
        "as_of < DATE'2024-06-01'"
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_score_sellers_reports_row_counts_and_skips_write_without_order_dates(
    spark, tmp_path
):
    sellers_path = write_parquet_file(
        tmp_path / "sellers", schemas.SELLERS, [seller("s1"), seller("s2")]
    )
    undated_orders_path = write_parquet_file(
        tmp_path / "undated", schemas.TRANSACTIONS, [order(order_date=None)]
    )
    output_path = tmp_path / "scores"
    assert (
        score_sellers(spark, undated_orders_path, sellers_path, str(output_path))
        is None
    )
    assert not output_path.exists()

    dated_orders_path = write_parquet_file(
        tmp_path / "dated", schemas.TRANSACTIONS, [order()]
    )
    for _ in range(2):
        report = score_sellers(spark, dated_orders_path, sellers_path, str(output_path))
        assert report == FeatureReport(
            2, {"TOP": 0, "GROWING": 1, "STABLE": 0, "AT_RISK": 1}
        )
    assert spark.read.parquet(str(output_path)).count() == 2
    with pytest.raises(UnreadableInputError, match="absent"):
        score_sellers(spark, dated_orders_path, f"{tmp_path}/absent", str(output_path))


def test_scoring_without_sellers_writes_empty_dataset(spark, tmp_path):
    orders_path = write_parquet_file(
        tmp_path / "orders", schemas.TRANSACTIONS, [order()]
    )
    empty_sellers_path = write_parquet_file(tmp_path / "sellers", schemas.SELLERS, [])
    assert (
        score_sellers(
            spark, orders_path, empty_sellers_path, f"{tmp_path}/scores"
        ).rows_written
        == 0
    )


def test_segmentation_breaks_ties_by_id_with_larger_segments_first(spark, tmp_path):
    rows = [
        order(buyer_id=buyer_id, total_amount="0.1")
        for buyer_id in ("b", "a", "", "Z", "é", "c", None)
    ]
    orders_path = write_parquet_file(tmp_path / "orders", schemas.TRANSACTIONS, rows)
    report = segment_buyers(spark, orders_path, f"{tmp_path}/segments")
    assert report == FeatureReport(
        6, {"CHAMPION": 2, "LOYAL": 2, "AT_RISK": 1, "DORMANT": 1}
    )
    clusters = collect_by_key(
        spark.read.parquet(f"{tmp_path}/segments"), "user_id", "cluster_id"
    )
    assert clusters == {"": 0, "Z": 0, "a": 1, "b": 1, "c": 2, "é": 3}


@pytest.mark.parametrize(
    "segment", [buyers.user_segments, buyers.estimated_user_segments]
)
def test_segmentation_raises_with_too_few_buyers(spark, segment):
    with pytest.raises(InsufficientDataError, match="no completed order"):
        segment(_make_orders_df(spark, order(status="PENDING")))
    with pytest.raises(InsufficientDataError, match="found 3"):
        segment(
            _make_orders_df(spark, *(order(buyer_id=buyer_id) for buyer_id in "abc"))
        )


def test_migration_labels_all_buyers_new_when_previous_month_has_too_few_buyers(spark):
    orders_df = _make_orders_df(
        spark,
        order(buyer_id="a", order_date=LAST_MONTH),
        *(order(buyer_id=buyer_id) for buyer_id in "abcd"),
    )
    transitions = collect_by_key(
        buyers.segment_migration(orders_df), "to_label", "from_label", "share_pct"
    )
    assert transitions == dict.fromkeys(schemas.BUYER_SEGMENTS, ("NEW", 25))


def test_buyer_drops_out_of_rolling_window_after_91_days(spark):
    orders_df = _make_orders_df(
        spark, *(order(order_date=days_ago(age)) for age in (200, 199, 0))
    )
    activity_by_date = collect_by_key(
        buyers.rolling_activity(orders_df), "as_of", "buyers_90d", "gmv_90d"
    )
    assert len(activity_by_date) == 201
    assert [activity_by_date[days_ago(age)] for age in (199, 110, 109, 108, 0)] == [
        (1, 20),
        (1, 20),
        (1, 10),
        (0, 0),
        (1, 10),
    ]


def test_recommendations_are_filtered_by_segment_and_capped_at_100_rows(spark):
    rows = [
        {"user_id": f"b{n:03}", "monetary": float(n), "segment_label": "AB"[n % 2]}
        for n in range(150)
    ]
    segments_df = make_df(spark, schemas.USER_SEGMENTS, rows)
    assert collect_by_key(
        segments.recommended_users(segments_df, "A", 2), "list_rank", "user_id"
    ) == {1: "b148", 2: "b146"}
    assert segments.recommended_users(segments_df, schemas.ALL, 500).count() == 100
    assert segments.recommended_users(segments_df, "unheard of").count() == 0
