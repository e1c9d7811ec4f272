"""Tests for the sales, summary, funnel and run reports, using inputs with hand-computable results."""

import random
from datetime import date

import pytest

from marketmill import schemas
from marketmill.errors import InvalidRequestError
from marketmill.plans import fulfilment, funnels, runs, sales, summary
from tests.support.awkward import run_events
from tests.support.compare import assert_same_rows, collect_by_key, rows_of
from tests.support.rows import TODAY, days_ago, event, make_df, order, shipment, seller


def _make_orders_df(spark, *rows):
    return make_df(spark, schemas.TRANSACTIONS, rows)


@pytest.mark.parametrize(
    ("count_per_parcel", "gmv", "aov"), [(True, 80, 16), (False, 60, 20)]
)
def test_daily_summary_counts_order_per_shipment_unless_disabled(
    spark, count_per_parcel, gmv, aov
):
    orders_df = _make_orders_df(
        spark, order("t1"), order("t1"), order("t2", total_amount=40)
    )
    shipments = [
        shipment("h1"),
        shipment("h2", actual_arrival=None),
        shipment("h3", transaction_id="t2", actual_arrival=TODAY),
    ]
    summary_df = summary.daily_summary(
        orders_df, make_df(spark, schemas.SHIPMENTS, shipments), count_per_parcel
    )
    metrics_df = summary_df.select(
        "order_count", "gmv", "aov", "avg_delivery_days", "total_shipping_cost"
    )
    assert rows_of(metrics_df) == [(2, gmv, aov, 4 / 3, 10)]


def test_daily_summary_join_shuffles_each_order_once(spark, settings, event_log):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    ids = [f"t{i}" for i in range(3000)]
    orders_df = _make_orders_df(spark, *map(order, ids))
    shipments_df = make_df(
        spark, schemas.SHIPMENTS, (shipment(transaction_id=key) for key in ids)
    )
    with event_log.watch() as activity:
        actual = collect_by_key(
            summary.daily_summary(orders_df, shipments_df),
            "order_date",
            "order_count",
            "total_shipping_cost",
        )
    assert actual == {TODAY: (3000, 6000)}
    assert activity.rows_shuffled() < 2.1 * len(ids)


@pytest.mark.parametrize("hot", ["t1", "", None])
@pytest.mark.parametrize(("hot_orders", "hot_parcels"), [(1, 1), (3000, 1), (1, 3000)])
def test_daily_summary_handles_duplicate_empty_and_null_join_keys(
    spark, settings, event_log, hot, hot_orders, hot_parcels
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    other_keys = [key for key in ("t1", "", None) if key != hot]
    undated_orders = (
        order(key, order_date=None, category=None) for key in ("t1", "t1", "", None)
    )
    orders_df = _make_orders_df(
        spark, *map(order, [hot] * hot_orders), *undated_orders, *map(order, other_keys)
    )
    shipments_df = make_df(
        spark,
        schemas.SHIPMENTS,
        (shipment(transaction_id=key) for key in [hot] * hot_parcels + other_keys),
    )
    with event_log.watch() as activity:
        actual = collect_by_key(
            summary.daily_summary(orders_df, shipments_df),
            "order_date",
            "order_count",
            "gmv",
        )

    def get_join_fanout(key: str | None) -> int:
        return hot_parcels if key == hot and key is not None else 1

    undated_row_count = (
        2 * get_join_fanout("t1") + get_join_fanout("") + get_join_fanout(None)
    )
    assert actual == {
        TODAY: (2, 10 * (hot_orders * get_join_fanout(hot) + 2)),
        None: (2, 10 * undated_row_count),
    }
    assert activity.most_rows_shuffled_to_a_task() < 100


def test_sales_report_defaults_to_last_31_days(spark):
    rows = [
        {"order_date": days_ago(age), "buyer_province": str(age), "gmv": age}
        for age in (0, 30, 31)
    ]
    summary_df = make_df(spark, schemas.DAILY_SUMMARY, rows)
    for grouping in ("province", "buyer_province"):
        assert rows_of(
            summary.sales_report(summary_df, grouping).select("dimension")
        ) == [("30",), ("0",)]
    with pytest.raises(InvalidRequestError, match="seller_id"):
        summary.sales_report(summary_df, "seller_id")


def test_heatmap_percentage_denominator_includes_cancelled_orders(spark):
    orders_df = _make_orders_df(
        spark, order(), order(status="CANCELLED", total_amount=30, province="SOUTH")
    )
    assert collect_by_key(
        sales.province_heatmap(orders_df), "province", "gmv_percentage"
    ) == {"NORTH": 25}


def test_seller_rankings_break_ties_by_id_and_differ_on_unknown_sellers(spark):
    orders_df = _make_orders_df(
        spark, *(order(seller_id=key) for key in (None, "c", "b", "a"))
    )
    sellers_df = make_df(spark, schemas.SELLERS, [seller("b"), seller("c")])
    assert rows_of(
        sales.top_sellers(orders_df, sellers_df, limit=1).select("seller_id")
    ) == [("b",)]
    report_df = sales.sales_by_seller(orders_df, TODAY, TODAY).select("dimension")
    assert rows_of(report_df) == [("a",), ("b",), ("c",), (None,)]


def test_p90_delivery_days_is_not_interpolated(spark):
    days_by_courier = {"ten": range(1, 11), "eleven": range(1, 12)}
    rows = [
        shipment(courier=name, actual_arrival=days_ago(-days))
        for name in days_by_courier
        for days in days_by_courier[name]
    ]
    shipments_df = make_df(
        spark, schemas.SHIPMENTS, [*rows, shipment(courier=None, actual_arrival=None)]
    )
    actual = collect_by_key(
        fulfilment.courier_performance(shipments_df), "courier", "p90_delivery_days"
    )
    assert actual == {"ten": 9, "eleven": 10, None: None}


def test_missing_stage_gives_null_rate_in_session_funnel_and_zero_in_user_funnel(spark):
    events_df = make_df(
        spark, schemas.USER_EVENTS, [event("PAGE_VIEW"), event("PURCHASE")]
    )
    assert rows_of(
        funnels.session_funnel(events_df).select(*funnels.CONVERSION_RATES)
    ) == [(0, None, None, 100)]
    assert rows_of(
        funnels.user_funnel(events_df, TODAY, ["WEB"]).select(*funnels.CONVERSION_RATES)
    ) == [(0, 0, 0, 100)]
    empty_day_df = funnels.user_funnel(events_df, date(2020, 1, 1))
    assert collect_by_key(empty_day_df, "platform", "page_views") == {
        "ALL": 0,
        "WEB": 0,
        "ANDROID": 0,
        "IOS": 0,
    }


def test_event_counts_can_be_filtered_by_platform(spark):
    events_df = make_df(
        spark,
        schemas.USER_EVENTS,
        [event(), event(), event(platform="IOS", user_id="b2")],
    )
    assert rows_of(funnels.event_counts(events_df, TODAY)) == [("PAGE_VIEW", 2, 3, 1)]
    assert rows_of(funnels.event_counts(events_df, TODAY, "WEB")) == [
        ("PAGE_VIEW", 1, 2, 1)
    ]


def test_ordered_funnel_requires_each_stage_at_or_after_previous_stage(spark):
    stage_seconds_by_session = {
        "second try": ([5], [1, 5], [4, 8], [7, 9, 30]),
        "cart too early": ([5], [4], [6], [7]),
        "no view": ([], [1], [2], [3]),
    }
    rows = [
        event(
            stage,
            session_id=session,
            event_timestamp=f"2024-06-15T01:00:{second:02}+07:00",
        )
        for session, stage_seconds in stage_seconds_by_session.items()
        for stage, seconds in zip(schemas.FUNNEL_STAGES, stage_seconds)
        for second in seconds
    ]
    assert rows_of(
        funnels.ordered_funnel(make_df(spark, schemas.USER_EVENTS, rows))
    ) == [(days_ago(1), 2, 1, 1, 1, 4)]


def _replay_step_states(events: list[dict], named_failures: bool) -> list[tuple]:
    states, current_steps = {}, {}
    for row in sorted(events, key=lambda row: row["seq"]):
        run_id, event_type, step = (
            row["run_id"],
            row["event_type"],
            row["step_name"] or "",
        )
        if event_type in runs.ENTERED_EVENT_TYPES:
            states[run_id, step], current_steps[run_id] = "running", step
        elif event_type in runs.EXITED_EVENT_TYPES:
            states[run_id, step] = "success"
        elif (
            event_type in runs.FAILED
            and named_failures
            and row["step_name"] is not None
        ):
            states[run_id, step] = "failed"
        elif event_type in runs.FAILED and run_id in current_steps:
            states[run_id, current_steps[run_id]] = "failed"
    return [
        (run_id, step, state, current_steps.get(run_id) == step)
        for (run_id, step), state in states.items()
    ]


@pytest.mark.parametrize("named_failures", [False, True])
@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_step_states_match_sequential_replay_for_any_block_size(
    spark, block_size, named_failures
):
    events = run_events(random.Random(block_size))
    states_df = runs.step_states(
        make_df(spark, schemas.RUN_EVENTS, events), named_failures, block_size
    )
    assert_same_rows(rows_of(states_df), _replay_step_states(events, named_failures))


def test_recent_runs_limit_is_capped_at_twenty(spark):
    events_df = make_df(spark, schemas.RUN_EVENTS, run_events(random.Random(1)))
    assert [runs.recent_runs(events_df, limit).count() for limit in (3, 500)] == [3, 20]
