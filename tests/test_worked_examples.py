"""Tests for the built-in queries on small synthetic datasets with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketmill import schemas
from marketmill.errors import UnreadableInputError
from marketmill.jobs.dashboard import serve_dashboard
from marketmill.plans import cleaning
from marketmill.queries.listing import all_queries
from tests.support.compare import assert_same_rows, rows_of
from tests.support.rows import (
    NOON,
    TODAY,
    days_ago,
    event,
    make_df,
    hours_on,
    order,
    shipment,
    record,
    upload_request,
    seller,
    write_parquet_file,
)

# Segments by spend: b4 is CHAMPION, b3 LOYAL, b2 AT_RISK and b1 DORMANT. s1 scores 0.7; s2 has no orders and scores 0.2.
ORDERS = [
    order(
        f"t{n}", buyer_id=f"b{n}", total_amount=10 * n, seller_id="s1" if n > 1 else "?"
    )
    for n in range(1, 5)
]
SELLERS = [seller("s1"), seller("s2", rating=5)]
SHOP_TABLES = {
    "transactions": ORDERS,
    "shipments": [shipment("h1"), shipment("h2")],
    "sellers": SELLERS,
    "user_events": [
        event(),
        event(user_id="b2"),
        event("PURCHASE"),
        event("CHECKOUT", event_timestamp="2024-06-14"),
    ],
    "stream_records": [
        record(
            event("PURCHASE", amount=7.9, event_timestamp="2024-06-15T10:30:00+07:00")
        ),
        record({}),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables to Parquet, runs a named query and collects its rows."""

    def run_query(query_name: str, *args, **rows_by_table: list[dict]) -> list[tuple]:
        for table, rows in rows_by_table.items():
            write_parquet_file(
                tmp_path / f"{table}.parquet", schemas.TABLES[table], rows
            )
        return rows_of(all_queries()[query_name](spark, str(tmp_path), *args))

    return run_query


def _make_run_events(run_id: int, *event_specs: tuple) -> list[dict]:
    """Build a run's event rows from (hour offset, event type, step name, error) tuples; the last two are optional."""
    columns = ("event_type", "step_name", "error_text")
    events = (
        dict(zip(columns, values), event_time=hours_on(hour_offset))
        for hour_offset, *values in event_specs
    )
    return [
        {"run_id": run_id, "seq": seq, **fields} for seq, fields in enumerate(events)
    ]


RUN_EVENTS = [
    *_make_run_events(
        1,
        (0, "TaskStateEntered", "clean"),
        (1, "TaskStateExited", "clean"),
        (2, "ExecutionSucceeded"),
    ),
    *_make_run_events(
        2,
        (0, "TaskStateEntered", "clean"),
        (3, "TaskStateExited", "clean"),
        (3, "TaskStateEntered", "load"),
    ),
    *_make_run_events(
        3,
        (1, "TaskStateEntered", "clean"),
        (2, "TaskFailed", None, "no disk"),
        (2, "ExecutionFailed"),
    ),
]


def test_shipments_are_cast_validated_and_deduplicated_to_latest(spark):
    raw_rows = [
        shipment(
            " h1 ",
            courier=" post ",
            weight_kg="1.005",
            shipping_cost="2e0",
            status="delivered ",
        ),
        shipment("h1", pickup_date=days_ago(1), courier="EARLIER"),
        shipment("h1", pickup_date=days_ago(-1), status="LOST"),
        shipment(
            "H1", pickup_date=" 2024-06-15", weight_kg="10000", shipping_cost="0.005"
        ),
        *[
            shipment("free", shipping_cost="0.004"),
            shipment("orphan", transaction_id="  "),
            shipment(""),
        ],
    ]
    cleaned_df = cleaning.clean(
        make_df(spark, schemas.to_string_schema(schemas.SHIPMENTS), raw_rows),
        cleaning.SHIPMENTS,
    )
    route = ("t1", "POST", "NORTH", "SOUTH")
    arrival = (days_ago(-3), days_ago(-2), "DELIVERED")
    expected = [
        ("H1", *route, None, Decimal("0.01"), None, *arrival),
        ("h1", *route, Decimal("1.01"), 2, TODAY, *arrival),
    ]
    assert sorted(rows_of(cleaned_df)) == expected


def test_user_events_keep_latest_timestamp_and_local_date(run):
    latest_event = event(
        " purchase",
        event_id=" e1",
        event_timestamp="2024-06-14T23:00:00-14:00",
        platform="",
        amount=-1,
    )
    events = [
        event(),
        latest_event,
        event(event_id=" "),
        event(event_id="e2", event_timestamp="15.6.2024"),
    ]
    assert run("etl_user_events", user_events=events) == [
        ("e1", "b1", "PURCHASE", hours_on(1), days_ago(1), None, "v1", "p1", -1)
    ]


def test_landed_files_are_audited_and_cleaned_using_per_file_headers(run):
    csv_by_key = {
        "sellers/a": ",".join(schemas.SELLERS.names)
        + "\n1,2,3,4,5,6,7,8\n"
        + "1,2\n" * 2500,
        "sellers/b": ",".join(reversed(schemas.SELLERS.names)),
        "sellers/c": "",
        "transactions/d": 'status,total_amount,transaction_id\r\ncompleted,5,"t,1"\nLOST,5,t2',
    }
    files = [{"object_key": key, "csv_text": text} for key, text in csv_by_key.items()]
    requests = [
        upload_request(1, object_key="sellers/a"),
        upload_request(2, object_key="sellers/b", bucket_name="x"),
        upload_request(3),
    ]
    assert sorted(
        run("upload_file_audit", upload_files=files, ingest_requests=requests)
    ) == [
        ("sellers/a", True, 1, 2501, 2500, "expected"),
        ("sellers/b", True, 0, 0, 0, "reordered"),
        ("sellers/c", True, 0, 0, 0, "none"),
        ("transactions/d", True, 0, 2, 0, "different"),
        ("transactions/today.csv", False, 1, None, None, None),
    ]
    assert run("etl_landed_orders") == [
        ("t,1", *[None] * 8, 5, None, "COMPLETED", None)
    ]


def test_duplicate_key_conflicts_ignore_formatting_differences(run):
    actual = run(
        "duplicate_key_conflicts",
        raw_transactions=[
            order(),
            order(" t1", status="completed", total_amount="1e1"),
            order(status="LOST"),
        ],
        raw_shipments=[
            shipment(),
            shipment(),
            shipment(status="RETURNED", courier=None),
        ],
        raw_sellers=[seller(), seller(rating=9)],
    )
    assert sorted(actual) == [
        ("shipments", "h1", 3, 2, ["courier", "status"]),
        ("transactions", "t1", 2, 1, []),
    ]


def test_join_audit_reports_unmatched_keys_and_fan_out(run):
    orders = [
        order(),
        order(),
        order("t2", seller_id=None),
        order("t3", status="PENDING"),
    ]
    shipments = [shipment()] * 3 + [shipment(transaction_id="T1")]
    assert sorted(
        run(
            "join_integrity_audit",
            transactions=orders,
            shipments=shipments,
            sellers=SELLERS,
        )
    ) == [
        ("completed_unshipped", "t2", 1),
        ("multiplied_order", "t1", 6),
        ("unknown_order", "T1", 1),
        ("unknown_seller", None, 1),
    ]


def test_cohort_is_assigned_by_first_completed_order(run):
    april_orders = [
        order(buyer_id=buyer, order_date=date(2024, 4, 30))
        for buyer in ("b1", "b2", None)
    ]
    pending_order = order(buyer_id="", order_date=days_ago(99), status="PENDING")
    orders = [*april_orders, order(), order(), order(buyer_id=""), pending_order]
    assert sorted(run("buyer_cohort_retention", transactions=orders)) == [
        (date(2024, 4, 1), 0, 2, 2, 100, 20),
        (date(2024, 4, 1), 2, 2, 1, 50, 20),
        (date(2024, 6, 1), 0, 1, 1, 100, 10),
    ]


def test_cart_counts_as_abandoned_when_another_product_is_purchased(run):
    browse_events = [
        event(event_type, session_id=session_id)
        for event_type in ("PAGE_VIEW", "ADD_TO_CART")
        for session_id in ("v1", "v1", "v2")
    ]
    events = [
        *browse_events,
        event("PURCHASE"),
        event("PURCHASE", session_id="v2", product_id="p2"),
    ]
    actual = run(
        "product_conversion",
        user_events=events,
        transactions=[order(), order(), order(status="PENDING")],
    )
    assert sorted(actual) == [("p1", 2, 2, 1, 1, 50, 20), ("p2", 0, 0, 1, 0, None, 0)]


def test_product_pairs_require_two_shared_buyers_counting_buyers_of_all_products(run):
    baskets = {"robot": "abcd", "b1": "aab", "b2": "abc", "": "cd", None: "cd"}
    orders = [
        order(buyer_id=buyer, product_id=product)
        for buyer, basket in baskets.items()
        for product in basket
    ]
    assert sorted(
        row[:5] for row in run("products_bought_together", transactions=orders)
    ) == [
        *[("a", 1, "b", 3, 3), ("a", 2, "c", 2, 3)],
        *[("b", 1, "a", 3, 3), ("b", 2, "c", 2, 3)],
        *[("c", 1, "a", 2, 2), ("c", 2, "b", 2, 2)],
    ]


def test_funnel_and_gmv_are_grouped_by_segment(run):
    events = [
        *(event(user_id="b4", session_id=session_id) for session_id in "abc"),
        event("PURCHASE", user_id="b4"),
    ]
    events += [event("CHECKOUT", user_id=None), event("CHECKOUT", user_id="visitor")]
    actual = run("funnel_by_user_segment", user_events=events, transactions=ORDERS)
    assert sorted(actual) == [
        ("CHAMPION", 1, 3, 0, 0, 1, 33.33),
        ("NONE", 1, 0, 0, 1, 0, None),
    ]
    assert sorted(run("segment_gmv_matrix", sellers=SELLERS)) == [
        ("GROWING", "AT_RISK", 1, 1, 20, 20),
        ("GROWING", "CHAMPION", 1, 1, 40, 40),
        ("GROWING", "LOYAL", 1, 1, 30, 30),
        ("UNKNOWN", "DORMANT", 1, 1, 10, 10),
    ]


def test_shipment_fan_out_inflates_only_standard_sales_report(run):
    orders = [
        order("t1"),
        order("t2", total_amount=40),
        order("t3", total_amount=100, order_date=days_ago(1)),
    ]
    actual = run(
        "sales_report_weighted", transactions=orders, shipments=SHOP_TABLES["shipments"]
    )
    assert actual == [("BOOKS", 3, 150, 50, 160, 60, 10)]


def test_unknown_sellers_count_toward_category_total_but_are_not_ranked(run):
    orders = [*ORDERS, order(seller_id="s2", total_amount=90), order(seller_id=None)]
    assert sorted(
        run("top_sellers_per_category", transactions=orders, sellers=SELLERS)
    ) == [
        ("BOOKS", 1, "s1", "Corner Shop", "GOLD", 90, 45),
        ("BOOKS", 2, "s2", "Corner Shop", "GOLD", 90, 45),
    ]


def test_live_metrics_are_reconciled_with_booked_gmv_and_replayed_in_utc(run):
    records = [
        *SHOP_TABLES["stream_records"],
        record(event(event_timestamp="2024-06-14T23:00:00-13:00")),
        record("?"),
    ]
    actual = run(
        "live_vs_booked_gmv",
        stream_records=records,
        transactions=[*ORDERS, order(order_date=days_ago(5))],
    )
    assert sorted(actual) == [
        (days_ago(1), 0, 0, 0, 0, 0, None),
        (TODAY, Decimal("7.9"), 1, 100, 4, Decimal("-92.1"), pytest.approx(-92.1)),
    ]
    expected = [(datetime(2024, 6, 15, 3), Decimal("7.9"), 1, 1, 1), (NOON, 0, 0, 2, 2)]
    assert sorted(run("hourly_metrics_replay")) == expected


def test_pipeline_runs_are_reported_by_step_run_and_request(run):
    actual = run("run_step_reliability", run_events=RUN_EVENTS * 2)
    assert sorted(actual) == [
        ("clean", 3, 2, 1, 0, 7200, 10800),
        ("load", 1, 0, 0, 1, None, None),
    ]
    assert sorted(run("run_status_report")) == [
        (1, "SUCCEEDED", NOON, hours_on(2), "clean", None),
        (2, "RUNNING", NOON, None, "load", None),
        (3, "FAILED", hours_on(1), hours_on(2), "clean", "no disk"),
    ]
    assert sorted(
        run(
            "request_run_outcomes",
            ingest_requests=[upload_request(request_id) for request_id in (1, 3, 4, 5)],
        )
    ) == [
        ("valid", "FAILED", 1, 3600),
        ("valid", "NOT_RUN", 2, 0),
        ("valid", "SUCCEEDED", 1, 7200),
    ]


def test_order_is_delivered_when_last_shipment_arrives(run):
    late_shipment = shipment(
        "h3", transaction_id="t2", pickup_date=days_ago(-3), status="IN_TRANSIT"
    )
    shipments = [
        shipment("h1"),
        shipment("h2", actual_arrival=days_ago(-6)),
        late_shipment,
    ]
    orders = [order(), order(), order("t2"), order("t3")]
    actual = run(
        "seller_delivery_performance", transactions=orders, shipments=shipments
    )
    assert actual == [("s1", 3, 2, 1, 1.5, 6)]


def test_dashboard_snapshot_includes_all_widgets(run):
    assert {row[:2]: row[2] for row in run("dashboard_snapshot", **SHOP_TABLES)} == {
        ("realtime", "gmv"): 7,
        ("realtime", "order_count"): 1,
        ("realtime", "active_users"): 1,
        ("sales", "BOOKS"): 110,
        ("funnel", "page_views"): 2,
        ("funnel", "add_to_cart"): 0,
        ("funnel", "checkouts"): 0,
        ("funnel", "purchases"): 1,
        **{("seller_segments", label): 1 for label in ("GROWING", "AT_RISK")},
        **{
            ("user_segments", label): 1
            for label in ("CHAMPION", "LOYAL", "AT_RISK", "DORMANT")
        },
    }


def test_warehouse_serves_dashboard_for_any_date(run):
    actual = run(
        "dashboard_from_warehouse",
        [(TODAY, 12, None), (days_ago(1), 10, None)],
        **SHOP_TABLES,
    )
    assert len(actual) == 2 * (3 + 8 + 4 + 8) + 3
    assert_same_rows(
        [row for row in actual if row[-1] and not row[1].endswith("segments")],
        [
            (TODAY, "realtime", "12", "active_users", 1.0),
            *(
                (TODAY, "sales", "BOOKS", *metric)
                for metric in {"order_count": 4.0, "gmv": 110.0, "aov": 22.0}.items()
            ),
            (TODAY, "funnel", "ALL", "page_views", 2.0),
            (TODAY, "funnel", "ALL", "purchases", 1.0),
            (TODAY, "funnel", "ALL", "overall_conversion_pct", 50.0),
            (days_ago(1), "funnel", "ALL", "checkouts", 1.0),
        ],
    )


def test_dashboard_error_names_missing_table(warehouse):
    with pytest.raises(UnreadableInputError, match="live/counters"):
        serve_dashboard(warehouse, TODAY, 12)
