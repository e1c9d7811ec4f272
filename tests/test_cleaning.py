"""Tests for cleaning CSV uploads into date-partitioned output. The invalid rows are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marketmill import schemas
from marketmill.jobs.clean import (
    CleaningReport,
    clean_upload,
    quarantine_invalid_rows,
    read_cleaned,
)
from marketmill.plans import cleaning, uploads
from marketmill.plans.requests import validate_requests
from marketmill.queries.inputs import read_raw_upload
from marketmill.sources.parquet import read_parquet, read_table
from tests.support.compare import assert_same_rows, collect_by_key, rows_of
from tests.support.rows import (
    list_parquet_files,
    make_df,
    order,
    upload_request,
    seller,
    write_csv_file,
)

RAW_ORDERS_SCHEMA = schemas.to_string_schema(schemas.TRANSACTIONS)


@pytest.fixture
def clean_orders(spark, tmp_path):
    """Return a function that uploads orders and cleans them into the same output path on every call."""

    def upload_and_clean(*rows: dict):
        write_csv_file(tmp_path / "in" / "orders.csv", RAW_ORDERS_SCHEMA.names, rows)
        report = clean_upload(
            spark, cleaning.TRANSACTIONS, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        return report, read_cleaned(spark, cleaning.TRANSACTIONS, f"{tmp_path}/out")

    return upload_and_clean


def test_upload_is_cast_validated_and_deduplicated(clean_orders):
    report, cleaned_df = clean_orders(
        order(
            " t1 ",
            status=" pending ",
            total_amount="1.005",
            created_at="2024-06-15T12:00:00-01:00",
        ),
        order("t1", created_at="2024-06-15T12:30:00"),
        order("t1", created_at="2024-06-16", total_amount="n/a"),
        order("T1", order_date="2024-13-01"),
        order("t2", total_amount="0.004"),
        order("t3", status="COMPLETED\t"),
        order("   "),
    )
    assert report == CleaningReport(
        raw_rows=7, valid_rows=3, duplicates_removed=1, written_rows=2
    )
    assert collect_by_key(
        cleaned_df, "transaction_id", "status", "total_amount", "order_date"
    ) == {
        "t1": ("PENDING", Decimal("1.01"), date(2024, 6, 15)),
        "T1": ("COMPLETED", 10, None),
    }


def test_output_is_date_partitioned_snappy_parquet_with_audit_columns(
    clean_orders, tmp_path
):
    _, cleaned_df = clean_orders(order())
    (file,) = list_parquet_files(tmp_path / "out")
    assert file.parent == tmp_path / "out/_year=2024/_month=6/_day=15"
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    ((etl_timestamp, data_source),) = rows_of(
        cleaned_df.select("etl_timestamp", "data_source")
    )
    assert data_source == "batch_upload"
    assert abs(
        datetime.now(timezone.utc).replace(tzinfo=None) - etl_timestamp
    ) < timedelta(minutes=10)


def test_rerun_removes_stale_partitions(clean_orders, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    clean_orders(order("old", order_date="2024-01-01"))
    _, cleaned_df = clean_orders(order("new"))
    assert rows_of(cleaned_df.select("transaction_id")) == [("new",)]


@pytest.mark.parametrize(
    "rows", [[], [order(status="LOST")]], ids=["header only", "all invalid"]
)
def test_upload_without_valid_rows_writes_readable_empty_dataset(
    spark, clean_orders, tmp_path, rows
):
    report, _ = clean_orders(*rows)
    assert report == CleaningReport(len(rows), 0, 0, 0)
    assert (
        read_parquet(spark, f"{tmp_path}/out")
        .select(schemas.TRANSACTIONS.names)
        .count()
        == 0
    )


def test_preserves_far_past_and_future_sentinel_dates(clean_orders):
    _, cleaned_df = clean_orders(
        order("past", order_date="0001-01-01", created_at="0001-01-02T00:00:00"),
        order("gap", order_date="1582-10-10", created_at="1899-12-30T00:00:00"),
        order("future", order_date="9999-12-31"),
    )
    expected = {"past": date.min, "gap": date(1582, 10, 10), "future": date.max}
    assert collect_by_key(cleaned_df, "transaction_id", "order_date") == expected


def test_upload_is_read_once(clean_orders, event_log):
    with event_log.watch() as metrics:
        clean_orders(*(order(f"t{i}") for i in range(100)))
    assert 100 <= metrics.rows_read_from_files() <= 101


def test_ratings_are_validated_after_rounding(spark):
    ratings = ("0.994", "0.995", "5.004", "5.005", "abc", None)
    raw_df = make_df(
        spark,
        schemas.to_string_schema(schemas.SELLERS),
        (seller(f"r{rating}", rating=rating) for rating in ratings),
    )
    assert collect_by_key(
        cleaning.clean(raw_df, cleaning.SELLERS), "seller_id", "rating"
    ) == {"r0.995": 1, "r5.004": 5}


@pytest.mark.parametrize(
    "rules", cleaning.BATCH_UPLOAD_RULES, ids=lambda rules: rules.name
)
def test_cleaning_is_invariant_to_duplicates_and_repartitioning(
    spark, awkward_dir, rules
):
    raw_df = read_raw_upload(spark, awkward_dir, rules)
    cleaned_df = cleaning.clean(raw_df.union(raw_df).repartition(5), rules)
    assert_same_rows(rows_of(cleaned_df), rows_of(cleaning.clean(raw_df, rules)))


def test_quarantine_preserves_raw_rows_and_counts_failures_per_rule(spark, tmp_path):
    raw_df = make_df(
        spark,
        RAW_ORDERS_SCHEMA,
        [order(), order(" ", status=" lost "), order("t2", status=None)],
    )
    counts = quarantine_invalid_rows(raw_df, cleaning.TRANSACTIONS, str(tmp_path))
    assert counts == {"transaction_id": 1, "total_amount": 0, "status": 2}
    assert collect_by_key(
        read_parquet(spark, str(tmp_path)), "transaction_id", "status", "failed_columns"
    ) == {
        " ": (" lost ", ["transaction_id", "status"]),
        "t2": (None, ["status"]),
    }


@pytest.mark.parametrize("rows", [[], [order()]], ids=["empty", "all valid"])
def test_quarantine_returns_zero_counts_without_invalid_rows(spark, tmp_path, rows):
    counts = quarantine_invalid_rows(
        make_df(spark, RAW_ORDERS_SCHEMA, rows), cleaning.TRANSACTIONS, str(tmp_path)
    )
    assert counts == dict.fromkeys(cleaning.TRANSACTIONS.checks, 0)


def test_request_prefixes_are_configurable(spark):
    rows = [
        upload_request(1),
        upload_request(2, bucket_name="lake-1", object_key="user_events/a"),
        upload_request(3, request_time=" "),
    ]
    validated_df = validate_requests(
        make_df(spark, schemas.INGEST_REQUESTS, rows), "lake-", ["user_events/"]
    )
    assert collect_by_key(validated_df, "request_id", "status_code", "errors") == {
        1: (400, ["invalid_bucket", "invalid_key"]),
        2: (200, []),
        3: (400, ["invalid_bucket", "invalid_key", "invalid_timestamp"]),
    }


def test_upload_results_are_independent_of_chunk_size(spark, awkward_dir, monkeypatch):
    files_df = read_table(spark, awkward_dir, "upload_files")
    requests_df = read_table(spark, awkward_dir, "ingest_requests")

    def collect_results():
        records_df = uploads.read_records(files_df, schemas.TRANSACTIONS)
        return list(
            map(
                rows_of,
                (
                    records_df,
                    uploads.infer_schemas(files_df),
                    uploads.audit_files(files_df, requests_df),
                ),
            )
        )

    baseline_results = collect_results()
    monkeypatch.setattr(uploads, "_RECORDS_PER_CHUNK", 2)
    for actual, expected in zip(collect_results(), baseline_results):
        assert_same_rows(actual, expected)


def test_single_mismatched_value_widens_inferred_type(spark):
    csv_text = "n,x,flag,day,at,none\n1,1,TRUE,2024-01-01,2024-01-01,\n2,1.5,false,2024-01-02,2024-01-01 10:00:00,\nragged"
    files_df = make_df(
        spark,
        schemas.UPLOAD_FILES,
        [{"object_key": "misc/a.csv", "csv_text": csv_text}],
    )
    assert collect_by_key(
        uploads.infer_schemas(files_df), "column_name", "inferred_type"
    ) == {
        "n": "bigint",
        "x": "double",
        "flag": "boolean",
        "day": "date",
        "at": "timestamp",
        "none": "string",
    }
