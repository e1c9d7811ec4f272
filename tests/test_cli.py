"""End-to-end CLI tests, from CSV uploads to report output."""

import csv
import os
from pathlib import Path

import pytest

from marketmill import cli, schemas
from marketmill.sources.catalog import NAMESPACES
from tests.support.compare import collect_by_key
from tests.support.rows import (
    TODAY,
    event,
    order,
    record,
    upload_request,
    write_batch_upload,
    write_csv_file,
    write_parquet_file,
)


@pytest.fixture(scope="module", autouse=True)
def use_the_test_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda cores: spark)
        yield


def run(*words) -> None:
    assert cli.main(list(map(str, words))) == 0


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return the warehouse root after one batch run. The path is relative and contains a space."""
    base_dir = Path(os.path.relpath(tmp_path_factory.mktemp("cli")), "shop data")
    requests_path = write_parquet_file(
        base_dir / "requests",
        schemas.INGEST_REQUESTS,
        [upload_request(bucket_name="lake-1")],
    )
    uploads_path = write_batch_upload(base_dir / "uploads")
    run(
        "run-batch",
        requests_path,
        uploads_path,
        base_dir / "warehouse",
        "--run-id",
        4,
        "--bucket-prefix",
        "lake-",
    )
    assert all(map(spark.catalog.databaseExists, NAMESPACES))
    return base_dir / "warehouse"


@pytest.fixture
def column(tmp_path):
    """Return a helper that runs a report and reads one column of its CSV output."""

    def read_report_column(name: str, *words) -> list[str]:
        run(*words, "--csv", tmp_path / "report")
        files = sorted(Path(tmp_path, "report").glob("*.csv"))
        return [
            row[name]
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    return read_report_column


@pytest.mark.parametrize(
    ("command", "options", "name", "expected"),
    [
        ("sales", "--group-by province", "gmv", ["160.00"]),
        ("sales", "--first 2020-01-01 --last 2020-12-31", "gmv", []),
        ("seller-sales", "2024-06-01 2024-06-30", "gmv", ["150.00"]),
        ("recommend", "sellers --segment GROWING", "seller_id", ["s1"]),
        ("recommend", "buyers --limit 2", "user_id", ["b5", "b4"]),
        ("segment-sizes", "sellers", "segment_label", ["GROWING", "AT_RISK"]),
        ("segment-sizes", "buyers", "user_count", ["2", "1", "1", "1"]),
        ("recent-runs", "", "run_id", ["4"]),
        ("run-status", "4", "status", ["SUCCEEDED"]),
        ("run-status", "4 --steps", "state", ["success"] * 9),
    ],
)
def test_report_commands_read_from_warehouse(
    root, column, command, options, name, expected
):
    assert column(name, command, root, *options.split()) == expected


def test_sql_command_queries_tables_and_views(root, column):
    statement = """
        SELECT count(*) AS n FROM processed.transactions JOIN analytics.seller_revenue USING (seller_id)
        WHERE order_date = :day
    """
    assert column("n", "sql", root, statement, "--bind", "day=2024-06-15") == ["5"]


def test_feature_jobs_run_standalone(spark, root, tmp_path):
    run(
        "score-sellers",
        root / "processed/transactions",
        root / "processed/sellers",
        tmp_path / "scores",
    )
    run(
        "segment-buyers",
        root / "processed/transactions",
        tmp_path / "segments",
        "--estimate",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("scores", "segments")
    ] == [2, 5]


def test_merge_upload_updates_daily_summary(spark, root, tmp_path):
    run("merge-upload", root / "processed", tmp_path)
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/daily_summary"), "order_date", "gmv"
    ) == {TODAY: 160, None: 60}


def test_clean_uses_per_file_headers_and_quarantines_invalid_rows(spark, tmp_path):
    write_csv_file(
        tmp_path / "in/1.csv",
        schemas.TRANSACTIONS.names,
        [order("a"), order("bad", status="LOST")],
    )
    write_csv_file(
        tmp_path / "in/late/2.csv",
        ["status", "total_amount", "transaction_id"],
        [order("b")],
    )
    run(
        "clean",
        "transactions",
        tmp_path / "in",
        tmp_path / "out",
        "--own-headers",
        "--rejects",
        tmp_path / "bad",
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out"), "transaction_id", "quantity"
    ) == {"a": 1, "b": None}
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/bad"), "transaction_id", "object_key"
    ) == {"bad": "1.csv"}


def test_event_uploads_are_ingested(spark, tmp_path):
    write_csv_file(
        tmp_path / "in/1.csv",
        schemas.USER_EVENTS.names,
        [event("purchase", amount="2.5")] * 2,
    )
    run("ingest", "user_events", tmp_path / "in", tmp_path / "events")
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/events"), "event_type", "amount"
    ) == {"PURCHASE": 2.5}


@pytest.mark.parametrize("job", ["counters", "expiring-counters"])
def test_streaming_counters_are_persisted_and_queryable(column, tmp_path, job):
    write_parquet_file(
        tmp_path / "in/1.parquet",
        schemas.STREAM_RECORDS,
        [record(event("PURCHASE", amount=9))],
    )
    run("stream", job, tmp_path / "in", tmp_path / "table")
    assert column(
        "gmv", "counters", tmp_path / "table", "2024-06-15", "--hour", 12
    ) == ["9"]


def test_dead_letters_are_listed_from_archive(column, tmp_path):
    write_parquet_file(
        tmp_path / "in/1.parquet",
        schemas.STREAM_RECORDS,
        [record(event()), record("[]")],
    )
    run("stream", "archive", tmp_path / "in", tmp_path / "table")
    assert column("reason", "dead-letters", tmp_path / "table") == ["json"]


def test_funnel_and_query_commands_print_results(tmp_path, capsys):
    events_path = write_parquet_file(
        tmp_path / "user_events.parquet", schemas.USER_EVENTS, [event(platform="KIOSK")]
    )
    for args in (
        ["funnel", events_path, "2024-06-15", "--platform", "KIOSK"],
        ["query", "session_funnel_daily", tmp_path],
    ):
        run(*args)
        assert "|KIOSK   |1 " in capsys.readouterr().out


def test_failure_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    requests_path = write_parquet_file(
        tmp_path / "requests", schemas.INGEST_REQUESTS, [upload_request(object_key="")]
    )
    assert (
        cli.main(
            [
                "run-batch",
                requests_path,
                "uploads",
                f"{tmp_path}/warehouse",
                "--run-id",
                "1",
            ]
        )
        == 1
    )
    assert "no valid request" in capsys.readouterr().err
    for command, *args in (["sales"], ["recent-runs"], ["sql", "SELECT 1"]):
        assert cli.main([command, f"{tmp_path}/warehouse", *args]) == 1
        assert f"{tmp_path}/warehouse" in capsys.readouterr().err
