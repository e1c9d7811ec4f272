"""End-to-end tests for the batch run: request validation, failure handling and restarts."""

from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest

from marketmill import schemas
from marketmill.errors import StepFailedError
from marketmill.jobs import features
from marketmill.jobs.batch_run import STEPS, BatchRun
from marketmill.jobs.run_log import RunLog, read_run_events
from marketmill.plans import runs
from marketmill.sources.catalog import Warehouse
from tests.support.compare import collect_by_key, rows_of
from tests.support.rows import make_df, upload_request, write_batch_upload

EXPECTED_CONTROL_TOTALS = {
    "processed_transactions": (6, 210.0),
    "processed_shipments": (2, 4.0),
    "processed_sellers": (2, 9.0),
    "staging_transactions": (5, 150.0),
    "staging_shipments": (2, 4.0),
    "staging_sellers": (2, 9.0),
    "daily_summary": (1, 160.0),
    "seller_scores": (2, pytest.approx(0.9)),
    "user_segments": (5, 150.0),
}


@pytest.fixture
def uploads(tmp_path):
    return write_batch_upload(tmp_path / "uploads")


@pytest.fixture
def requests(spark):
    return make_df(
        spark,
        schemas.INGEST_REQUESTS,
        [upload_request(1, bucket_name=None), upload_request(2)],
    )


def _collect_control_totals(run: BatchRun) -> dict:
    return collect_by_key(
        run.control_totals(), "table_name", "row_count", "control_total"
    )


def test_writes_nothing_without_valid_request(spark, uploads, requests):
    with Warehouse.scratch(spark) as warehouse:
        run = BatchRun(warehouse, uploads, run_id=1)
        assert not run.start(requests.filter("request_id = 1"))
        assert _collect_control_totals(run) == {}
        assert not Path(warehouse.root).exists()


def test_failed_run_resumes_in_new_session(
    spark, warehouse, uploads, requests, monkeypatch
):
    mock_score_sellers = Mock(side_effect=RuntimeError("out of memory"))
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="score_sellers failed: out of memory"
    ):
        patch.setattr(features, "score_sellers", mock_score_sellers)
        BatchRun(warehouse, uploads, run_id=7).start(requests)
    assert mock_score_sellers.call_count == 2
    events_df = read_run_events(spark, warehouse.path("runs"))
    assert rows_of(runs.run_statuses(events_df).select("status", "last_error")) == [
        ("FAILED", "out of memory")
    ]
    expected_states = {step: "success" for step in STEPS if step != "load_features"} | {
        "score_sellers": "failed"
    }
    assert (
        collect_by_key(
            runs.step_states(events_df, named_failures=True), "step_name", "state"
        )
        == expected_states
    )

    empty_catalog = Warehouse(spark, warehouse.root, f"{warehouse.prefix}restarted_")
    resumed_run = BatchRun(empty_catalog, f"{uploads}/no-longer-needed", run_id=7)
    resumed_run.start(requests)
    assert _collect_control_totals(resumed_run) == EXPECTED_CONTROL_TOTALS
    attempts = collect_by_key(resumed_run.control_totals(), "table_name", "attempt")
    assert attempts == dict.fromkeys(EXPECTED_CONTROL_TOTALS, 1) | {
        "seller_scores": 2,
        "user_segments": 2,
    }
    assert spark.table(empty_catalog.name("processed", "transactions")).count() == 6

    paths_before_rerun = set(Path(warehouse.root).rglob("*"))
    BatchRun(warehouse, uploads, run_id=7).start(requests)
    assert set(Path(warehouse.root).rglob("*")) == paths_before_rerun


def test_transient_failure_is_retried_and_rerun_is_idempotent(
    warehouse, uploads, requests, monkeypatch
):
    mock_segment_buyers = Mock(
        wraps=features.segment_buyers,
        side_effect=[RuntimeError("worker lost"), DEFAULT, DEFAULT],
    )
    monkeypatch.setattr(features, "segment_buyers", mock_segment_buyers)
    for run_id in (1, 2):
        run = BatchRun(warehouse, uploads, run_id)
        run.start(requests)
        assert _collect_control_totals(run) == EXPECTED_CONTROL_TOTALS
    assert mock_segment_buyers.call_count == 3


def test_cleaning_failure_stops_downstream_steps(warehouse, tmp_path, requests):
    run = BatchRun(warehouse, f"{tmp_path}/absent", run_id=1)
    with pytest.raises(
        StepFailedError, match="clean_transactions failed.*absent/transactions"
    ):
        run.start(requests)
    assert _collect_control_totals(run) == {}


def test_truncated_log_entry_does_not_mark_step_finished(spark, tmp_path):
    log = RunLog(spark, str(tmp_path), run_id=1)
    log.record("TaskStateExited", "register")
    log.record("TaskStateExited", "load_staging")
    last_entry = max((tmp_path / "1").glob("*.json"))
    last_entry.write_text(last_entry.read_text()[:-5])
    restarted_log = RunLog(spark, str(tmp_path), run_id=1)
    assert (restarted_log.attempt, restarted_log.finished_steps()) == (
        2,
        {"register": 1},
    )
    assert rows_of(read_run_events(spark, str(tmp_path)).select("step_name")) == [
        ("register",)
    ]
