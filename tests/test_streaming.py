"""Tests for streaming jobs across micro-batches, crashes and restarts. The corrupt payloads are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from marketmill import schemas
from marketmill.errors import InvalidRequestError, UnreadableInputError
from marketmill.plans import cleaning, live
from marketmill.sources.csv import stream_uploads
from marketmill.sources.parquet import read_table
from marketmill.sources.updatable import PartitionedTable
from marketmill.streaming.archive import EventArchive
from marketmill.streaming.counters import HourlyCounters, WatermarkedMetrics
from marketmill.streaming.distinct import DeduplicatedMetrics, SessionFunnel
from marketmill.streaming.events import decode_events, decode_records
from marketmill.streaming.expiry import ExpiringCounters
from marketmill.streaming.records import start_record_stream, read_record_stream
from marketmill.streaming.uploads import UploadIngest
from tests.support.compare import collect_by_key, rows_of
from tests.support.rows import (
    NOON,
    TODAY,
    list_parquet_files,
    days_ago,
    encoded,
    event,
    make_df,
    hours_on,
    order,
    record,
    write_csv_file,
    write_parquet_file,
)


def _purchase_event(amount, hours: float = 0, **overrides) -> dict:
    return event(
        "PURCHASE",
        amount=amount,
        event_timestamp=hours_on(hours).isoformat(),
        **overrides,
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a new job instance for each batch of records and returns the last instance."""

    def run_batches(job_factory, *batches: list[dict]):
        for batch in batches:
            file_index = len(list(tmp_path.glob("in/*")))
            write_parquet_file(
                tmp_path / "in" / f"{file_index}.parquet", schemas.STREAM_RECORDS, batch
            )
            job = job_factory(spark, f"{tmp_path}/table")
            job.catch_up(read_record_stream(spark, f"{tmp_path}/in"))
        return job

    return run_batches


def _with_crash_after_write(job_class):
    class CrashingJob(job_class):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            raise OSError("power cut")

    return CrashingJob


def test_missing_stream_source_error_includes_path(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="absent"):
        read_record_stream(spark, f"{tmp_path}/absent")
    with pytest.raises(UnreadableInputError, match="absent"):
        stream_uploads(spark, f"{tmp_path}/absent", schemas.TRANSACTIONS)


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    input_dir = tmp_path / "records, retained"
    for i in range(3):
        write_parquet_file(
            input_dir / f"{i}.parquet",
            schemas.STREAM_RECORDS,
            [record(_purchase_event(2), i)],
        )
    job = HourlyCounters(spark, f"{tmp_path}/table")
    query = job.start(read_record_stream(spark, str(input_dir), batch_bytes=1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert collect_by_key(job.read(), "sk", "metric_value") == {
        "GMV": 6,
        "ORDER_COUNT": 3,
        "ACTIVE_USERS": 3,
    }


@pytest.fixture
def sharded_backlog(tmp_path):
    """Write one file per shard, each spanning over four days. Only the final record is more than 48 hours late."""
    for shard, start in enumerate((2, 0)):
        hour_offsets = [(hours, hours) for hours in (start, start + 100)] + [
            (2, 110)
        ] * shard
        records = [
            record(_purchase_event(1, hours), shard=shard, arrived_at=hours_on(arrival))
            for hours, arrival in hour_offsets
        ]
        write_parquet_file(
            tmp_path / "in" / f"{shard}.parquet", schemas.STREAM_RECORDS, records
        )
    return f"{tmp_path}/in"


def test_split_backlog_does_not_close_windows_early_after_crash(
    spark, sharded_backlog, tmp_path
):
    crashing_job = _with_crash_after_write(WatermarkedMetrics)(
        spark, f"{tmp_path}/table"
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_record_stream(
            crashing_job, sharded_backlog, batch_bytes=1
        ).awaitTermination()
    job = WatermarkedMetrics(spark, f"{tmp_path}/table")
    start_record_stream(job, sharded_backlog, batch_bytes=1).awaitTermination()
    assert collect_by_key(job.read(), "metric_hour", "gmv") == {
        12: 1,
        14: 1,
        16: 1,
        18: 1,
    }


def test_split_backlog_expires_same_counters_as_single_batch(
    spark, sharded_backlog, tmp_path
):
    results = []
    for batch_bytes in (1, 2**30):
        job = ExpiringCounters(spark, f"{tmp_path}/table-{batch_bytes}")
        start_record_stream(
            job, sharded_backlog, batch_bytes=batch_bytes
        ).awaitTermination()
        results.append(
            collect_by_key(job.read().filter("sk = 'GMV'"), "pk", "metric_value")
        )
        assert not list_parquet_files(f"{job.path}/_arrivals")
    assert (
        results
        == [
            dict.fromkeys(
                [
                    "METRIC#2024-06-15#14",
                    "METRIC#2024-06-19#16",
                    "METRIC#2024-06-19#18",
                ],
                1,
            )
        ]
        * 2
    )


def test_expiring_counters_clock_is_monotonic(feed):
    job = feed(
        ExpiringCounters,
        [record("?", arrived_at=hours_on(72))],
        [record(_purchase_event(1))],
    )
    assert job.read().count() == 0


def test_lateness_profile_bounds_events_dropped_by_watermark(spark, tmp_path):
    # Every event arrives with no delay, but the timestamps have different UTC offsets.
    timestamps = [
        f"{TODAY}T{time}"
        for time in ("19:00:00+07:00", "13:00:00Z", "07:00:00-07:00", "18:00:00+03:00")
    ]
    records = [
        record(event(event_timestamp=time), arrived_at=hours_on(hours))
        for hours, time in enumerate(timestamps)
    ]
    profile_df = live.lateness_profile(
        decode_events(make_df(spark, schemas.STREAM_RECORDS, records))
    )
    assert collect_by_key(profile_df, "lateness", "event_count") == {
        "on_time": 1,
        "1h_to_6h": 1,
        "6h_to_24h": 1,
        "under_1h": 1,
    }
    job = WatermarkedMetrics(spark, f"{tmp_path}/table", delay=timedelta(hours=6))
    start_record_stream(
        job,
        write_parquet_file(tmp_path / "in", schemas.STREAM_RECORDS, records),
        batch_bytes=1,
    ).awaitTermination()
    assert collect_by_key(job.read(), "metric_hour", "active_users") == {
        19: 1,
        13: 1,
        18: 1,
    }


def test_json_numbers_are_parsed_without_floating_point_error(spark):
    expected = {
        '{"amount":2.6749999999999998}': ("2.67", None, None),
        '{"amount": 1.00499999999999999999}': ("1.00", None, None),
        '{"event_id": 0.10000000000000000001}': (
            "0.00",
            "0.10000000000000000001",
            None,
        ),
        '{"amount": 9999999999.9949999, "event_id": 12345678.5}': (
            "9999999999.99",
            "12345678.5",
            None,
        ),
        '{"amount": -1E+2, "event_id": 1e400}': ("-100.00", "1e400", None),
        '{"amount": 1, "amount": 2, "event_id": "a \\"7\\": -1 \\\\"}': (
            "2.00",
            'a "7": -1 \\',
            None,
        ),
        '{"event_id": [1.10,{"amount":2e0},"3"]}': (
            "0.00",
            '[1.10,{"amount":2e0},"3"]',
            None,
        ),
        f'{{"ignored": [{"9" * 1100}], "long": "{"x1" * 100_000}"}}': (
            "0.00",
            None,
            None,
        ),
        '{"amount": 9999999999.995}': (None, None, "amount"),
        **dict.fromkeys(
            ["{1: 2}", '{"a": 01}', '{"a": 1.}', '{"a": -}', '{"a": 1 2}', "7"],
            (None, None, "json"),
        ),
    }
    records_df = make_df(
        spark,
        schemas.STREAM_RECORDS,
        (record(text, i) for i, text in enumerate(expected)),
    )
    decoded_df = decode_records(records_df).withColumn(
        "amount", col("amount").cast("string")
    )
    assert collect_by_key(
        decoded_df, "sequence_no", "amount", "event_id", "reason"
    ) == dict(enumerate(expected.values()))


def test_json_exceeding_spark_nesting_limit_is_dead_lettered(spark):
    records = [
        record(f'{{"ignored": {"[" * depth}{"]" * depth}}}', depth)
        for depth in (990, 1100)
    ]
    decoded_df = decode_records(make_df(spark, schemas.STREAM_RECORDS, records))
    assert collect_by_key(decoded_df, "sequence_no", "reason") == {
        990: None,
        1100: "json",
    }


def test_invalid_record_gets_first_matching_rejection_reason(spark):
    payloads_by_reason = {
        "encoding": [
            "e30",
            "e3 0=",
            "e30=\n",
            "e30==",
            "-_-_",
            "====",
            encoded(b"\xff{}"),
        ],
        "json": list(
            map(
                encoded,
                [
                    "",
                    "null",
                    "[{}]",
                    "{} x",
                    "{}{}",
                    "{},{}",
                    "{}]",
                    "{'a': 1}",
                    '{"a": NaN}',
                ],
            )
        ),
        "amount": [
            encoded({"amount": value, "event_timestamp": "?"})
            for value in ("", "1,5", True, [1], 1e10)
        ],
        "timestamp": [
            encoded({"event_timestamp": value})
            for value in ("", "2024-02-30", 1718452800)
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    records_df = make_df(
        spark,
        schemas.STREAM_RECORDS,
        (record({}, payload=payload) for payload in expected),
    )
    assert collect_by_key(decode_records(records_df), "payload", "reason") == expected
    assert decode_events(records_df).count() == 0


def test_missing_and_null_fields_use_defaults(spark):
    payloads = [
        " {} ",
        dict.fromkeys(schemas.USER_EVENTS.names) | {"nested": {"amount": 5}},
    ]
    events_df = decode_events(
        make_df(spark, schemas.STREAM_RECORDS, map(record, payloads))
    )
    assert (
        rows_of(events_df)
        == [
            (
                1,
                "a",
                NOON,
                None,
                "unknown",
                "UNKNOWN",
                NOON,
                TODAY,
                12,
                None,
                None,
                None,
                0,
            )
        ]
        * 2
    )


def test_event_date_and_hour_use_event_local_time(spark):
    payload = event(
        event_timestamp="2024-06-15T23:30:00-07:00",
        amount=1.005,
        user_id="",
        product_id=7,
    )
    events_df = decode_events(make_df(spark, schemas.STREAM_RECORDS, [record(payload)]))
    actual = rows_of(
        events_df.select(
            "event_time", "event_date", "event_hour", "amount", "user_id", "product_id"
        )
    )
    assert actual == [
        (datetime(2024, 6, 16, 6, 30), TODAY, 23, Decimal("1.01"), "", "7")
    ]


def test_archive_writes_each_record_exactly_once_across_restarts(feed, tmp_path):
    feed(EventArchive, [record({}, 1), record("?", 2)])
    # Delete the commit marker so that the first batch is replayed.
    (tmp_path / "table/_checkpoint/commits/0").unlink()
    archive = feed(
        EventArchive, [record(_purchase_event(1, hours=-24), 3), record("?", 2)]
    )
    assert collect_by_key(archive.read(), "sequence_no", "event_date") == {
        1: TODAY,
        3: days_ago(1),
    }
    assert rows_of(archive.dead_letters()) == [(2, "a", NOON, encoded("?"), "json", 2)]
    assert (tmp_path / f"table/kind=event/event_date={TODAY}").is_dir()


def test_compaction_recovers_from_crash_and_batch_replay(feed, tmp_path, monkeypatch):
    def truncate_partition_and_fail(table, df, partition_dirs):
        df.limit(0).drop(table.partition_column).write.mode("overwrite").parquet(
            f"{table.path}/{partition_dirs[0]}"
        )
        raise OSError("connection lost")

    archive = feed(
        EventArchive,
        [record({}, 1), record(_purchase_event(1, hours=-24), 2)],
        [record({}, 3), record({}, 3)],
    )
    untouched_files = list_parquet_files(
        tmp_path / f"table/kind=event/event_date={days_ago(1)}"
    )
    expected_rows = rows_of(archive.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_swap_in", truncate_partition_and_fail)
        archive.compact()
    assert sorted(rows_of(archive.read())) == sorted(expected_rows)
    archive.compact()
    assert collect_by_key(
        archive.inventory(), "event_date", "row_count", "file_count"
    ) == {TODAY: (3, 1), days_ago(1): (1, 1)}

    (tmp_path / "table/_checkpoint/commits/1").unlink()
    feed(EventArchive, [record({}, 4)]).compact()
    assert sorted(row[0] for row in rows_of(archive.read())) == [1, 2, 3, 3, 4]
    assert (
        untouched_files < list_parquet_files(tmp_path / "table")
        and len(list_parquet_files(tmp_path / "table")) == 2
    )


def test_unbounded_state_uses_rocksdb_without_changing_session_conf(spark, tmp_path):
    records_path = write_parquet_file(
        tmp_path / "records.parquet", schemas.STREAM_RECORDS, [record(event())]
    )
    original_conf = spark.conf.getAll
    query = SessionFunnel(spark, f"{tmp_path}/table").start(
        read_record_stream(spark, records_path), "1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job_class", [HourlyCounters, ExpiringCounters, DeduplicatedMetrics, EventArchive]
)
def test_stream_of_only_invalid_records_produces_empty_table(feed, job_class):
    assert feed(job_class, [record("?")]).read().count() == 0


def test_lookup_truncates_toward_zero_and_zero_fills_missing_hours(feed):
    counters_df = feed(
        HourlyCounters,
        [record(_purchase_event(2.99)), record(_purchase_event(-2.99, hours=1))],
    ).read()
    metrics_by_hour = collect_by_key(
        live.look_up(counters_df, TODAY),
        "metric_hour",
        "gmv",
        "order_count",
        "active_users",
    )
    assert metrics_by_hour == {f"{hour:02}": (0, 0, 0) for hour in range(24)} | {
        "12": (2, 1, 1),
        "13": (-2, 1, 1),
    }
    assert rows_of(live.look_up(counters_df, days_ago(1), hour=7)) == [
        (days_ago(1), "07", 0, 0, 0)
    ]
    with pytest.raises(InvalidRequestError):
        live.look_up(counters_df, TODAY, hour=24)


@pytest.mark.parametrize("in_one_batch", [True, False])
def test_counters_expire_and_reset_independently(feed, in_one_batch):
    arrivals = [(0, _purchase_event(5)), (47, event()), (48, _purchase_event(7))]
    records = [
        record(payload, arrived_at=hours_on(hours)) for hours, payload in arrivals
    ]
    job = feed(
        ExpiringCounters, *([records] if in_one_batch else [[row] for row in records])
    )
    assert collect_by_key(job.read(), "sk", "metric_value") == {
        "GMV": 7,
        "ORDER_COUNT": 1,
        "ACTIVE_USERS": 3,
    }
    assert job.read(now=hours_on(96).replace(tzinfo=timezone.utc)).count() == 0
    assert (
        feed(ExpiringCounters, [record("?", arrived_at=hours_on(96))]).read().count()
        == 0
    )


def test_closed_window_retains_totals_and_evicts_state(spark, feed, tmp_path):
    job = feed(
        lambda session, path: WatermarkedMetrics(
            session, path, delay=timedelta(hours=2)
        ),
        [
            record(_purchase_event(1)),
            record(_purchase_event(2, hours=5), arrived_at=hours_on(5)),
        ],
        [
            record(_purchase_event(amount, hours), arrived_at=hours_on(6))
            for amount, hours in [(4, 0), (8, 3.5)]
        ],
    )
    assert collect_by_key(job.read(), "metric_hour", "gmv") == {12: 1, 15: 8, 17: 2}
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/table/_checkpoint").count()
        == 2
    )


def test_far_future_event_does_not_close_windows(feed):
    future_event = event("PURCHASE", amount=1, event_timestamp="2099-01-01T00:00:00")
    job = feed(WatermarkedMetrics, [record(future_event)], [record(_purchase_event(2))])
    assert collect_by_key(job.read(), "metric_date", "gmv") == {
        date(2099, 1, 1): 1,
        TODAY: 2,
    }


def test_deduplication_keeps_earliest_record_across_out_of_order_batches(feed):
    duplicate_batches = [
        [record(_purchase_event(amount, hours=amount), arrived_at=hours_on(amount))]
        for amount in (3, 2, 4, 1)
    ]
    assert rows_of(feed(DeduplicatedMetrics, *duplicate_batches).read()) == [
        (TODAY, 13, 1, 1, 1)
    ]


def test_uploads_are_upserted_once_and_stale_versions_are_ignored(spark, tmp_path):
    def ingest_upload(file_name: str, *rows: dict, job_class=UploadIngest):
        write_csv_file(tmp_path / "in" / file_name, schemas.TRANSACTIONS.names, rows)
        job = job_class(spark, f"{tmp_path}/table", cleaning.TRANSACTIONS)
        job.catch_up(stream_uploads(spark, f"{tmp_path}/in", schemas.TRANSACTIONS))
        return job.read()

    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest_upload(
            "1.csv",
            order("a"),
            order("b"),
            order("c"),
            job_class=_with_crash_after_write(UploadIngest),
        )
    corrections = [
        order("a", order_date=days_ago(1), created_at=hours_on(1)),
        order("b", order_date=days_ago(1), created_at=hours_on(-1)),
        order("c", order_date=days_ago(1), created_at=hours_on(1), status="LOST"),
    ]
    expected = {"a": days_ago(1), "b": TODAY, "c": TODAY}
    assert (
        collect_by_key(
            ingest_upload("2.csv", *corrections), "transaction_id", "order_date"
        )
        == expected
    )
    assert (
        collect_by_key(
            ingest_upload("1.csv", order("in a file that was taken in")),
            "transaction_id",
            "order_date",
        )
        == expected
    )
