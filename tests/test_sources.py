"""Tests for file readers, writers and the shared scratch directory. The malformed files are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from marketmill import schemas
from marketmill.errors import MarketmillError, SchemaMismatchError, UnreadableInputError
from marketmill.session import default_settings
from marketmill.sources import parquet
from marketmill.sources.csv import read_landing_area, read_upload, write_csv
from marketmill.sources.scratch import checkpointed, new_scratch_path, get_scratch_root
from tests.support.compare import assert_same_rows, collect_by_key, rows_of
from tests.support.rows import (
    NOON,
    list_parquet_files,
    make_df,
    order,
    seller,
    write_csv_file,
    write_parquet_file,
)

KEY_VALUE_SCHEMA = schemas.schema_of(key=schemas.TEXT, value=schemas.TEXT)


@pytest.mark.parametrize(
    "read", [parquet.read_parquet, parquet.read_checked, read_upload]
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(UnreadableInputError, match=f"{tmp_path}/absent"):
        read(spark, f"{tmp_path}/absent", schemas.SELLERS)


def test_read_checked_rejects_schema_mismatch(spark, tmp_path):
    path = write_parquet_file(tmp_path / "sellers.parquet", schemas.SELLERS, [seller()])
    with pytest.raises(SchemaMismatchError, match="transaction_id is missing"):
        parquet.read_checked(spark, path, schemas.TRANSACTIONS)


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "orders.parquet", schemas.TRANSACTIONS, [order()]
    )
    assert rows_of(
        parquet.read_checked(spark, path, schemas.TRANSACTIONS).select("created_at")
    ) == [(NOON,)]


def test_read_date_range_prunes_partitions(spark, tmp_path):
    in_range = [
        order("a", order_date=date(2023, 12, 31), category=""),
        order("b", order_date=date(2024, 2, 1)),
    ]
    out_of_range = [
        order("c", order_date=day)
        for day in (date(2023, 12, 30), date(2024, 2, 2), date(2023, 1, 15), None)
    ]
    parquet.write_partitioned_by_day(
        make_df(spark, schemas.TRANSACTIONS, in_range + out_of_range),
        str(tmp_path),
        "order_date",
    )
    for file in list_parquet_files(tmp_path):
        if file.parent.name not in ("_day=31", "_day=1"):
            file.write_text("no longer Parquet")
    actual_df = parquet.read_date_range(
        spark, str(tmp_path), schemas.TRANSACTIONS, date(2023, 12, 31), date(2024, 2, 1)
    )
    assert_same_rows(
        rows_of(actual_df), rows_of(make_df(spark, schemas.TRANSACTIONS, in_range))
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, multi_line):
    values = [
        " padded ",
        "tab\t",
        'a, "b"',
        "back\\slash\\",
        '\\"',
        '"',
        "#hash",
        "商店",
        "null",
        None,
    ]
    if multi_line:
        values += ["two\nlines", "carriage\rreturn", "both\r\nends"]
    df = make_df(
        spark, KEY_VALUE_SCHEMA, ({"key": value, "value": value} for value in values)
    )
    write_csv(df.coalesce(1), str(tmp_path))
    assert_same_rows(
        rows_of(read_upload(spark, str(tmp_path), KEY_VALUE_SCHEMA, multi_line)),
        rows_of(df),
    )


def test_upload_columns_are_matched_by_name(spark, tmp_path):
    write_csv_file(
        tmp_path / "1.csv",
        ["value", "note", "key"],
        [{"key": "k", "value": "007", "note": "n"}],
    )
    assert rows_of(read_upload(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [
        ("k", "007")
    ]


def test_upload_with_inconsistent_headers_fails(spark, tmp_path):
    write_csv_file(tmp_path / "1.csv", ["key", "value"], [{"key": "k", "value": "v"}])
    write_csv_file(tmp_path / "2.csv", ["value", "key"], [{"key": "k", "value": "v"}])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_upload(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_landing_area_is_keyed_by_relative_path(spark, tmp_path):
    (tmp_path / "sellers").mkdir()
    (tmp_path / "sellers" / "day one.csv").write_bytes(b"a\n\xff")
    files_df = read_landing_area(spark, str(tmp_path))
    assert collect_by_key(files_df, "object_key", "csv_text") == {
        "sellers/day one.csv": "a\n\N{REPLACEMENT CHARACTER}"
    }


def test_landing_area_includes_empty_and_hidden_files(spark, tmp_path, monkeypatch):
    expected = {
        "a.csv": "a",
        "empty.csv": "",
        "_b.csv": "b",
        "_late/c.csv": "c",
        "_day=1/d.csv": "d",
        ".e.csv": "e",
    }
    for key, text in (expected | {"_SUCCESS": ""}).items():
        (tmp_path / key).parent.mkdir(exist_ok=True)
        (tmp_path / key).write_text(text)
    assert (
        collect_by_key(
            read_landing_area(spark, str(tmp_path)), "object_key", "csv_text"
        )
        == expected
    )
    monkeypatch.setattr("marketmill.sources.csv._LARGEST_FILE", 0)
    with pytest.raises(UnreadableInputError, match="csv in .* is too large"):
        read_landing_area(spark, str(tmp_path))


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpointed(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(new_scratch_path(spark, "result")).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(MarketmillError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_default_settings_do_not_override_session_conf(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile")
    original_values = list(map(spark.conf.get, keys))
    with default_settings(spark, dict.fromkeys(keys, "11")):
        assert list(map(spark.conf.get, keys)) == [original_values[0], "11"]
    assert list(map(spark.conf.get, keys)) == original_values
