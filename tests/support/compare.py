"""Helpers for comparing Spark results with DuckDB results."""

import math
import os
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from marketmill import schemas

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
}


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset directory under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run the query in DuckDB and return all rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalize_timestamp(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize_timestamp, row)) for row in frame.collect()]


def collect_by_key(frame: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each unique key to its column value, or to a tuple for multiple columns."""
    rows = rows_of(frame.select(key, *columns))
    values_by_key = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_values_match, left, right))


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts, within floating-point tolerance."""
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _rows_match(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's, including row order if the query ends in ORDER BY or LIMIT."""
    connection = connect_duckdb(data_dir)
    column_info = connection.execute(f"DESCRIBE {sql}").fetchall()
    duckdb_types = [
        (name, dtype.lower().replace(" ", "")) for name, dtype, *_ in column_info
    ]
    assert frame.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    ordered = sql.rstrip().splitlines()[-1].startswith(("ORDER BY", "LIMIT"))
    assert_same_rows(rows_of(frame), connection.sql(sql).fetchall(), ordered)
