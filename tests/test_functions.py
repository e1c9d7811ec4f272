"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from marketmill import schemas
from marketmill.functions import clock, measures, parsing
from marketmill.functions.csv_text import csv_fields, csv_lines
from marketmill.schemas import TEXT, schema_of
from tests.support.compare import collect_by_key, rows_of
from tests.support.rows import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Return a helper that asserts a column function's output for each input string, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = make_df(
            spark, schema_of(text=TEXT), ({"text": text} for text in expected)
        ).repartition(1)
        assert (
            collect_by_key(
                input_df.withColumn("value", column_fn(col("text"))), "text", "value"
            )
            == expected
        )

    return assert_outputs


def test_parse_decimal_rounds_half_up_and_returns_null_for_invalid_input(check):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.5",
        "+2.": "2",
        "1e2": "100",
        "1e-999999999": "0",
    }
    invalid_inputs = (
        "9999999999.995",
        "1e999999999",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        " 1",
        "1\n",
        ".",
        "",
        None,
    )
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(lambda text: parsing.parse_decimal(text, schemas.MONEY), expected)


def test_parse_integer_accepts_only_sign_and_digits(check):
    expected = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1} | dict.fromkeys(
        ("2147483648", "1.0", "1e1", "7\t", "٧")
    )
    check(lambda text: parsing.parse_integer(text, schemas.INT), expected)


def test_parse_flag_defaults_to_false(check):
    check(
        parsing.parse_flag,
        {"TRUE": True, "Yes": True, "1": True}
        | dict.fromkeys(("y", "10", "", None), False),
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid_inputs = (
        "2023-02-29",
        "2024-6-1",
        "2024",
        "2024-06-01 ",
        "2024-06-01T00:00:00",
        "0000-01-01",
    )
    check(
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_parse_iso_time_normalizes_to_utc(check):
    expected = {
        "2024-06-15": datetime(2024, 6, 15),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-06-15T10:00:00.1234569Z": datetime(2024, 6, 15, 10, 0, 0, 123456),
        "2024-06-15T01:30:00+07:00": datetime(2024, 6, 14, 18, 30),
        "2024-06-15T01:30:00-00:30": datetime(2024, 6, 15, 2),
        "2024-06-15T23:59:00+23:59": datetime(2024, 6, 15),
    }
    invalid_inputs = (
        "2024-06-15Z",
        "2024-06-15T10:00",
        "2024-06-15T24:00:00",
        "2024-06-15T10:00:00+0700",
        "now",
        "",
    )
    check(parsing.parse_iso_time, expected | dict.fromkeys(invalid_inputs))


def test_written_date_and_hour_ignore_utc_offset(check):
    check(
        parsing.written_date,
        {"2024-06-15T23:30:00-07:00": date(2024, 6, 15), "2024-06-31T00:00:00": None},
    )
    check(parsing.written_hour, {"2024-06-15T23:30:00-07:00": 23, "2024-06-15": 0})


def test_timestamp_arithmetic_uses_utc(check):
    def add_two_days(text):
        return clock.add_duration(parsing.parse_iso_time(text), timedelta(hours=48))

    check(add_two_days, {"2024-03-09T12:00:00": datetime(2024, 3, 11, 12)})
    before_epoch = "1969-12-31T23:59:59.5"
    check(
        lambda text: clock.utc_date(parsing.parse_iso_time(text)),
        {before_epoch: date(1969, 12, 31)},
    )
    check(lambda text: clock.utc_hour(parsing.parse_iso_time(text)), {before_epoch: 23})


def test_csv_fields_round_trips_csv_writer_output(check):
    rng, expected = random.Random(3), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    check(csv_fields, expected)


def test_csv_fields_handles_malformed_and_long_lines(check):
    long_line = '"' + 'a"",' * 50_000 + '"'
    check(
        csv_fields,
        {
            'a,"open, b': ["a", "open, b"],
            'a"b,c': ['a"b', "c"],
            long_line: ['a",' * 50_000],
        },
    )


def test_csv_lines_drops_bom_and_empty_lines(check):
    check(
        csv_lines, {"\N{BYTE ORDER MARK}a\r\n\r\nb\rc\n \n": ["a", "b\rc", " "], "": []}
    )


def test_rounded_percent_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    percent_cols = (
        measures.rounded_percent(lit(numerator), lit(denominator))
        for numerator, denominator in [(201, 20000), (1, 3), (1, 0)]
    )
    assert rows_of(spark.range(1).select(*percent_cols)) == [(1.01, 33.33, None)]
