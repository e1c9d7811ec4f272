"""Strict parsers for string columns. Malformed input returns null instead of raising an error.

Spark's casts alone are too lenient for uploads: they trim tabs, accept ``2024`` as a date and interpret
timestamps in the session time zone. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    rtrim,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = (
    rf"{_DATE}(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE})?)?"
)

# Upload values that parse as true (case-insensitive).
TRUE_VALUES = ("true", "1", "yes")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return whether the string is null or empty. Whitespace-only strings are not considered blank."""
    return text.isNull() | (text == "")


def is_decimal_number(text: Column) -> Column:
    """Return whether the string is numeric: digits with an optional sign, decimal point and exponent."""
    return matches_pattern(text, rf"{_MANTISSA}(?:[eE][+-]?\d++)?")


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an optionally signed integer. Returns null on overflow."""
    return when(matches_pattern(text, r"[+-]?\d++"), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half up to the type's scale. Returns null on overflow."""
    # Even try_cast fails the task on an exponent like 1e-999999999, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    value = text.try_cast(data_type)
    guarded_value = when(magnitude < 1e-40, lit(0).cast(data_type)).when(
        magnitude < 1e40, value
    )
    return when(matches_pattern(text, _MANTISSA), value).when(
        is_decimal_number(text), guarded_value
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean: true for any of ``TRUE_VALUES``, false for anything else, including null."""
    return coalesce(matches_pattern(text, "(?i)" + "|".join(TRUE_VALUES)), lit(False))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(matches_pattern(text, _DATE), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 date or datetime as a timestamp. No offset means UTC, regardless of the session time zone."""
    # Apply the offset manually because Spark's cast rejects offsets beyond 18 hours.
    has_offset = (length(text) > 10) & substring(text, -6, 1).isin("+", "-")
    offset_minutes = when(
        has_offset,
        substring(text, -6, 6).try_cast("interval hour to minute").cast("bigint"),
    )
    local_datetime = (
        when(length(text) == 10, concat(text, lit("T00:00:00")))
        .when(has_offset, left(text, length(text) - 6))
        .otherwise(rtrim(text, lit("Z")))
    )
    local_micros = unix_micros(concat(local_datetime, lit("Z")).try_cast("timestamp"))
    timestamp = timestamp_micros(
        local_micros - coalesce(offset_minutes, lit(0)) * 60_000_000
    )
    return when(matches_pattern(text, _ISO_TIME), timestamp)


def written_date(iso_time: Column) -> Column:
    """Extract the sender's local date from the first ten characters, without converting to UTC."""
    return parse_date(substring(iso_time, 1, 10))


def written_hour(iso_time: Column) -> Column:
    """Extract the sender's local hour. Date-only values return 0."""
    return when(length(iso_time) == 10, 0).otherwise(
        substring(iso_time, 12, 2).try_cast("int")
    )
