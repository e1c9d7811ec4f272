"""Decode stream records with base64-encoded JSON payloads into typed events.

Decoding uses only built-in expressions and never raises, so it works for both streaming and batch replays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    try_to_binary,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from marketmill import schemas
from marketmill.functions import parsing
from marketmill.functions.clock import utc_date, utc_hour
from marketmill.operators.frames import with_columns_no_pushdown

# Defaults for missing or null event fields. A missing timestamp defaults to the arrival time.
FIELD_DEFAULTS = {"event_type": "UNKNOWN", "user_id": "unknown", "amount": 0}

# Read every field as a string and cast it later, so JSON numbers and numeric strings are treated the same.
PAYLOAD_SCHEMA = schemas.to_string_schema(schemas.USER_EVENTS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text before the next unquoted number, then the number itself, unless it is used as an object key.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'


def _decode_base64_payload(df: DataFrame) -> DataFrame:
    """Add the decoded payload as ``text``, which is null unless the payload is padded base64 of valid UTF-8.

    Spark's decoder tolerates whitespace and missing padding. Comparing encoded and decoded lengths detects both.
    """
    payload = col("payload")
    content = col("content")
    padding = (
        when(payload.endswith("=="), 2).when(payload.endswith("="), 1).otherwise(0)
    )
    is_strict = (octet_length(content) + padding).cast("bigint") * 4 == octet_length(
        payload
    ).cast("bigint") * 3
    decoded_df = df.withColumn("content", try_to_binary(payload, lit("base64")))
    return decoded_df.withColumn(
        "text", when(is_strict, try_validate_utf8(content.cast("string")))
    )


def _parse_json_fields(df: DataFrame) -> DataFrame:
    """Parse ``text`` into a ``fields`` struct, which is null unless the text is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the
    first element of an array whose second element holds a marker (the payload hash, in the ``seal`` column).
    Trailing content either makes the array invalid or fails the marker check.
    The parser would also convert decimals to doubles, so numbers are quoted and wrapped in markers to preserve
    their original text.
    """
    marker, quote = col("seal"), lit('"')
    quoted = regexp_replace(
        "text",
        lit(_NEXT_NUMBER_PATTERN),
        concat(lit('$1"'), marker, lit("$2"), marker, quote),
    )
    json_array = concat(lit("["), quoted, lit(',{"event_id":"'), marker, lit('"}]'))

    def extract_field(name: str) -> Column:
        value = get("values", 0)[name]
        return replace(
            replace(replace(value, concat(quote, marker)), concat(marker, quote)),
            marker,
        ).alias(name)

    is_valid = (
        (size("values") == 2)
        & (get("values", 1)["event_id"] == marker)
        & isnotnull(get("values", 0))
    )
    return (
        df.withColumn(
            "seal", concat(lit("<"), xxhash64("payload").cast("string"), lit(">"))
        )
        .withColumn(
            "values",
            from_json(json_array, ArrayType(PAYLOAD_SCHEMA), _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "fields", when(is_valid, struct(*map(extract_field, PAYLOAD_SCHEMA.names)))
        )
    )


def _parse_and_validate(records_df: DataFrame) -> DataFrame:
    """Add the parsed ``fields``, typed ``amount`` and ``event_time``, and a failure ``reason`` for invalid records."""
    amount = col("fields.amount")
    timestamp = col("fields.event_timestamp")
    typed_df = _parse_json_fields(_decode_base64_payload(records_df)).withColumns(
        {
            "amount": parsing.parse_decimal(amount, schemas.MONEY),
            "event_time": parsing.parse_iso_time(timestamp),
        }
    )
    reason = (
        when(isnull("text"), "encoding")
        .when(isnull("fields"), "json")
        .when(amount.isNotNull() & isnull("amount"), "amount")
        .when(timestamp.isNotNull() & isnull("event_time"), "timestamp")
    )
    return with_columns_no_pushdown(typed_df, reason=reason)


def _event_columns() -> dict[str, Column]:
    """Return the event column expressions for a record that passed validation."""

    def get_fields_with_defaults(*names: str) -> dict[str, Column]:
        return {
            name: coalesce(f"fields.{name}", lit(FIELD_DEFAULTS.get(name)))
            for name in names
        }

    timestamp = col("fields.event_timestamp")
    arrived_at = col("arrived_at")
    return {
        **get_fields_with_defaults(
            "event_id", "user_id", "event_type", "platform", "session_id", "product_id"
        ),
        "event_time": coalesce("event_time", arrived_at),
        "event_date": coalesce(parsing.written_date(timestamp), utc_date(arrived_at)),
        "event_hour": coalesce(parsing.written_hour(timestamp), utc_hour(arrived_at)),
        "amount": coalesce("amount", lit(FIELD_DEFAULTS["amount"])),
    }


def decode_events(records_df: DataFrame) -> DataFrame:
    """Decode valid records into events and drop invalid ones.

    ``event_time`` is an absolute instant. ``event_date`` and ``event_hour`` are in the shopper's local time, as
    given in the payload.
    """
    valid_df = _parse_and_validate(records_df).filter(isnull("reason"))
    return valid_df.withColumns(_event_columns()).select(schemas.STREAM_EVENTS.names)


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode every record into either an event, or its original ``payload`` and a failure ``reason``.

    ``reason`` is the first failed check among ``encoding``, ``json``, ``amount`` and ``timestamp``.
    """
    is_valid = isnull("reason")
    columns = {name: when(is_valid, value) for name, value in _event_columns().items()}
    columns["payload"] = when(~is_valid, col("payload"))
    return (
        _parse_and_validate(records_df)
        .withColumns(columns)
        .select(*schemas.STREAM_EVENTS.names, "payload", "reason")
    )
