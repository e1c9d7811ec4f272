"""Parsing, validation and deduplication of uploaded data, with audits of the cleaning results."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    substring,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from marketmill import schemas
from marketmill.functions import parsing
from marketmill.functions.measures import matching_condition_names, null_to_zero
from marketmill.operators.dedup import keep_latest
from marketmill.operators.skew import find_hot_keys, salted_join

Check = Callable[[Column], Column]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration for one dataset. The first column of ``schema`` is the primary key.

    A row is valid if it passes all ``checks``; nulls always fail. Deduplication keeps the valid row with the
    greatest value in the ``latest`` column for each key. ``date_column`` determines the row's storage partition.
    """

    name: str
    schema: StructType
    upper_case: tuple[str, ...]
    checks: Mapping[str, Check]
    latest: str
    date_column: str
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.schema.names[0]


def _is_non_empty(value: Column) -> Column:
    return value != ""


def _is_positive(value: Column) -> Column:
    return value > 0


def _split_event_timestamp(events: DataFrame) -> DataFrame:
    timestamp_str = trim("event_timestamp")
    return events.withColumns(
        {"event_time": timestamp_str, "event_date": substring(timestamp_str, 1, 10)}
    )


TRANSACTIONS = CleaningRules(
    name="transactions",
    schema=schemas.TRANSACTIONS,
    upper_case=("category", "province", "payment_method", "status"),
    checks={
        "transaction_id": _is_non_empty,
        "total_amount": _is_positive,
        "status": lambda status: status.isin(*schemas.ORDER_STATUSES),
    },
    latest="created_at",
    date_column="order_date",
)

SHIPMENTS = CleaningRules(
    name="shipments",
    schema=schemas.SHIPMENTS,
    upper_case=("courier", "origin_province", "dest_province", "status"),
    checks={
        "shipment_id": _is_non_empty,
        "transaction_id": _is_non_empty,
        "shipping_cost": _is_positive,
        "status": lambda status: status.isin(*schemas.SHIPMENT_STATUSES),
    },
    latest="pickup_date",
    date_column="pickup_date",
)

SELLERS = CleaningRules(
    name="sellers",
    schema=schemas.SELLERS,
    upper_case=("tier", "province"),
    checks={
        "seller_id": _is_non_empty,
        "seller_name": _is_non_empty,
        "tier": lambda tier: tier.isin(*schemas.SELLER_TIERS),
        "rating": lambda rating: rating.between(1, 5),
    },
    latest="join_date",
    date_column="join_date",
)

USER_EVENTS = CleaningRules(
    name="user_events",
    schema=schemas.TYPED_EVENTS,
    upper_case=("event_type", "platform"),
    checks={"event_id": _is_non_empty, "event_time": isnotnull},
    latest="event_time",
    date_column="event_date",
    prepare=_split_event_timestamp,
)

# Rules for the datasets included in a batch upload.
BATCH_UPLOAD_RULES = (TRANSACTIONS, SHIPMENTS, SELLERS)


def _parse_column(field: StructField, upper_case: bool) -> Column:
    raw_col = col(field.name)
    match field.dataType:
        case DateType():
            return parsing.parse_date(raw_col)
        case TimestampType():
            return parsing.parse_iso_time(trim(raw_col))
        case DecimalType():
            return parsing.parse_decimal(trim(raw_col), field.dataType)
        case IntegralType():
            return parsing.parse_integer(trim(raw_col), field.dataType)
        case BooleanType():
            return parsing.parse_flag(trim(raw_col))
    trimmed = trim(parsing.empty_to_null(raw_col))
    return upper(trimmed) if upper_case else trimmed


def cast_to_schema(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Cast raw rows to the dataset's schema.

    Empty, unparseable and out-of-range values become null. Leading and trailing spaces are trimmed from
    everything except dates. Non-string columns pass through unchanged.
    """
    prepared_df = rules.prepare(raw_df) if rules.prepare else raw_df
    string_columns = {
        name for name, data_type in prepared_df.dtypes if data_type == "string"
    }
    return prepared_df.select(
        *(
            (
                _parse_column(field, field.name in rules.upper_case).alias(field.name)
                if field.name in string_columns
                else field.name
            )
            for field in rules.schema
        )
    )


def _key_if_valid(rules: CleaningRules) -> Column:
    is_valid = reduce(and_, (check(col(name)) for name, check in rules.checks.items()))
    return when(is_valid, col(rules.key))


def deduplicate_with_counts(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the latest valid row for each key, with the key's valid row count as ``copies``.

    Invalid rows are collapsed into one extra row with a null key, so ``copies`` sums to the input row count.
    """
    keyed_df = cast_to_schema(raw_df, rules).withColumn(rules.key, _key_if_valid(rules))
    return keep_latest(keyed_df, rules.key, rules.latest, count_as="copies")


def clean(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return typed, valid rows deduplicated by key."""
    return (
        deduplicate_with_counts(raw_df, rules)
        .filter(isnotnull(rules.key))
        .drop("copies")
    )


def audit_counts(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return a single row reconciling the raw row count with invalid, duplicate and written row counts."""
    key_counts = (
        cast_to_schema(raw_df, rules).groupBy(_key_if_valid(rules).alias("key")).count()
    )
    raw_count = null_to_zero(F.sum("count"))
    valid_count = null_to_zero(F.sum(when(isnotnull("key"), col("count"))))
    return key_counts.agg(
        lit(rules.name).alias("dataset"),
        raw_count.alias("raw_rows"),
        valid_count.alias("valid_rows"),
        (raw_count - valid_count).alias("dropped_rows"),
        (valid_count - count("key")).alias("duplicates_removed"),
        count("key").alias("written_rows"),
    )


def find_rejected_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return invalid rows exactly as uploaded, with every column that failed validation in ``failed_columns``."""
    failures = {
        name: ~check(
            _parse_column(rules.schema[name], name in rules.upper_case)
        ).eqNullSafe(True)
        for name, check in rules.checks.items()
    }
    prepared_df = rules.prepare(raw_df) if rules.prepare else raw_df
    invalid_df = prepared_df.filter(reduce(or_, failures.values()))
    return invalid_df.select(
        *raw_df.columns, matching_condition_names(failures).alias("failed_columns")
    )


def find_key_conflicts(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return keys with multiple valid rows, with their row count, distinct version count and differing columns."""
    keyed_df = cast_to_schema(raw_df, rules).withColumn(rules.key, _key_if_valid(rules))
    # Duplicates are rare, so find them using only the key column before comparing full rows.
    duplicate_keys = keyed_df.groupBy(rules.key).count().filter(col("count") > 1)
    # Detect hot keys on the raw data to avoid parsing the upload again.
    hot_keys = [key.strip(" ") for key in find_hot_keys(raw_df, rules.key)]
    versions = (
        salted_join(keyed_df, duplicate_keys, rules.key, "left_semi", hot_keys)
        .groupBy(rules.schema.names)
        .count()
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicts = versions.groupBy(col(rules.key).alias("record_key")).agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        matching_condition_names(
            {name: has_conflict(name) for name in rules.schema.names[1:]}
        ).alias("differing_columns"),
    )
    return conflicts.select(lit(rules.name).alias("dataset"), "*")
