"""Conform and validate rows against a table definition: columns, types, not-null and length constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from marketmill.errors import SchemaMismatchError
from marketmill.functions.measures import matching_condition_names

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


class ColumnConstraint(NamedTuple):
    """A constraint on a single column. ``broken`` is true for rows that violate it and is never null."""

    column: str
    name: str
    max_bytes: int | None
    broken: Column


@dataclass(frozen=True)
class TableDefinition:
    """A warehouse table's namespace, name, schema, constraints, and sort and bucket keys."""

    namespace: str
    name: str
    schema: StructType
    sort_key: str
    required: tuple[str, ...] = ()
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    bucket_key: str | None = None

    def without_limits(self) -> "TableDefinition":
        """Return a copy of this definition without length constraints."""
        return replace(self, max_bytes={})

    def rules(self) -> list[ColumnConstraint]:
        """Return the not-null constraints followed by the length constraints. Lengths are in UTF-8 bytes."""
        not_null = [
            ColumnConstraint(column, "not_null", None, isnull(column))
            for column in self.required
        ]
        max_length = [
            ColumnConstraint(
                column,
                "max_length",
                limit,
                isnotnull(column) & (octet_length(column) > limit),
            )
            for column, limit in self.max_bytes.items()
        ]
        return not_null + max_length


def _is_compatible_type(actual: DataType, expected: DataType, widen: bool) -> bool:
    if widen and expected in _INTEGER_TYPES:
        return actual in _INTEGER_TYPES[: _INTEGER_TYPES.index(expected) + 1]
    return actual == expected


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, widen: bool = True
) -> DataFrame:
    """Select the schema's columns by name, in schema order, and drop all others.

    Raises ``SchemaMismatchError``, naming ``source``, if a column is missing or has the wrong type. With ``widen``,
    narrower integer types are accepted and upcast.
    """
    actual_types = {column.name: column.dataType for column in df.schema}
    errors = []
    for column in schema:
        if column.name not in actual_types:
            errors.append(f"{column.name} is missing")
        elif not _is_compatible_type(actual_types[column.name], column.dataType, widen):
            actual = actual_types[column.name].simpleString()
            expected = column.dataType.simpleString()
            errors.append(f"{column.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")
    return df.to(schema)


def validate_rows(df: DataFrame, table: TableDefinition) -> DataFrame:
    """Conform rows to the table schema and flag constraint violations, without truncating any values.

    Adds a ``refused`` flag and, for rejected rows, the violated constraints in ``reasons``.
    """
    conformed_df = conform_to_schema(df, table.schema, f"rows for {table.name}")
    violations = {f"{rule.column}:{rule.name}": rule.broken for rule in table.rules()}
    is_rejected = array_contains(array(lit(False), *violations.values()), True)
    reasons = when(
        is_rejected, matching_condition_names(violations).cast("array<string>")
    )
    return conformed_df.withColumns({"reasons": reasons, "refused": is_rejected})


def count_constraint_violations(df: DataFrame, table: TableDefinition) -> DataFrame:
    """Return one row per table constraint with its number of violations, computed in a single scan."""

    def summarise_rule(rule: ColumnConstraint) -> Column:
        longest_bytes = (
            lit(None) if rule.max_bytes is None else F.max(octet_length(rule.column))
        )
        return struct(
            lit(table.name).alias("table_name"),
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            lit(rule.max_bytes).cast("int").alias("max_bytes"),
            longest_bytes.cast("int").alias("longest_bytes"),
            count_if(rule.broken).alias("violations"),
        )

    conformed_df = conform_to_schema(df, table.schema, table.name, widen=False)
    return conformed_df.agg(
        array(*map(summarise_rule, table.rules())).alias("findings")
    ).select(inline("findings"))
