"""General-purpose DataFrame helpers."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, isnull, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below an ordinary projection by inlining the column expressions, once per reference.
    It cannot do that with a generator's output, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def get_max_date(rows: DataFrame, column: str) -> date | None:
    """Return the latest date in a column, or ``None`` if there are no dates."""
    return rows.agg(F.max(column)).first()[0]


def get_distinct_dates(rows: DataFrame, column: str) -> list[date | None]:
    """Collect the distinct dates in a column, including null. The result is bounded by date range, not row count."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def filter_by_dates(
    rows: DataFrame, column: str, dates: Collection[date | None]
) -> DataFrame:
    """Filter to the given dates with a predicate that allows partition pruning. ``None`` matches null dates."""
    date_literals = ", ".join(
        f"DATE'{day.isoformat()}'" for day in dates if day is not None
    )
    in_dates = expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)
    return rows.filter(in_dates | isnull(column) if None in dates else in_dates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
