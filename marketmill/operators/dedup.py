"""Deterministic deduplication by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, unix_date, unix_micros
from pyspark.sql.types import DateType


def keep_latest(
    df: DataFrame, key: str, time_column: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the latest ``time_column``, a date or timestamp.

    Ties are broken by the smallest values in the other columns, from left to right, and nulls always sort last,
    so the result is independent of row order and partitioning. Partial aggregation reduces a hot key to one row
    per task before the shuffle. ``count_as`` adds a column with the number of input rows per key.
    """
    to_epoch = (
        unix_date
        if isinstance(df.schema[time_column].dataType, DateType)
        else unix_micros
    )
    sort_keys = [isnull(time_column), -to_epoch(time_column)]
    for name in df.columns:
        if name != key:
            sort_keys += [isnull(name), col(name)]
    latest_df = df.groupBy(key).agg(
        F.min(struct(*sort_keys)).alias("_best"), count("*").alias("_rows")
    )
    columns = [col(name if name == key else f"_best.{name}") for name in df.columns]
    return latest_df.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )
