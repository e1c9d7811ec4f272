"""Detect hot keys and mitigate data skew by distributing their rows across tasks."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# Fraction of rows to sample, and the minimum sample count for a key to be worth salting.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 5

# Any key outside the top 200 holds under 0.5% of the rows and is left to adaptive query execution (AQE).
_MAX_SALTED_KEYS = 200
_MIN_SALTED_ROWS = 500


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Return keys with at least a few hundred rows that make up roughly ``min_share`` of the table or more.

    At most ``2 / min_share`` keys are returned, estimated in one scan from a sample of the key column.
    Sampling only affects how rows are partitioned, never query results.
    """
    sample_counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    top_counts = sample_counts.orderBy(desc("count")).take(math.ceil(2 / min_share) + 1)
    threshold = max(
        [_MIN_SAMPLE_COUNT, *(count * min_share / 2 for _, count in top_counts)]
    )
    return [
        value for value, count in top_counts if value is not None and count >= threshold
    ]


def find_partition_sized_keys(df: DataFrame, key: str) -> list[str | None]:
    """Return the string keys, including null, that would each fill roughly one shuffle partition or more."""
    # find_hot_keys never returns null, so count nulls together with the empty string.
    hot_keys = find_hot_keys(df.fillna("", key), key, 1 / get_shuffle_partitions(df))
    return [*hot_keys, None] if "" in hot_keys else hot_keys


def select_keys_to_salt(
    key_counts: DataFrame, key: str, count_col: str = "count"
) -> list:
    """Return the keys worth salting, given precomputed row counts per key."""
    candidates = key_counts.filter(
        isnotnull(key) & (col(count_col) >= _MIN_SALTED_ROWS)
    )
    return [
        row[0]
        for row in candidates.select(key, count_col)
        .orderBy(desc(count_col))
        .take(_MAX_SALTED_KEYS)
    ]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    crowded: Sequence | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, salting hot keys to spread them across tasks.

    ``how`` must be an inner or left join type. Fact rows with a hot or null key are salted with their input
    partition ID, which is stable across task retries, and hot lookup rows are replicated for every salt.
    Pass the source table's hot keys as ``crowded`` if ``facts`` is expensive to scan.

    AQE alone is not enough: it detects skew by compressed size, and repeated rows compress to almost nothing.
    It still splits moderately skewed keys and broadcasts the lookup table if it is small enough.
    """
    is_hot_key = col(key).isin(
        find_hot_keys(facts, key) if crowded is None else crowded
    )
    num_salts = get_shuffle_partitions(facts)
    fact_salt = when(
        is_hot_key | isnull(key), spark_partition_id() % num_salts
    ).otherwise(0)
    lookup_salt = explode_outer(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    joined = facts.withColumn("_salt", fact_salt).join(
        lookup.withColumn("_salt", lookup_salt), [key, "_salt"], how
    )
    return joined.drop("_salt")


def split_by_hot_keys(
    df: DataFrame, key: str, crowded: Sequence[str | None], own_files: bool = True
) -> list[DataFrame]:
    """Split a table by string key into non-hot rows and, if ``crowded`` lists any hot keys, hot rows.

    Spark reads each bucket in a single task. The first DataFrame skips row groups that contain only a hot key.
    The second replaces the key with a computed copy, so Spark ignores bucketing and reads file splits in parallel.
    Unbucketed tables (``own_files=False``) are simply filtered; only in that case may ``crowded`` include null.
    """
    if not crowded:
        return [df]
    if not own_files:
        in_hot_keys = col(key).isin([value for value in crowded if value is not None])
        is_hot_key = coalesce(in_hot_keys, lit(False)) | (
            isnull(key) & lit(None in crowded)
        )
        return [df.filter(~is_hot_key), df.filter(is_hot_key)]
    non_hot_df = reduce(
        DataFrame.where, (~col(key).eqNullSafe(value) for value in crowded), df
    )
    return [
        non_hot_df,
        df.filter(col(key).isin(list(crowded))).withColumn(key, concat_ws("", key)),
    ]
