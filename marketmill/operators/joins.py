"""Null-safe joins of aggregates, and key lookups and upserts against stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    get,
    getbit,
    inline_outer,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from marketmill.operators.skew import find_hot_keys, salted_join

# The Bloom filter uses 32 bits per key, for a 3% false positive rate. The rate rises once it reaches its 16 MB cap.
_KEYS_PER_FILTER_WORD = 2
_MAX_FILTER_WORDS = 2**21


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _might_contain(keys_df: DataFrame, key: str) -> Column:
    """Build a single-hash Bloom filter predicate: true for all given keys and a few false positives, never null."""
    n_words = min(keys_df.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    slot = pmod(xxhash64(key), lit(64 * n_words))
    word = shiftright(slot, 6).cast("int")
    bit = (slot % 64).cast("int")
    key_bits = keys_df.select(
        word.alias("word"),
        call_function("shiftleft", lit(1).cast("long"), bit).alias("bits"),
    )
    zero_words = keys_df.sparkSession.range(n_words, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    words = key_bits.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return getbit(get(bitmap, word), bit) == 1


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use this before an exact join of a large table with a key set that may be too large to broadcast.
    """
    return df.filter(_might_contain(keys_df, key))


def find_key_dates(
    df: DataFrame, keys_df: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return the distinct key and date pairs in ``df`` for the keys in ``keys_df``, including null dates.

    Each task reduces a key to its set of dates, which is bounded by the date range, and the join reuses that shuffle.
    """
    key_dates = (
        prefilter_by_keys(df, keys_df, key)
        .groupBy(key)
        .agg(collect_set(struct(date_column)).alias("_days"))
    )
    return key_dates.join(keys_df.select(key), key, "left_semi").select(
        key, inline_outer("_days")
    )


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return all incoming rows plus the existing rows whose key is not in ``incoming``.

    Existing rows are shuffled only if they pass the Bloom filter of incoming keys.
    """
    keys_df = incoming.select(key)
    might_match = _might_contain(keys_df, key)
    unmatched_df = salted_join(
        existing.filter(might_match),
        keys_df,
        key,
        "left_anti",
        find_hot_keys(existing, key),
    )
    return (
        existing.filter(~might_match)
        .unionByName(unmatched_df)
        .unionByName(incoming.select(existing.columns))
    )
