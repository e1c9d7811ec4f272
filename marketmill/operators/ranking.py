"""Exact ranks and ntiles without sorting a table in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from marketmill.errors import InvalidRequestError
from marketmill.sources.scratch import checkpointed

# Number of low bits in which monotonically_increasing_id() stores the row's position within its partition.
_POSITION_BITS = 33


class Ranking(NamedTuple):
    """A ranked DataFrame and its row count."""

    rows: DataFrame
    total: int


def global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_as: str = "rank"
) -> Ranking:
    """Number all rows from 1 in the given order, like ``row_number`` over an unpartitioned window.

    Rows are sorted and numbered within each range partition, then offset by the sizes of the preceding
    partitions to give a global rank. The sort samples its range bounds, so its output is checkpointed:
    counting and numbering must see the same partitions, even after an executor is lost.
    """
    # Using the source partition as the last sort key lets a large group of ties span several range partitions.
    sorted_df = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )
    indexed_df = checkpointed(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND(2**_POSITION_BITS - 1)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0))),
    ]
    offsets = from_json(lit(str(partition_offsets)), "array<bigint>")
    ranked_df = indexed_df.withColumn(
        rank_as, get(offsets, partition_id) + position + 1
    ).drop("_place")
    return Ranking(ranked_df, sum(sizes.values()))


def ntile_from_rank(rank: Column, total: int, n_groups: int) -> Column:
    """Map a rank to its zero-based ``ntile`` group. Group sizes differ by at most one, with larger groups first."""
    if n_groups < 1:
        raise InvalidRequestError(
            f"the number of groups must be at least 1, not {n_groups}"
        )
    base_size, n_large_groups = divmod(total, n_groups)
    large_group_index = floor((rank - 1) / (base_size + 1))
    small_group_index = floor((rank - 1 - n_large_groups) / max(base_size, 1))
    return when(large_group_index < n_large_groups, large_group_index).otherwise(
        small_group_index
    )


def top_n_per_group(
    df: DataFrame,
    group_key: str,
    order: Sequence[Column | str],
    limit: int,
    rank_as: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    For limits of up to 1000, Spark applies the window group limit in every task before the shuffle, so a skewed
    group sends only ``limit`` rows per task to its reducer.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= limit)
