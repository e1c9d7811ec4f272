"""Aggregations with multiple exact distinct counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct


@dataclass(frozen=True)
class DistinctCount:
    """A metric for ``aggregate``: the exact number of distinct non-null values in a column."""

    column: str


def combine_aggregates(keys: Sequence[str], *aggregates: DataFrame) -> DataFrame:
    """Merge the metrics of several aggregates with the same grouping keys into one row per group.

    The inputs are already partitioned by key. A union preserves that partitioning; null-safe joins would shuffle.
    """
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregates
    )
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], /, **metrics: Column | DistinctCount
) -> DataFrame:
    """Aggregate a DataFrame read from columnar files, using a separate scan for each ``DistinctCount``.

    With several distinct counts in one aggregation, Spark duplicates every row once per count and shuffles each id
    along with the aggregation buffers of all other metrics. Separate scans read each id column once and shuffle
    only the ids. Either way the ids are partitioned by value, so a skewed group does not end up in one task.
    """
    grouped = df.groupBy(*keys)
    distinct_columns = {
        name: metric.column
        for name, metric in metrics.items()
        if isinstance(metric, DistinctCount)
    }
    aggregates = [
        grouped.agg(count_distinct(column).alias(name))
        for name, column in distinct_columns.items()
    ]
    if other_metrics := [
        metric.alias(name)
        for name, metric in metrics.items()
        if name not in distinct_columns
    ]:
        aggregates.append(grouped.agg(*other_metrics))
    return combine_aggregates(keys, *aggregates).select(*keys, *metrics)
