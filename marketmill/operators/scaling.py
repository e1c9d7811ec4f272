"""Scale numeric columns using table-wide statistics.

Each operator scans its input twice (once to compute statistics) and avoids a full shuffle. Checkpoint
inputs that are expensive to compute. ``columns`` maps each input column to its output column name.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    stddev_samp,
    struct,
    to_json,
    when,
)


def _as_double(name: str) -> Column:
    return col(name).cast("double")


def min_max_scale(
    rows: DataFrame, columns: Mapping[str, str], within: str | None = None
) -> DataFrame:
    """Scale columns to [0, 1], either globally or per group of the low-cardinality column ``within``.

    Constant columns scale to 0. Nulls are preserved.
    """

    def min_and_range(name: str) -> Column:
        min_value = F.min(_as_double(name))
        max_value = F.max(_as_double(name))
        return array(
            min_value, when(max_value > min_value, max_value - min_value).otherwise(1.0)
        ).alias(name)

    group_key = to_json(array(within)) if within else lit("all")
    stats = (
        rows.groupBy(group_key.alias("_group"))
        .agg(*map(min_and_range, columns))
        .collect()
    )

    def scale_column(name: str) -> Column:
        stats_json = json.dumps({row["_group"]: row[name] for row in stats})
        group_stats = from_json(lit(stats_json), "map<string, array<double>>")[
            group_key
        ]
        return (_as_double(name) - group_stats[0]) / group_stats[1]

    return rows.withColumns(
        {target: scale_column(name) for name, target in columns.items()}
    )


def z_score(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Standardise columns by subtracting the mean and dividing by the sample standard deviation.

    Constant columns scale to 0. They are detected by comparing min and max, because floating-point error
    can make their computed standard deviation slightly positive. Nulls are preserved.
    """

    def mean_and_stddev(name: str) -> Column:
        value = _as_double(name)
        has_variance = F.max(value) > F.min(value)
        mean = when(has_variance, avg(value)).otherwise(
            coalesce(F.min(value), lit(0.0))
        )
        stddev = when(has_variance, stddev_samp(value)).otherwise(1.0)
        return struct(mean.alias("mean"), stddev.alias("deviation")).alias(name)

    stats = rows.agg(*map(mean_and_stddev, columns)).first()
    return rows.withColumns(
        {
            target: (_as_double(name) - stats[name].mean) / stats[name].deviation
            for name, target in columns.items()
        }
    )
