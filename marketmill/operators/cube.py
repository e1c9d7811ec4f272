"""Cube aggregation with exact distinct counts.

A plain ``cube`` with distinct counts duplicates each row once per grouping set and counted column before the shuffle:
24 times for three dimensions and two counts. Here only the finest-grained groups (cells) are expanded.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lag,
    lit,
    row_number,
)


def _first_occurrence_flags(column: str, dimensions: Sequence[str]) -> list[Column]:
    """Return one flag per grouping id, marking the first cell in each group that contains a value of ``column``.

    One sort order covers the grouping sets of all its prefixes, so three rotations suffice for three dimensions.
    """
    rotations = (
        [*dimensions[start:], *dimensions[:start]] for start in range(len(dimensions))
    )
    flags: dict[int, Column] = {}
    for order in chain(rotations, permutations(dimensions)):
        for prefix_len in range(len(order) + 1):
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(dimensions))
                if name in order[prefix_len:]
            )
            if grouping_id not in flags:
                window = Window.partitionBy(column).orderBy(*order)
                flags[grouping_id] = row_number().over(window) == 1
                for name in order[:prefix_len]:
                    flags[grouping_id] |= ~lag(name).over(window).eqNullSafe(col(name))
    return [flags[grouping_id] for grouping_id in sorted(flags)]


def exact_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, Column],
    level_as: str,
) -> DataFrame:
    """Return one row per grouping set and combination of dimension values, with the grouping id in ``level_as``.

    ``distinct`` maps each output column to the column whose distinct values it counts, and ``sums`` maps each to
    an aggregate that is additive across cells. Values are deduplicated per cell before windowing, so a window
    partition is bounded by the number of cells regardless of how often a value occurs.
    """
    cells = df.groupBy(*dimensions).agg(
        *(agg_expr.alias(name) for name, agg_expr in sums.items())
    )
    for name, column in distinct.items():
        distinct_values = (
            df.filter(isnotnull(column)).select(column, *dimensions).distinct()
        )
        flags = {
            f"_first_{level}": flag
            for level, flag in enumerate(_first_occurrence_flags(column, dimensions))
        }
        counts_per_level = array(*map(count_if, flags)).alias(name)
        counts = (
            distinct_values.withColumns(flags)
            .groupBy(*dimensions)
            .agg(counts_per_level)
        )
        cells = cells.unionByName(counts, allowMissingColumns=True)

    level = F.grouping_id().cast("int")
    subtotals = cells.cube(*dimensions).agg(
        level.alias(level_as),
        *(coalesce(F.sum(get(name, level)), lit(0)).alias(name) for name in distinct),
        *(F.sum(name).cast(cells.schema[name].dataType).alias(name) for name in sums),
    )
    return subtotals.select(level_as, *dimensions, *distinct, *sums)
