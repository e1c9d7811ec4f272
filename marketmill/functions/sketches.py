"""Approximate distinct counts using HyperLogLog sketches, which are mergeable and bounded in size."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
LOG2_REGISTERS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a sketch."""
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), LOG2_REGISTERS
    )


def sketch_estimate(sketch: Column) -> Column:
    """Estimate the distinct count of a sketch, independent of row order and partitioning."""
    # The estimate of an unmerged sketch depends on insertion order. A self-union discards that state.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_count(column: str) -> Column:
    """Return the approximate count of distinct non-null values in a column."""
    return sketch_estimate(build_distinct_sketch(column))
