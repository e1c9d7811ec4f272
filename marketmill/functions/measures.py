"""Business metrics shared across reports.

Monetary amounts are summed as decimals and cast last, so totals do not depend on row order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    try_divide,
    when,
)

from marketmill.schemas import MONEY_TOTAL

# Lookback window for scores and segments. Both bounds are inclusive, so it spans 91 dates.
LOOKBACK_DAYS = 90


def is_completed() -> Column:
    """Return whether an order row is a completed sale."""
    return col("status") == "COMPLETED"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def gmv() -> Column:
    """Return gross merchandise value, the total amount of all order rows."""
    return money_sum("total_amount")


def completed_gmv() -> Column:
    """Return the total amount of completed order rows."""
    return money_sum(when(is_completed(), col("total_amount")))


def count_distinct_orders() -> Column:
    """Return the exact count of distinct orders."""
    return count_distinct("transaction_id")


def count_distinct_buyers() -> Column:
    """Return the exact count of distinct buyers."""
    return count_distinct("buyer_id")


def mean_order_value() -> Column:
    """Return the mean amount per order row."""
    return ratio(gmv(), count("total_amount"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return ratio(numerator * 100, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to two places. Uses decimal division so exact ties round correctly."""
    return F.round(
        try_divide(numerator.cast(MONEY_TOTAL) * 100, denominator.cast(MONEY_TOTAL)), 2
    ).cast("double")


def round_score(score: Column) -> Column:
    """Round off floating-point error in a unit-scale score, so 0.24999999999999997 meets a threshold of 0.25."""
    return F.round(score, 13)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    first_term, *other_terms = (col(name) * weight for name, weight in weights.items())
    return sum(other_terms, first_term)


def threshold_label(
    score: Column, thresholds: Mapping[str, float], default_label: str
) -> Column:
    """Return the label of the highest threshold the score meets, or ``default_label`` if it meets none."""
    labels_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        *(when(score >= thresholds[label], label) for label in labels_desc),
        lit(default_label)
    )


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index."""
    return get(lit(list(labels)), index.cast("int"))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order; empty if none match."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
