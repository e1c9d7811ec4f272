"""Seller scoring: recent revenue, completion rate, rating and growth, scaled and weighted into a composite score."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    trunc,
    when,
)

from marketmill import schemas
from marketmill.functions import measures as m
from marketmill.operators.frames import get_max_date
from marketmill.operators.scaling import min_max_scale
from marketmill.sources.scratch import checkpointed

# Scoring parameters: each component score's weight, the minimum composite score of each segment, and the
# bounds on month-over-month growth.
WEIGHTS = {
    "gmv_score": 0.4,
    "completion_score": 0.3,
    "rating_score": 0.2,
    "growth_score": 0.1,
}
SEGMENT_THRESHOLDS = {"TOP": 0.75, "GROWING": 0.5, "STABLE": 0.25}
LOWEST_SEGMENT = "AT_RISK"
MIN_GROWTH, MAX_GROWTH = -1.0, 5.0

_SCORE_COLUMN_BY_METRIC = {
    "gmv_90d": "gmv_score",
    "completion_rate": "completion_score",
    "rating": "rating_score",
    "growth_rate": "growth_score",
}
_COUNT_COLUMNS = ("all_orders", "completed_orders")
_GMV_COLUMNS = ("gmv_90d", "gmv_current_month", "gmv_prev_month")


def _recent_revenue_aggregates(amount: Column, as_of: Column) -> list[Column]:
    """Return the ``_GMV_COLUMNS`` sums of ``amount`` for rows dated up to ``as_of``. An empty period sums to null."""
    order_month = trunc("order_date", "month")
    current_month = trunc(as_of, "month")
    period_filters = (
        col("order_date") >= date_sub(as_of, m.LOOKBACK_DAYS),
        order_month == current_month,
        order_month == add_months(current_month, -1),
    )
    return [
        F.sum(when(in_period, amount)).cast(schemas.MONEY_TOTAL).alias(name)
        for name, in_period in zip(_GMV_COLUMNS, period_filters)
    ]


def _with_rates(totals: DataFrame) -> DataFrame:
    """Add completion and growth rates. With no sales this month, growth is 0, not -1: the month may have just begun."""
    current_gmv = col("gmv_current_month")
    previous_gmv = col("gmv_prev_month")
    raw_growth = m.null_to_zero(
        when(previous_gmv > 0, m.ratio(current_gmv - previous_gmv, previous_gmv))
    )
    return totals.withColumns(
        {
            "completion_rate": m.null_to_zero(
                m.ratio(col("completed_orders"), col("all_orders"))
            ),
            "growth_rate": least(
                greatest(raw_growth, lit(MIN_GROWTH)), lit(MAX_GROWTH)
            ),
            **{name: m.null_to_zero(name) for name in _COUNT_COLUMNS + _GMV_COLUMNS},
        }
    )


def _compute_seller_metrics(
    transactions: DataFrame, sellers: DataFrame, latest: date | None = None
) -> DataFrame:
    """Return seller profiles with all metrics as of the latest order date, or no rows if there is no such date."""
    as_of = lit(latest or get_max_date(transactions, "order_date")).cast("date")
    totals = transactions.groupBy("seller_id").agg(
        count("*").alias("all_orders"),
        count_if(m.is_completed()).alias("completed_orders"),
        *_recent_revenue_aggregates(when(m.is_completed(), col("total_amount")), as_of),
    )
    return _with_rates(
        sellers.filter(as_of.isNotNull()).join(totals, "seller_id", "left")
    )


def _score_sellers(metrics: DataFrame, within: str | None = None) -> DataFrame:
    """Min-max scale the metrics, compute the composite score and assign a segment before rounding to 4 decimals."""
    scaled = min_max_scale(checkpointed(metrics), _SCORE_COLUMN_BY_METRIC, within)
    precise_scores = {
        name: m.round_score(col(name)) for name in ("composite_score", *WEIGHTS)
    }
    return scaled.withColumn("composite_score", m.weighted_sum(WEIGHTS)).withColumns(
        {
            "segment_label": m.threshold_label(
                precise_scores["composite_score"], SEGMENT_THRESHOLDS, LOWEST_SEGMENT
            ),
            **{name: F.round(score, 4) for name, score in precise_scores.items()},
        }
    )


def score_inputs(transactions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the unscaled metrics used to score each seller."""
    return _compute_seller_metrics(transactions, sellers).select(
        "seller_id", *_COUNT_COLUMNS, "completion_rate", *_GMV_COLUMNS, "growth_rate"
    )


def seller_scores(
    transactions: DataFrame, sellers: DataFrame, latest: date | None = None
) -> DataFrame:
    """Return each seller's scores (0 to 1) and segment as of the latest order date, or no rows if there is none.

    If that date is already known, pass it as ``latest`` to avoid an extra scan.
    """
    metrics = _compute_seller_metrics(transactions, sellers, latest).select(
        "seller_id", "seller_name", "tier", *_SCORE_COLUMN_BY_METRIC
    )
    return _score_sellers(metrics).select(schemas.SELLER_SCORES.names)


def _get_last_order_date_per_month(dated_orders: DataFrame) -> list[date]:
    """Return the latest order date of each calendar month that has orders."""
    months = dated_orders.groupBy(trunc("order_date", "month")).agg(
        F.max("order_date").alias("as_of")
    )
    return sorted(row.as_of for row in months.collect())


def score_history(transactions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return score snapshots as of each month's last order date, with the seller's previous segment label.

    All snapshots come from one daily aggregate. Each day contributes only to the few snapshots whose lookback window
    covers it, and the all-time counts are running sums, so the cost grows linearly with the number of months.
    """
    dated_orders = transactions.filter(isnotnull("order_date"))
    snapshot_dates = lit(_get_last_order_date_per_month(dated_orders)).cast(
        "array<date>"
    )
    daily_totals = dated_orders.groupBy("seller_id", "order_date").agg(
        count("*").alias("all_orders"),
        count_if(m.is_completed()).alias("completed_orders"),
        F.sum(when(m.is_completed(), col("total_amount"))).alias("revenue"),
    )
    applicable_snapshots = F.filter(
        snapshot_dates,
        lambda as_of: datediff(as_of, "order_date").between(0, m.LOOKBACK_DAYS),
    )
    in_snapshot_month = trunc("order_date", "month") == trunc("as_of", "month")
    monthly_totals = (
        daily_totals.withColumn("as_of", explode(applicable_snapshots))
        .groupBy("seller_id", "as_of")
        .agg(
            *(
                F.sum(when(in_snapshot_month, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            *_recent_revenue_aggregates(col("revenue"), col("as_of")),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("as_of")
    totals = (
        sellers.withColumn("as_of", explode(snapshot_dates))
        .join(monthly_totals, ["seller_id", "as_of"], "left")
        .withColumns({name: F.sum(name).over(seller_window) for name in _COUNT_COLUMNS})
        .filter(isnull("join_date") | (col("join_date") <= col("as_of")))
    )
    scored = _score_sellers(
        _with_rates(totals).select("as_of", "seller_id", *_SCORE_COLUMN_BY_METRIC),
        within="as_of",
    )
    previous_label = lag("segment_label").over(seller_window).alias("previous_label")
    return scored.select(
        "as_of", "seller_id", "composite_score", "segment_label", previous_label
    )
