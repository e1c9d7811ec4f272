"""Buyer analytics: recency, frequency and monetary (RFM) segmentation, cohorts and rolling activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    months_between,
    percentile_approx,
    sequence,
    trunc,
    when,
)

from marketmill import schemas
from marketmill.errors import InsufficientDataError
from marketmill.functions import measures as m
from marketmill.operators.frames import get_max_date
from marketmill.operators.ranking import Ranking, ntile_from_rank, global_rank
from marketmill.operators.scaling import z_score
from marketmill.schemas import BUYER_SEGMENTS
from marketmill.sources.scratch import checkpointed

SCALED_COLUMNS = {
    "recency_days": "r_scaled",
    "frequency": "f_scaled",
    "monetary": "m_scaled",
}


def filter_dated_sales(transactions: DataFrame) -> DataFrame:
    """Return completed orders with a non-null order date."""
    return transactions.filter(m.is_completed() & isnotnull("order_date"))


def rfm_scores(transactions: DataFrame, latest: date | None = None) -> DataFrame:
    """Compute each buyer's RFM metrics, their z-scores and the combined ``rfm_score``.

    Recency is measured in days before the latest sale across all buyers; frequency and monetary value cover
    the lookback window. If the latest sale date is already known, pass it as ``latest`` to avoid a scan.
    """
    sales = filter_dated_sales(transactions)
    age_days = datediff(
        lit(latest or get_max_date(sales, "order_date")).cast("date"), "order_date"
    )
    in_lookback = age_days <= m.LOOKBACK_DAYS
    buyers = (
        sales.filter(isnotnull("buyer_id"))
        .groupBy(col("buyer_id").alias("user_id"))
        .agg(
            F.min(age_days).cast("bigint").alias("recency_days"),
            count_if(in_lookback).alias("frequency"),
            m.money_sum(when(in_lookback, col("total_amount")))
            .cast("double")
            .alias("monetary"),
        )
    )
    score = col("f_scaled") + col("m_scaled") - col("r_scaled")
    return z_score(checkpointed(buyers), SCALED_COLUMNS).withColumn("rfm_score", score)


def _rounded_rfm_score() -> Column:
    """Round the score to remove floating-point noise that depends on summation order."""
    return F.round("rfm_score", 9)


def rank_buyers(scores: DataFrame) -> Ranking:
    """Add a ``rank`` by descending RFM score, breaking ties by ``user_id``."""
    return global_rank(
        scores.withColumn("rfm_score", _rounded_rfm_score()),
        [desc("rfm_score"), "user_id"],
    )


def _with_segment_label(buyers: DataFrame, cluster_id: Column) -> DataFrame:
    with_cluster_id = buyers.withColumn("cluster_id", cluster_id.cast("bigint"))
    return with_cluster_id.withColumn(
        "segment_label", m.label_at(col("cluster_id"), BUYER_SEGMENTS)
    )


def _require_enough_buyers(count: int) -> None:
    if count == 0:
        raise InsufficientDataError(
            "cannot segment buyers: there is no completed order with a date and a buyer"
        )
    if count < len(BUYER_SEGMENTS):
        raise InsufficientDataError(
            f"cannot segment buyers: found {count}, need at least {len(BUYER_SEGMENTS)}"
        )


def with_segments(scores: DataFrame) -> DataFrame:
    """Bin RFM scores into equal-sized ``BUYER_SEGMENTS``. Raises ``InsufficientDataError`` for too few buyers."""
    ranked, num_buyers = rank_buyers(scores)
    _require_enough_buyers(num_buyers)
    return _with_segment_label(
        ranked, ntile_from_rank(col("rank"), num_buyers, len(BUYER_SEGMENTS))
    )


def user_segments(transactions: DataFrame, latest: date | None = None) -> DataFrame:
    """Return each buyer's RFM metrics and segment."""
    scores = rfm_scores(transactions, latest).drop(*SCALED_COLUMNS.values())
    return with_segments(scores).select(schemas.USER_SEGMENTS.names)


def estimated_user_segments(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Segment buyers by approximate score quartiles to avoid a global sort. Tied scores share a segment."""
    scores = rfm_scores(transactions)
    quantiles = [index / len(BUYER_SEGMENTS) for index in range(1, len(BUYER_SEGMENTS))]
    neg_score = -_rounded_rfm_score()
    num_buyers, cutoffs = scores.agg(
        F.count("*"), percentile_approx(neg_score, quantiles, int(1 / rank_error))
    ).first()
    _require_enough_buyers(num_buyers)
    segment_index = sum((neg_score > cutoff).cast("int") for cutoff in cutoffs)
    return _with_segment_label(scores, segment_index).select(
        schemas.USER_SEGMENTS.names
    )


def segment_migration(transactions: DataFrame) -> DataFrame:
    """Count buyer transitions from their segment at the end of the previous month to their current segment.

    The previous segment is ``NEW`` if the buyer had not purchased yet or there were too few buyers to segment.
    """
    transitions = user_segments(transactions).select(
        "user_id", col("segment_label").alias("to_label")
    )
    month_start: date = get_max_date(
        filter_dated_sales(transactions), "order_date"
    ).replace(day=1)
    try:
        previous_segments = user_segments(
            transactions.filter(col("order_date") < month_start)
        )
    except InsufficientDataError:
        from_label = lit("NEW")
    else:
        transitions = transitions.join(previous_segments, "user_id", "left")
        from_label = coalesce("segment_label", lit("NEW"))
    counts = transitions.groupBy(from_label.alias("from_label"), "to_label").agg(
        F.count("*").alias("user_count")
    )
    from_segment_total = F.sum("user_count").over(Window.partitionBy("from_label"))
    return counts.withColumn(
        "share_pct", m.percent(col("user_count"), from_segment_total)
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and GMV for each first-purchase cohort.

    Orders are pre-aggregated by buyer and month, so both window partitions are bounded by the number of months.
    """
    monthly = (
        filter_dated_sales(transactions)
        .filter(isnotnull("buyer_id"))
        .groupBy("buyer_id", trunc("order_date", "month").alias("month"))
        .agg(m.gmv().alias("gmv"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        monthly.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_buyers"), m.money_sum("gmv").alias("gmv"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = m.percent(col("active_buyers"), col("cohort_size")).alias(
        "retention_pct"
    )
    return cohorts.select(
        "cohort_month", "months_since", "cohort_size", "active_buyers", retention, "gmv"
    )


def rolling_activity(transactions: DataFrame) -> DataFrame:
    """Compute exact distinct buyers and GMV for each calendar day and its trailing lookback window.

    Each order date starts an active span that lasts until the buyer's next order date or until it leaves the
    window. A buyer's spans never overlap, so they can be counted without per-day deduplication. Spans are
    aggregated by start date and length before being exploded into days, so the date range bounds the row count.
    """
    window_days = m.LOOKBACK_DAYS + 1
    sales = filter_dated_sales(transactions)
    next_order_date = lead("order_date").over(
        Window.partitionBy("buyer_id").orderBy("order_date")
    )
    spans = (
        sales.groupBy("buyer_id", "order_date")
        .agg(m.gmv().alias("gmv"))
        .withColumn(
            "span", least(datediff(next_order_date, "order_date"), lit(window_days))
        )
        .groupBy("order_date", "span")
        .agg(F.count("buyer_id").alias("buyers"), m.money_sum("gmv").alias("gmv"))
    )
    age_days = col("age")
    return (
        spans.withColumn("age", explode(sequence(lit(0), lit(m.LOOKBACK_DAYS))))
        .groupBy(date_add("order_date", age_days).alias("as_of"))
        .agg(
            F.sum(when(age_days == 0, col("buyers"))).alias("daily_buyers"),
            m.money_sum(when(age_days == 0, col("gmv"))).alias("daily_gmv"),
            F.sum(when(age_days < col("span"), col("buyers"))).alias("buyers_90d"),
            m.money_sum("gmv").alias("gmv_90d"),
        )
        .join(_build_date_spine(sales), "as_of", "right")
        .withColumns(
            {
                name: m.null_to_zero(name)
                for name in ("daily_buyers", "daily_gmv", "buyers_90d", "gmv_90d")
            }
        )
    )


def _build_date_spine(sales: DataFrame) -> DataFrame:
    """Return one ``as_of`` row for every date from the first sale to the last."""
    bounds = sales.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    return bounds.select(explode(sequence("first", "last")).alias("as_of"))
