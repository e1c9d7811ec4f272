"""Recommendations and summaries served from the stored seller scores and buyer segments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, desc, explode, lit

from marketmill.functions import measures as m
from marketmill.operators.ranking import top_n_per_group
from marketmill.operators.skew import find_hot_keys, salted_join
from marketmill.schemas import ALL
from marketmill.sources.scratch import checkpointed

DEFAULT_RECOMMENDATION_LIMIT = 20
MAX_RECOMMENDATION_LIMIT = 100


def _top_n_per_segment(
    df: DataFrame, metric_column: str, id_column: str, segment: str | None, limit: int
) -> DataFrame:
    candidates = df.withColumn(
        "segment_filter", explode(array(lit(ALL), "segment_label"))
    )
    if segment is not None:
        filtered = df if segment == ALL else df.filter(col("segment_label") == segment)
        candidates = filtered.withColumn("segment_filter", lit(segment))
    ranked = top_n_per_group(
        candidates,
        "segment_filter",
        [desc(metric_column), id_column],
        min(limit, MAX_RECOMMENDATION_LIMIT),
        "list_rank",
    )
    return ranked.select("segment_filter", "list_rank", *df.columns)


def recommended_sellers(
    scores: DataFrame,
    segment: str | None = None,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top sellers by score for a segment or ``ALL``. Defaults to every segment plus ``ALL``."""
    return _top_n_per_segment(scores, "composite_score", "seller_id", segment, limit)


def recommended_users(
    segments: DataFrame,
    segment: str | None = None,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top buyers by recent spend for a segment or ``ALL``. Defaults to every segment plus ``ALL``."""
    return _top_n_per_segment(segments, "monetary", "user_id", segment, limit)


def seller_segment_summary(scores: DataFrame) -> DataFrame:
    """Return the seller count and average score per segment, highest score first."""
    return (
        scores.groupBy("segment_label")
        .agg(
            count("*").alias("seller_count"), avg("composite_score").alias("avg_score")
        )
        .orderBy(desc("avg_score"), "segment_label")
    )


def user_segment_summary(segments: DataFrame) -> DataFrame:
    """Return the buyer count and average recent spend per segment, highest spend first."""
    return (
        segments.groupBy("segment_label")
        .agg(count("*").alias("user_count"), avg("monetary").alias("avg_monetary"))
        .orderBy(desc("avg_monetary"), "segment_label")
    )


def revenue_matrix(
    transactions: DataFrame, scores: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate completed revenue by seller segment and buyer segment. Missing segments default to ``UNKNOWN``."""
    sales = transactions.filter(m.is_completed())
    seller_labels = scores.select(
        "seller_id", col("segment_label").alias("seller_segment")
    )
    buyer_labels = segments.select(
        col("user_id").alias("buyer_id"), col("segment_label").alias("user_segment")
    )
    hot_keys = find_hot_keys(
        sales.select(explode(array("seller_id", "buyer_id")).alias("party")),
        "party",
        0.005,
    )
    with_seller_segment = salted_join(
        sales, seller_labels, "seller_id", "left", hot_keys
    )
    segment_totals = checkpointed(
        salted_join(with_seller_segment, buyer_labels, "buyer_id", "left", hot_keys)
        .fillna("UNKNOWN", ["seller_segment", "user_segment"])
        .groupBy("seller_segment", "user_segment")
        .agg(
            m.count_distinct_orders().alias("order_count"),
            m.count_distinct_buyers().alias("unique_buyers"),
            m.gmv().alias("gmv"),
        )
    )
    return segment_totals.withColumn(
        "gmv_share_pct",
        m.percent(col("gmv"), segment_totals.agg(m.money_sum("gmv")).scalar()),
    )
