"""Sales reports computed directly from transactions.

Grouping keys are compared exactly, so nulls and empty strings form separate groups. Duplicate rows are included
in sums and averages. Spark partitions an exact distinct count by the counted id, so one very large category or
seller does not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, desc, trunc

from marketmill.functions import measures as m
from marketmill.functions.sketches import estimate_distinct_count
from marketmill.operators.aggregates import DistinctCount, aggregate
from marketmill.operators.cube import exact_cube
from marketmill.operators.joins import join_aggregates
from marketmill.operators.ranking import top_n_per_group

# Maximum number of groups in a served sales report.
REPORT_LIMIT = 50


def daily_gmv_by_category(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate orders, buyers, revenue and its completed share per day and category over an inclusive date range."""
    return aggregate(
        transactions.filter(col("order_date").between(start_date, end_date)),
        ["order_date", "category"],
        total_orders=DistinctCount("transaction_id"),
        unique_buyers=DistinctCount("buyer_id"),
        gmv=m.gmv(),
        avg_order_value=m.mean_order_value(),
        completed_gmv=m.completed_gmv(),
        completion_rate_pct=m.rounded_percent(m.completed_gmv(), m.gmv()),
    ).orderBy("order_date", desc("gmv"), asc_nulls_last("category"))


def category_performance(transactions: DataFrame) -> DataFrame:
    """Aggregate orders, sellers, buyers, order values and completed share per category, sorted by revenue."""
    return aggregate(
        transactions,
        ["category"],
        total_orders=DistinctCount("transaction_id"),
        unique_sellers=DistinctCount("seller_id"),
        unique_buyers=DistinctCount("buyer_id"),
        total_gmv=m.gmv(),
        avg_order_value=m.mean_order_value(),
        min_order_value=F.min("total_amount"),
        max_order_value=F.max("total_amount"),
        completion_rate_pct=m.rounded_percent(m.completed_gmv(), m.gmv()),
    ).orderBy(desc("total_gmv"), asc_nulls_last("category"))


def estimated_category_performance(transactions: DataFrame) -> DataFrame:
    """Compute exact revenue and approximate distinct counts per category, shuffling sketches instead of ids."""
    return transactions.groupBy("category").agg(
        count("*").alias("row_count"),
        m.gmv().alias("total_gmv"),
        estimate_distinct_count("transaction_id").alias("total_orders"),
        estimate_distinct_count("seller_id").alias("unique_sellers"),
        estimate_distinct_count("buyer_id").alias("unique_buyers"),
    )


def province_heatmap(transactions: DataFrame) -> DataFrame:
    """Aggregate completed revenue per buyer province, with its share of total GMV across all order statuses."""
    provinces = aggregate(
        transactions.filter(m.is_completed()),
        ["province"],
        total_orders=DistinctCount("transaction_id"),
        unique_buyers=DistinctCount("buyer_id"),
        total_gmv=m.gmv(),
        avg_order_value=m.mean_order_value(),
    )
    share = m.rounded_percent(col("total_gmv"), transactions.agg(m.gmv()).scalar())
    return provinces.withColumn("gmv_percentage", share).orderBy(
        desc("total_gmv"), asc_nulls_last("province")
    )


def top_sellers(
    transactions: DataFrame, sellers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top sellers by completed revenue, excluding ids missing from ``sellers``.

    The top sellers are selected with a plain sum first, so the distinct counts run on their orders only. The
    selection has at most ``limit`` rows, so it is safe to broadcast.
    """
    sales = transactions.filter(m.is_completed())
    sort_order = [desc("total_revenue"), "seller_id"]
    profile_columns = ["seller_id", "seller_name", "tier", "seller_province"]
    top_n_sellers = (
        sales.groupBy("seller_id")
        .agg(m.gmv().alias("total_revenue"))
        .join(
            sellers.withColumnsRenamed(
                {"province": "seller_province", "rating": "seller_rating"}
            ),
            "seller_id",
        )
        .orderBy(*sort_order)
        .limit(limit)
        .select(*profile_columns, "seller_rating")
    )
    metrics = {
        "total_transactions": m.count_distinct_orders(),
        "total_revenue": m.gmv(),
        "avg_transaction_value": m.mean_order_value(),
        "unique_customers": m.count_distinct_buyers(),
    }
    return (
        sales.join(broadcast(top_n_sellers), "seller_id")
        .groupBy(*profile_columns, "seller_rating")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*profile_columns, *metrics, "seller_rating")
        .orderBy(*sort_order)
        .limit(limit)
    )


def sales_by_seller(
    transactions: DataFrame, start_date: date, end_date: date, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Return the top seller ids by completed revenue in a date range, including ids without a seller record.

    As in ``top_sellers``, distinct orders are counted for the top sellers only.
    """
    sales = transactions.filter(
        m.is_completed() & col("order_date").between(start_date, end_date)
    )
    sales = sales.withColumnRenamed("seller_id", "dimension")
    sort_order = [desc("gmv"), asc_nulls_last("dimension")]
    top_n_sellers = (
        sales.groupBy("dimension")
        .agg(m.gmv().alias("gmv"))
        .orderBy(*sort_order)
        .limit(limit)
    )
    return (
        join_aggregates(sales, broadcast(top_n_sellers), ["dimension"], "left_semi")
        .groupBy("dimension")
        .agg(
            m.count_distinct_orders().alias("order_count"),
            m.gmv().alias("gmv"),
            m.mean_order_value().alias("aov"),
        )
        .orderBy(*sort_order)
        .limit(limit)
    )


def top_sellers_per_category(
    transactions: DataFrame, sellers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each category's top sellers found in ``sellers``, with their share of its total completed revenue."""
    seller_revenue = (
        transactions.filter(m.is_completed())
        .groupBy("category", "seller_id")
        .agg(m.gmv().alias("revenue"))
    )
    category_totals = seller_revenue.groupBy("category").agg(
        m.money_sum("revenue").alias("category_revenue")
    )
    matched_sellers = seller_revenue.join(
        sellers.select("seller_id", "seller_name", "tier"), "seller_id"
    )
    top_n_sellers = top_n_per_group(
        matched_sellers,
        "category",
        [desc("revenue"), "seller_id"],
        limit,
        "seller_rank",
    )
    share = m.percent(col("revenue"), col("category_revenue"))
    return join_aggregates(top_n_sellers, category_totals, ["category"]).select(
        "category",
        "seller_rank",
        "seller_id",
        "seller_name",
        "tier",
        "revenue",
        share.alias("share_pct"),
    )


def sales_rollup(transactions: DataFrame) -> DataFrame:
    """Build a sales cube over month, category and province, with exact distinct counts in each subtotal.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for province.
    """
    return exact_cube(
        transactions.withColumn("order_month", trunc("order_date", "month")),
        ["order_month", "category", "province"],
        distinct={"order_count": "transaction_id", "unique_buyers": "buyer_id"},
        sums={"gmv": m.gmv(), "completed_gmv": m.completed_gmv()},
        level_as="rollup_level",
    )
