"""Sales and delivery reports built from order data, and the views that publish them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.jobs import views
from marketmill.jobs.export import run_analyst_query, export_csv
from marketmill.plans import fulfilment, products, sales
from marketmill.queries.inputs import read_tables
from marketmill.queries.periods import MONTH, YEAR, Period
from marketmill.session import create_isolated_session
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import read_table, table_path
from marketmill.sources.scratch import new_scratch_path

# Default query for ``adhoc_sql_export``.
PROVINCE_BALANCE_SQL = """
    WITH sales AS (SELECT * FROM transactions WHERE status = :status AND order_date BETWEEN :first AND :last),
    flows (province, bought, shipping_paid, sellers_joined, browsing_buyer) AS (
        SELECT province, total_amount, 0, 0, NULL FROM sales
        UNION ALL
        SELECT dest_province, 0, shipping_cost, 0, NULL FROM shipments WHERE pickup_date BETWEEN :first AND :last
        UNION ALL
        SELECT province, 0, 0, 1, NULL FROM sellers WHERE join_date BETWEEN :first AND :last
        UNION ALL
        SELECT province, 0, 0, 0, buyer_id
        FROM (SELECT DISTINCT province, buyer_id FROM sales)
        JOIN (SELECT DISTINCT user_id FROM user_events) ON buyer_id = user_id
    )
    SELECT
        province,
        sum(bought) AS gmv,
        sum(shipping_paid) AS shipping_cost,
        sum(sellers_joined) AS new_sellers,
        count(browsing_buyer) AS browsing_buyers
    FROM flows
    GROUP BY province
    ORDER BY gmv DESC, province
"""
PROVINCE_BALANCE_PARAMETERS = {"status": "COMPLETED", "first": YEAR[0], "last": YEAR[1]}


def daily_gmv_by_category(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Aggregate orders, buyers, revenue and completion rate by day and category, and export the result as CSV."""
    report_df = sales.daily_gmv_by_category(
        read_table(spark, data_dir, "transactions"), *period
    )
    return export_csv(report_df, new_scratch_path(spark, "results"))


def top_sellers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers by completed revenue."""
    return sales.top_sellers(*read_tables(spark, data_dir, "transactions", "sellers"))


def top_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers in each category, with their share of its completed revenue."""
    return sales.top_sellers_per_category(
        *read_tables(spark, data_dir, "transactions", "sellers")
    )


def sales_report_by_seller(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return the top 50 sellers by completed revenue for a period."""
    return sales.sales_by_seller(read_table(spark, data_dir, "transactions"), *period)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sellers, buyers, order values and completion rate by category."""
    return sales.category_performance(read_table(spark, data_dir, "transactions"))


def category_performance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category with approximate distinct counts of orders, sellers and buyers."""
    return sales.estimated_category_performance(
        read_table(spark, data_dir, "transactions")
    )


def province_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue per buyer province and its share of total order value."""
    return sales.province_heatmap(read_table(spark, data_dir, "transactions"))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of month, category and province, including subtotals."""
    return sales.sales_rollup(read_table(spark, data_dir, "transactions"))


def courier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time, on-time performance, returns and cost by courier and route."""
    return fulfilment.courier_performance(read_table(spark, data_dir, "shipments"))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped and delivered counts and delivery times for each seller's completed orders."""
    return fulfilment.seller_delivery(
        *read_tables(spark, data_dir, "transactions", "shipments")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-purchased products for each product, ranked by number of shared buyers."""
    return products.frequently_bought_together(
        read_table(spark, data_dir, "transactions")
    )


def _publish_and_read_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    relations = {
        name: views.parquet_relation(table_path(data_dir, name))
        for name in ("transactions", "sellers")
    }
    with Warehouse.scratch(spark) as warehouse:
        return views.publish_view(warehouse, view, **relations)


def seller_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of completed revenue, orders and customers per seller."""
    return _publish_and_read_view(spark, data_dir, "seller_revenue")


def category_performance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the category performance view."""
    return _publish_and_read_view(spark, data_dir, "category_performance")


def province_heatmap_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of completed orders, buyers and revenue per province."""
    return _publish_and_read_view(spark, data_dir, "province_heatmap")


def adhoc_sql_export(
    spark: SparkSession,
    data_dir: str,
    statement: str = PROVINCE_BALANCE_SQL,
    parameters: Mapping[str, object] = PROVINCE_BALANCE_PARAMETERS,
) -> DataFrame:
    """Run an ad hoc SQL query over transactions, shipments, sellers and user_events, and export the result as CSV.

    The default query reports GMV, shipping cost, new sellers and browsing buyers per province.
    """
    isolated_session = create_isolated_session(spark)
    for name in schemas.UPLOAD_SCHEMAS:
        read_table(isolated_session, data_dir, name).createTempView(name)
    return export_csv(
        run_analyst_query(isolated_session, statement, parameters),
        new_scratch_path(spark, "results"),
    )
