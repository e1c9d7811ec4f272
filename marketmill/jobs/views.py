"""Views in the ``analytics`` namespace. They are not materialized, so they need no refresh."""

from pyspark.sql import DataFrame

from marketmill.sources.catalog import Warehouse

VIEWS = {
    # Aggregate orders to one row per seller before the join, so the largest seller cannot skew it.
    "seller_revenue": """
        WITH revenue AS (
            SELECT
                seller_id,
                count(DISTINCT transaction_id) AS total_transactions,
                sum(total_amount) AS total_revenue,
                double(sum(total_amount)) / count(*) AS avg_transaction_value,
                count(DISTINCT buyer_id) AS unique_customers
            FROM {transactions}
            WHERE status = 'COMPLETED'
            GROUP BY seller_id
        )
        SELECT seller_id, seller_name, tier, province, revenue.* EXCEPT (seller_id), rating AS seller_rating
        FROM revenue JOIN {sellers} USING (seller_id)
    """,
    "category_performance": """
        SELECT
            category,
            count(DISTINCT transaction_id) AS order_count,
            count(DISTINCT buyer_id) AS unique_buyers,
            sum(total_amount) AS gmv,
            double(gmv) / count(*) AS aov,
            count(DISTINCT seller_id) AS seller_count,
            double(round(try_divide(100 * sum(if(status = 'COMPLETED', total_amount, 0)), gmv), 2))
                AS completion_rate_pct
        FROM {transactions}
        GROUP BY category
    """,
    "province_heatmap": """
        SELECT
            province,
            count(DISTINCT transaction_id) AS order_count,
            count(DISTINCT buyer_id) AS unique_buyers,
            sum(total_amount) AS gmv,
            double(gmv) / count(*) AS aov
        FROM {transactions}
        WHERE status = 'COMPLETED'
        GROUP BY province
    """,
}


def parquet_relation(path: str) -> str:
    """Return the SQL relation for a Parquet directory. Every query lists it again, so new files appear immediately."""
    return "parquet.`{}`".format(path.replace("`", "``"))


def publish_view(warehouse: Warehouse, view_name: str, **relations: str) -> DataFrame:
    """Create one of the ``VIEWS`` and return it as a DataFrame.

    The view reads the staging tables unless ``transactions`` or ``sellers`` override them with other relations.
    """
    staging_relations = {
        table: warehouse.name("staging", table) for table in ("transactions", "sellers")
    }
    warehouse.create_namespaces()
    return warehouse.create_view(
        view_name, VIEWS[view_name].format_map(staging_relations | relations)
    )
