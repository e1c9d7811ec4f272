"""Delivery metrics by order, seller and route, and a referential integrity audit of the join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from marketmill.functions import measures as m
from marketmill.operators.aggregates import combine_aggregates
from marketmill.operators.skew import find_hot_keys, salted_join

ROUTE_COLUMNS = ("courier", "origin_province", "dest_province")


def _aggregate_parcels_by_order(shipments: DataFrame) -> DataFrame:
    parcels = shipments.groupBy("transaction_id", "shipment_id").agg(
        bool_or(col("status") == "DELIVERED").alias("delivered"),
        F.min("pickup_date").alias("pickup"),
        F.max("actual_arrival").alias("arrival"),
    )
    return parcels.groupBy("transaction_id").agg(
        count("shipment_id").alias("parcels"),
        count_if("delivered").alias("delivered_parcels"),
        F.min("pickup").alias("first_pickup"),
        F.max("arrival").alias("last_arrival"),
    )


def order_fulfilment(transactions: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order's total and delivered parcel counts and the days until its last parcel arrived.

    Every step is keyed by ``transaction_id``, so tables bucketed on that column need no shuffle.
    """
    return (
        transactions.groupBy("transaction_id")
        .agg(F.min("order_date").alias("order_date"))
        .join(_aggregate_parcels_by_order(shipments), "transaction_id", "left")
        .fillna(0, ["parcels", "delivered_parcels"])
        .withColumn("days_to_arrival", datediff("last_arrival", "order_date"))
    )


def seller_delivery(transactions: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each seller's completed, shipped and fully delivered order counts and average lead times.

    Orders are deduplicated per seller using the earliest order date. Delivery time ends at the last parcel's arrival.
    """
    grouped_sales = transactions.filter(m.is_completed()).groupBy(
        "transaction_id", "seller_id"
    )
    orders = grouped_sales.agg(F.min("order_date").alias("order_date"))
    hot_keys = find_hot_keys(transactions, "transaction_id")
    is_delivered = col("delivered_parcels") == col("parcels")
    return (
        salted_join(
            orders,
            _aggregate_parcels_by_order(shipments),
            "transaction_id",
            "left",
            hot_keys,
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("completed_orders"),
            count("parcels").alias("shipped_orders"),
            count_if(is_delivered).alias("delivered_orders"),
            avg(datediff("first_pickup", "order_date")).alias("avg_days_to_pickup"),
            avg(when(is_delivered, datediff("last_arrival", "order_date"))).alias(
                "avg_days_to_delivery"
            ),
        )
    )


def courier_performance(shipments: DataFrame) -> DataFrame:
    """Compute parcel count, returns, cost, delivery time and on-time rate per courier and route.

    The exact 90th percentile comes from a histogram of whole days, which avoids sorting high-volume routes.
    """
    parcel_counts = (
        shipments.groupBy(*ROUTE_COLUMNS, "shipment_id")
        .agg(bool_or(col("status") == "RETURNED").alias("returned"))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("shipment_id").alias("parcels"),
            count_if("returned").alias("returned_parcels"),
        )
    )
    is_on_time = col("actual_arrival") <= col("estimated_arrival")
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    days, bin_count = col("days"), col("timed")
    delivery_stats = (
        shipments.withColumn("days", datediff("actual_arrival", "pickup_date"))
        .groupBy(*ROUTE_COLUMNS, days)
        .agg(
            count(days).alias("timed"),
            F.sum("shipping_cost").alias("cost"),
            count_if(is_on_time).alias("on_time"),
            count(is_on_time).alias("promised"),
        )
        .withColumn(
            "in_last_tenth",
            F.sum(bin_count).over(route_window.orderBy(days)) * 10
            >= F.sum(bin_count).over(route_window) * 9,
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            m.money_sum("cost").alias("total_shipping_cost"),
            m.ratio(F.sum(days * bin_count), F.sum(bin_count)).alias(
                "avg_delivery_days"
            ),
            F.min(when(col("in_last_tenth"), days)).alias("p90_delivery_days"),
            m.percent(F.sum("on_time"), F.sum("promised")).alias("on_time_pct"),
        )
    )
    return combine_aggregates(ROUTE_COLUMNS, parcel_counts, delivery_stats)


def audit_join_integrity(
    transactions: DataFrame, shipments: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return the join keys that are unmatched or fan out across these tables, with affected row counts.

    Rows are counted per key before any join, so fan-out is detected without materialising it.
    """
    unknown_sellers = (
        transactions.groupBy("seller_id")
        .agg(count("*").alias("row_count"))
        .join(sellers, "seller_id", "left_anti")
        .select(
            lit("unknown_seller").alias("finding"),
            col("seller_id").alias("record_id"),
            "row_count",
        )
    )
    key_counts = (
        transactions.select(
            "transaction_id",
            lit(True).alias("is_order"),
            m.is_completed().alias("completed"),
        )
        .union(shipments.select("transaction_id", lit(False), lit(False)))
        .groupBy(col("transaction_id").alias("record_id"))
        .agg(
            count_if("is_order").alias("orders"),
            count_if("completed").alias("completed"),
            count_if(~col("is_order")).alias("parcels"),
        )
    )
    order_count = col("orders")
    parcel_count = col("parcels")
    joined_row_count = order_count * greatest(parcel_count, lit(1))

    def build_finding(name: str, condition: Column, row_count: Column) -> Column:
        return struct(
            lit(name).alias("finding"), when(condition, row_count).alias("row_count")
        )

    findings = array(
        build_finding("unknown_order", order_count == 0, parcel_count),
        build_finding("completed_unshipped", parcel_count == 0, col("completed")),
        build_finding("multiplied_order", joined_row_count > 1, joined_row_count),
    )
    return unknown_sellers.unionByName(
        key_counts.select("record_id", inline(findings)).filter(col("row_count") > 0)
    )
