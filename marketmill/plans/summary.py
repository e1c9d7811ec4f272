"""Daily summary of orders and parcels, and the reports derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    date_sub,
    datediff,
    desc,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    rank,
    row_number,
    struct,
    trunc,
    when,
)

from marketmill import schemas
from marketmill.errors import InvalidRequestError
from marketmill.functions import measures as m
from marketmill.functions.sketches import build_distinct_sketch, sketch_estimate
from marketmill.operators.aggregates import combine_aggregates
from marketmill.operators.frames import union_all
from marketmill.operators.joins import find_key_dates, prefilter_by_keys
from marketmill.operators.skew import (
    split_by_hot_keys,
    salted_join,
    find_partition_sized_keys,
)
from marketmill.plans.sales import REPORT_LIMIT
from marketmill.sources.scratch import checkpointed

GROUP_COLUMNS = ("order_date", "category", "buyer_province", "payment_method")
DEFAULT_PERIOD_DAYS = 30

# Maps each supported sales report grouping to its summary column.
REPORT_GROUPINGS = {
    "category": "category",
    "province": "buyer_province",
    "buyer_province": "buyer_province",
}

# Columns the summary reads from each source table.
ORDER_COLUMNS = (
    "transaction_id",
    "order_date",
    "category",
    "province",
    "payment_method",
    "buyer_id",
    "status",
    "total_amount",
    "created_at",
)
PARCEL_COLUMNS = ("transaction_id", "shipping_cost", "pickup_date", "actual_arrival")


def _prepare_orders(transactions: DataFrame) -> DataFrame:
    valid_orders = transactions.filter(col("status").isin(*schemas.ORDER_STATUSES))
    return valid_orders.withColumnRenamed("province", "buyer_province")


def _build_parcel_deltas(
    shipments: DataFrame, withdrawn: DataFrame | None = None
) -> DataFrame:
    additions = shipments.select(*PARCEL_COLUMNS, lit(1).alias("sign"))
    return (
        additions
        if withdrawn is None
        else additions.union(withdrawn.select(*PARCEL_COLUMNS, lit(-1)))
    )


def _aggregate_parcel_totals(
    parcel_deltas: DataFrame, reduce_first: bool = True
) -> DataFrame:
    """Aggregate shipment totals per order, subtracting withdrawn rows.

    With ``reduce_first=False``, the totals are computed by a window after the shuffle, reusing the sort by
    ``transaction_id`` that the join already requires.
    """
    sign = col("sign")
    cost = col("shipping_cost")
    delivery_days = datediff("actual_arrival", "pickup_date")
    order_window = Window.partitionBy("transaction_id").orderBy("sign")
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_per_order(value: Column) -> Column:
        return F.sum(value) if reduce_first else F.sum(value).over(unbounded_window)

    def net_non_null_count(value: Column) -> Column:
        return sum_per_order(when(value.isNotNull(), sign))

    agg_exprs = [
        sum_per_order(sign).alias("parcels"),
        sum_per_order(sign * delivery_days).alias("delivery_days"),
        net_non_null_count(delivery_days).alias("timed_parcels"),
        when(
            net_non_null_count(cost) > 0,
            sum_per_order(when(sign > 0, cost).otherwise(-cost)),
        ).alias("shipping_cost"),
    ]
    if reduce_first:
        totals = parcel_deltas.groupBy("transaction_id").agg(*agg_exprs)
    else:
        numbered = parcel_deltas.select(
            "transaction_id",
            *agg_exprs,
            row_number().over(order_window).alias("_place"),
        )
        totals = numbered.filter(col("_place") == 1).drop("_place")
    return totals.filter(col("parcels") > 0)


def _aggregate_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order rows by ``transaction_id`` and ``GROUP_COLUMNS``."""
    return orders.groupBy("transaction_id", *GROUP_COLUMNS).agg(
        lit(True).alias("first_in_group"),
        count("*").alias("order_rows"),
        F.sum("total_amount").alias("amount"),
        F.sum(when(m.is_completed(), col("total_amount"))).alias("completed_amount"),
        F.max("created_at").alias("created_at"),
    )


def _order_totals_per_row(orders: DataFrame) -> DataFrame:
    """Return the columns of ``_aggregate_order_totals`` for every order row, without aggregating.

    ``first_in_group`` is true for exactly one row per ``transaction_id`` and ``GROUP_COLUMNS``.
    """
    order_window = Window.partitionBy("transaction_id").orderBy(*GROUP_COLUMNS)
    amount = col("total_amount").alias("amount")
    completed = m.is_completed().alias("completed")
    return (
        orders.select("transaction_id", *GROUP_COLUMNS, "created_at", amount, completed)
        .withColumn(
            "first_in_group",
            row_number().over(order_window) == rank().over(order_window),
        )
        .withColumns(
            {
                "order_rows": lit(1),
                "completed_amount": when(col("completed"), col("amount")),
            }
        )
        .drop("completed")
    )


def _join_parcel_totals(
    orders: DataFrame, parcel_deltas: DataFrame, reduce_first: bool = True
) -> DataFrame:
    """Join orders to their parcel totals, avoiding the fan-out of a row-level join.

    With ``reduce_first``, both sides are pre-aggregated, so even a key that makes up a third of either table
    reaches the join as at most one row per group, but unbucketed orders are shuffled twice. Without it, they are
    shuffled once and a single task receives all rows for a key, so the input must not contain hot keys.
    """
    order_totals = (
        _aggregate_order_totals(orders)
        if reduce_first
        else _order_totals_per_row(orders)
    )
    return order_totals.join(
        _aggregate_parcel_totals(parcel_deltas, reduce_first), "transaction_id", "left"
    ).fillna({"parcels": 1})


def _skew_join_parcel_totals(
    orders: DataFrame, parcel_deltas: DataFrame, crowded: Sequence[str] | None
) -> DataFrame:
    """Apply ``_join_parcel_totals`` to regular and hot keys separately, minimizing the shuffle for each."""
    join_key = "transaction_id"
    is_bucketed = crowded is not None
    hot_keys = (
        crowded
        if is_bucketed
        else find_partition_sized_keys(
            orders.select(join_key).union(parcel_deltas.select(join_key)), join_key
        )
    )
    regular_pair, *hot_pairs = zip(
        *(
            split_by_hot_keys(df, join_key, hot_keys, own_files=is_bucketed)
            for df in (orders, parcel_deltas)
        )
    )
    return union_all(
        [
            _join_parcel_totals(*regular_pair, reduce_first=is_bucketed),
            *(_join_parcel_totals(*pair) for pair in hot_pairs),
        ]
    )


def daily_summary(
    transactions: DataFrame,
    shipments: DataFrame,
    count_per_parcel: bool = True,
    withdrawn: DataFrame | None = None,
    crowded: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate orders and their parcels by date, category, buyer province and payment method.

    The standard summary aggregates over (order row, parcel) pairs, so an order shipped in two parcels counts
    twice in revenue. ``count_per_parcel=False`` counts it once. ``withdrawn`` holds shipment rows to retract;
    subtracting them avoids the full shuffle of shipments that an anti-join would require.

    For co-bucketed tables, pass the hot order IDs as ``crowded``; only those rows are shuffled for the join.
    If it is omitted, this call eagerly scans ``transaction_id`` in both tables to detect hot keys.
    """
    orders = _prepare_orders(transactions)
    order_rows = col("order_rows")
    weight = col("parcels") if count_per_parcel else lit(1)
    gmv = m.money_sum(weight * col("amount"))
    completed_gmv = m.money_sum(weight * col("completed_amount"))

    def sum_weighted_by_order_rows(column_name: str) -> Column:
        return F.sum(order_rows * col(column_name))

    totals = (
        _skew_join_parcel_totals(
            orders, _build_parcel_deltas(shipments, withdrawn), crowded
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(
            count(when(col("first_in_group"), col("transaction_id"))).alias(
                "order_count"
            ),
            gmv.alias("gmv"),
            completed_gmv.alias("completed_gmv"),
            m.ratio(gmv, F.sum(order_rows * weight)).alias("aov"),
            m.rounded_percent(completed_gmv, gmv).alias("completion_rate_pct"),
            m.ratio(
                sum_weighted_by_order_rows("delivery_days"),
                sum_weighted_by_order_rows("timed_parcels"),
            ).alias("avg_delivery_days"),
            sum_weighted_by_order_rows("shipping_cost")
            .cast(schemas.MONEY_TOTAL)
            .alias("total_shipping_cost"),
            F.max("created_at").alias("last_updated"),
        )
    )
    buyer_counts = orders.groupBy(*GROUP_COLUMNS).agg(
        m.count_distinct_buyers().alias("unique_buyers")
    )
    return combine_aggregates(GROUP_COLUMNS, totals, buyer_counts).select(
        schemas.DAILY_SUMMARY.names
    )


def find_replaced_parcels(parcels: DataFrame, new_parcels: DataFrame) -> DataFrame:
    """Return the ``PARCEL_COLUMNS`` of the existing parcels that an upload replaces."""
    shipment_ids = new_parcels.select("shipment_id")
    replaced = salted_join(
        checkpointed(prefilter_by_keys(parcels, shipment_ids, "shipment_id")),
        shipment_ids,
        "shipment_id",
        "left_semi",
    )
    return replaced.select(*PARCEL_COLUMNS)


def find_affected_dates(
    orders: DataFrame, new_orders: DataFrame, *changed_parcels: DataFrame
) -> DataFrame:
    """Return the ``order_date`` values whose summary rows an upload can change. May contain duplicates.

    These are the old and new dates of uploaded orders, and the dates of orders that gain or lose a parcel.
    """
    changed_ids = union_all(
        df.select("transaction_id") for df in (new_orders, *changed_parcels)
    ).distinct()
    existing_dates = find_key_dates(orders, changed_ids, "transaction_id", "order_date")
    return existing_dates.select("order_date").union(new_orders.select("order_date"))


def _dimension(group_by: str) -> Column:
    if group_by not in REPORT_GROUPINGS:
        raise InvalidRequestError(
            f"cannot group a sales report by {group_by!r}; use one of {', '.join(REPORT_GROUPINGS)}"
        )
    return col(REPORT_GROUPINGS[group_by]).alias("dimension")


def sales_report(
    summary: DataFrame,
    group_by: str = "category",
    start_date: date | None = None,
    end_date: date | None = None,
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """Return the top groups by revenue from ``start_date`` to ``end_date`` inclusive.

    By default, the period ends on the summary's latest date and starts 30 days before its end. ``aov`` is
    an unweighted average of the summary rows' averages; see ``weighted_sales_report`` for the weighted value.
    """
    period_end = (
        lit(end_date) if end_date else summary.agg(F.max("order_date")).scalar()
    )
    return (
        summary.filter(
            col("order_date").between(
                start_date or date_sub(period_end, DEFAULT_PERIOD_DAYS), period_end
            )
        )
        .groupBy(_dimension(group_by))
        .agg(
            F.sum("order_count").alias("order_count"),
            m.money_sum("gmv").alias("gmv"),
            avg("aov").alias("aov"),
        )
        .orderBy(desc("gmv"), asc_nulls_last("dimension"))
        .limit(limit)
    )


def weighted_sales_report(
    transactions: DataFrame,
    shipments: DataFrame,
    start_date: date,
    end_date: date,
    group_by: str = "category",
) -> DataFrame:
    """Compare actual GMV and weighted AOV with the standard report's values, using one order-parcel join."""
    orders = _prepare_orders(transactions).filter(
        col("order_date").between(start_date, end_date)
    )
    parcel_count = col("parcels")
    gmv = m.money_sum("gmv")
    reported_gmv = m.money_sum("reported_gmv")
    return (
        _join_parcel_totals(orders, _build_parcel_deltas(shipments))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            count("transaction_id").alias("order_count"),
            m.money_sum("amount").alias("gmv"),
            m.money_sum(parcel_count * col("amount")).alias("reported_gmv"),
            F.sum(parcel_count * col("order_rows")).alias("pairs"),
        )
        .groupBy(_dimension(group_by))
        .agg(
            F.sum("order_count").alias("order_count"),
            gmv.alias("gmv"),
            m.ratio(gmv, F.sum("order_count")).alias("aov_weighted"),
            reported_gmv.alias("reported_gmv"),
            avg(m.ratio(col("reported_gmv"), col("pairs"))).alias("reported_aov"),
            (reported_gmv - gmv).cast(schemas.MONEY_TOTAL).alias("gmv_overstated"),
        )
    )


def daily_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute GMV and an HLL sketch of buyers per day and category. Unlike distinct counts, sketches can be merged."""
    dated_orders = transactions.filter(isnotnull("order_date"))
    return dated_orders.groupBy("order_date", "category").agg(
        m.gmv().alias("gmv"), build_distinct_sketch("buyer_id").alias("buyer_sketch")
    )


def buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up GMV and approximate distinct buyers per category by week (starting Monday) and by month."""
    periods = (
        struct(
            lit(grain).alias("period_kind"),
            trunc("order_date", grain).alias("period_start"),
        )
        for grain in ("week", "month")
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period_kind", "period_start", "category")
        .agg(
            m.money_sum("gmv").alias("gmv"),
            sketch_estimate(hll_union_agg("buyer_sketch")).alias("unique_buyers"),
        )
    )
