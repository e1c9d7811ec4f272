"""Bucket orders and shipments by their join key so they can be joined without a shuffle.

Each bucket is read by a single task, so a hot key would cause skew. Hot keys are therefore stored in a
separate ``crowded`` partition, and only that partition is shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.skew import find_hot_keys
from marketmill.plans.fulfilment import order_fulfilment
from marketmill.sources.catalog import (
    Warehouse,
    compute_bucket_count,
    repartition_by_bucket,
)

BUCKET_KEY = "transaction_id"
ORDERS = "transactions_by_order"
SHIPMENTS = "shipments_by_order"


def write_bucketed_tables(
    warehouse: Warehouse,
    orders: DataFrame,
    shipments: DataFrame,
    buckets: int | None = None,
) -> None:
    """Overwrite both tables. By default, the bucket count is derived from the larger one."""
    buckets = buckets or compute_bucket_count(
        table_rows=max(orders.count(), shipments.count())
    )
    # A key is hot if it would fill a bucket on its own. The join result is the same in either partition.
    hot_keys = [
        key
        for df in (orders, shipments)
        for key in find_hot_keys(df, BUCKET_KEY, 1 / max(buckets, 10))
    ]
    hot_key_flag = when(col(BUCKET_KEY).isin(hot_keys), 1).otherwise(0)

    def write_table(df: DataFrame, table: str, sort_key: str) -> None:
        bucketed_df = repartition_by_bucket(
            df.withColumn("crowded", hot_key_flag),
            buckets,
            BUCKET_KEY,
            apart=col("crowded"),
        )
        warehouse.write_bucketed(
            bucketed_df,
            table,
            warehouse.path("staging", table),
            "crowded",
            (buckets, BUCKET_KEY),
            sort_key,
        )

    warehouse.create_namespaces()
    run_in_parallel(
        warehouse.spark,
        [
            partial(write_table, orders, ORDERS, "order_date"),
            partial(write_table, shipments, SHIPMENTS, "pickup_date"),
        ],
    )


def read_fulfilment(warehouse: Warehouse) -> DataFrame:
    """Compute each order's fulfilment from the bucketed tables."""
    bucketed_dfs = [
        warehouse.spark.table(warehouse.name("staging", table))
        for table in (ORDERS, SHIPMENTS)
    ]
    regular_dfs = (df.filter("crowded = 0") for df in bucketed_dfs)
    # Grouping by a computed copy of the key makes Spark ignore the buckets and read file splits in parallel.
    hot_key_dfs = (
        df.filter("crowded = 1").withColumn(BUCKET_KEY, concat_ws("", BUCKET_KEY))
        for df in bucketed_dfs
    )
    return order_fulfilment(*regular_dfs).union(order_fulfilment(*hot_key_dfs))
