"""Scalability tests for the query plans: data skew, predicate pushdown, column pruning and scan counts."""

from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketmill import schemas
from marketmill.queries.listing import all_queries
from marketmill.sources.parquet import read_table, table_path
from tests.support.compare import get_data_dir

ROW_COUNT = 48_000

# In each of these columns, one hot key covers a third of the rows and the remaining values are unique.
SKEWED_KEY_COLUMNS = (
    "transaction_id",
    "shipment_id",
    "seller_id",
    "buyer_id",
    "product_id",
    "event_id",
    "user_id",
    "session_id",
)

# Partition sizes are scaled down to match the tables. Broadcast joins and AQE skew join handling are disabled.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    "spark.sql.adaptive.skewJoin.enabled": False,
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    row_id = col("number")

    def is_hot(column: str):
        return pmod(xxhash64(row_id, lit(column)), 3) == 0

    for name in (
        "transactions",
        "shipments",
        "user_events",
        "raw_transactions",
        "raw_shipments",
        "run_events",
    ):
        sample_df = (
            read_table(spark, get_data_dir("sf0.01"), name).limit(1000).coalesce(1)
        )
        replica_ids = explode(sequence(row_id, lit(ROW_COUNT), lit(1000)))
        replicated_df = sample_df.withColumn(
            "number", monotonically_increasing_id()
        ).withColumn("number", replica_ids)
        overrides = {
            column: when(is_hot(column), "hot").otherwise(row_id.cast("string"))
            for column in SKEWED_KEY_COLUMNS
            if column in replicated_df.columns
        }
        if "order_date" in replicated_df.columns:
            order_date = date_sub(lit(date(2024, 6, 15)), (row_id % 3 * 75).cast("int"))
            overrides["order_date"] = order_date.cast(
                schemas.TABLES[name]["order_date"].dataType
            )
        if name == "run_events":
            overrides = {
                "run_id": when(is_hot("run_id"), -1).otherwise(row_id),
                "seq": row_id * 1000,
            }
        replicated_df.withColumns(overrides).drop("number").repartition(
            12
        ).write.parquet(table_path(data_dir, name))
    for name in ("sellers", "raw_sellers"):
        sellers_df = read_table(spark, get_data_dir("sf0.01"), name)
        sellers_df.union(
            sellers_df.limit(1).withColumn("seller_id", lit("hot"))
        ).write.parquet(table_path(data_dir, name))
    return data_dir


def test_skew_check_detects_naive_window(spark, skewed_dir, settings, event_log):
    settings(SMALL_CLUSTER_CONF)
    with event_log.watch() as activity:
        orders_df = read_table(spark, skewed_dir, "transactions")
        orders_df.selectExpr("count(*) OVER (PARTITION BY buyer_id)").write.format(
            "noop"
        ).mode("overwrite").save()
    assert activity.most_rows_shuffled_to_a_task() > ROW_COUNT / 4


@pytest.mark.parametrize(
    "name",
    [
        "etl_user_events",
        "duplicate_key_conflicts",
        "transactions_upsert",
        "daily_summary_refresh",
        "daily_summary_incremental",
        "join_integrity_audit",
        "category_performance",
        "top_sellers_by_revenue",
        "top_sellers_per_category",
        "sales_report_by_seller",
        "seller_revenue_view",
        "seller_delivery_performance",
        "sales_rollup",
        "courier_delivery_performance",
        "order_value_quartiles",
        "segment_gmv_matrix",
        "buyer_cohort_retention",
        "rolling_active_buyers",
        "funnel_by_user_segment",
        "ordered_session_funnel",
        "product_conversion",
        "products_bought_together",
        "run_step_states",
    ],
)
def test_hot_key_is_not_shuffled_to_a_single_task(
    spark, skewed_dir, settings, event_log, name
):
    settings(SMALL_CLUSTER_CONF)
    with event_log.watch() as activity:
        all_queries()[name](spark, skewed_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    assert activity.most_rows_shuffled_to_a_task() < ROW_COUNT / 6


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "daily_gmv_by_category",
            "GreaterThanOrEqual(order_date,2024-01-01)",
            "seller_id",
        ),
        ("sales_report_by_seller", "EqualTo(status,COMPLETED)", "buyer_id"),
        ("province_heatmap_view", "EqualTo(status,COMPLETED)", "category"),
        (
            "user_funnel_for_day",
            "StringStartsWith(event_timestamp,2024-06-15)",
            "session_id",
        ),
        ("run_step_states", "In(event_type", "error_text"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, event_log, name, pushed, unread
):
    with event_log.watch() as activity:
        all_queries()[name](spark, get_data_dir("sf0.001")).collect()
    scans = [
        node["metadata"]
        for node in activity.operators
        if node["nodeName"].startswith("Scan parquet")
    ]
    assert scans
    for scan in scans:
        assert pushed in scan["PushedFilters"]
        assert unread not in scan["ReadSchema"]


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("upload_schema_discovery", "upload_files", 1),
        ("segment_gmv_matrix", "transactions", 5),
    ],
)
def test_query_avoids_redundant_table_scans(spark, event_log, name, table, scans):
    row_count = read_table(spark, get_data_dir("sf0.01"), table).count()
    with event_log.watch() as activity:
        all_queries()[name](spark, get_data_dir("sf0.01")).collect()
    assert activity.rows_read_from_files() // row_count == scans
