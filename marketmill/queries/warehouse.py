"""Registration, loading, upserts, partitioning and bucketing of warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.jobs import clean, layout, load, merge, tables
from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.conform import count_constraint_violations
from marketmill.operators.frames import union_all
from marketmill.operators.skew import salted_join
from marketmill.plans import cleaning, fulfilment
from marketmill.queries.inputs import read_cleaned_upload, read_raw_upload, read_tables
from marketmill.queries.periods import HOLIDAY_SEASON, Period
from marketmill.sources import parquet
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import read_table
from marketmill.sources.scratch import checkpointed, new_scratch_path
from marketmill.sources.updatable import SnapshotTable


def _write_cleaned_uploads(warehouse: Warehouse, data_dir: str) -> dict[str, str]:
    """Clean the three uploads, write them to the warehouse and return their output paths by table name."""

    def write_upload(rules: cleaning.CleaningRules) -> tuple[str, str]:
        path = warehouse.path("processed", rules.name)
        clean.write_cleaned(
            read_raw_upload(warehouse.spark, data_dir, rules), rules, path
        )
        return rules.name, path

    return dict(
        run_in_parallel(
            warehouse.spark,
            [partial(write_upload, rules) for rules in cleaning.BATCH_UPLOAD_RULES],
        )
    )


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned datasets as catalog tables and return their row counts per day partition."""
    with Warehouse.scratch(spark) as warehouse:
        table_paths = _write_cleaned_uploads(warehouse, data_dir)
        warehouse.create_namespaces()
        run_in_parallel(
            spark,
            [
                partial(warehouse.register, table, path)
                for table, path in table_paths.items()
            ],
        )
        return checkpointed(union_all(map(warehouse.partition_counts, table_paths)))


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned datasets into the staging tables and report loaded and rejected row counts per table."""
    with Warehouse.scratch(spark) as warehouse:
        load_results = load.load_staging(
            warehouse, _write_cleaned_uploads(warehouse, data_dir)
        )
        return load.build_staging_report(warehouse, load_results).drop("error")


def staging_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each NOT NULL and length constraint of the staging tables."""
    return union_all(
        count_constraint_violations(
            parquet.read_parquet(spark, parquet.table_path(data_dir, table.name)), table
        )
        for table in tables.STAGING_TABLES
    )


def join_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join keys whose rows are silently dropped or duplicated by the reports' joins."""
    return fulfilment.audit_join_integrity(
        *read_tables(spark, data_dir, "transactions", "shipments", "sellers")
    )


def transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload into a copy of the stored orders and return each row with its merge action."""
    rules = cleaning.TRANSACTIONS
    target = merge.date_partitioned_table(
        spark, rules, new_scratch_path(spark, "orders")
    )
    target.overwrite(read_table(spark, data_dir, "transactions"))
    actions_df = merge.upsert(
        target, read_cleaned_upload(spark, data_dir, rules), rules.key
    )
    return salted_join(target.read(), actions_df, rules.key, "left").fillna(
        {"merge_action": "kept"}
    )


def sellers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload into a copy of the seller snapshot and return each seller with its merge action."""
    snapshot = SnapshotTable(spark, new_scratch_path(spark, "sellers"), schemas.SELLERS)
    snapshot.overwrite(read_table(spark, data_dir, "sellers"))
    merged_df = merge.upsert_snapshot(
        snapshot, read_cleaned_upload(spark, data_dir, cleaning.SELLERS), "seller_id"
    )
    return snapshot.read().join(
        merged_df.select("seller_id", "merge_action"), "seller_id"
    )


def partitioned_range_read(
    spark: SparkSession, data_dir: str, period: Period = HOLIDAY_SEASON
) -> DataFrame:
    """Write all orders partitioned by day, then read a period back using partition pruning."""
    path = new_scratch_path(spark, "orders-by-day")
    parquet.write_partitioned_by_day(
        read_table(spark, data_dir, "transactions"), path, "order_date"
    )
    return parquet.read_date_range(spark, path, schemas.TRANSACTIONS, *period)


def order_shipment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders and shipments by their join key, then compute each order's fulfilment from those tables."""
    with Warehouse.scratch(spark) as warehouse:
        layout.write_bucketed_tables(
            warehouse, *read_tables(spark, data_dir, "transactions", "shipments")
        )
        return checkpointed(layout.read_fulfilment(warehouse))
