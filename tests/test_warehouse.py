"""Tests for registering, loading, publishing and querying warehouse tables."""

import pytest
from pyspark.sql.functions import broadcast, expr, raise_error

from marketmill import schemas
from marketmill.errors import (
    InvalidRequestError,
    MarketmillError,
    SchemaMismatchError,
    UnreadableInputError,
)
from marketmill.jobs import layout, load, tables, views
from marketmill.jobs.attach import attach_warehouse
from marketmill.jobs.export import run_analyst_query, export_csv
from marketmill.jobs.summary import refresh_from_staging, refresh_summary
from marketmill.operators.conform import count_constraint_violations
from marketmill.plans.fulfilment import order_fulfilment
from marketmill.plans.summary import daily_summary
from marketmill.queries import sales
from marketmill.queries.inputs import read_tables
from marketmill.sources import catalog
from marketmill.sources.catalog import Warehouse
from marketmill.sources.parquet import write_partitioned_by_day
from tests.support.compare import assert_same_rows, collect_by_key, rows_of
from tests.support.rows import (
    TODAY,
    list_parquet_files,
    days_ago,
    make_df,
    order,
    shipment,
    seller,
    write_parquet_file,
)

BUYER_SEGMENT_ROW = {
    "user_id": "b1",
    "recency_days": 1,
    "frequency": 2,
    "monetary": 3.0,
    "cluster_id": 0,
    "segment_label": "LOYAL",
}


@pytest.fixture
def cleaned(tmp_path):
    rows_by_table = {
        "transactions": [order("é" * 18), order("é" * 19, order_date=None)],
        "shipments": [shipment()],
        "sellers": [seller()],
    }
    return {
        name: write_parquet_file(
            tmp_path / name, schemas.TABLES[name], rows_by_table[name]
        )
        for name in rows_by_table
    }


def test_staging_load_rejects_rows_by_byte_length_and_is_idempotent(warehouse, cleaned):
    load.load_staging(warehouse, cleaned)
    report_df = load.build_staging_report(
        warehouse, load.load_staging(warehouse, cleaned)
    )
    assert collect_by_key(
        report_df, "table_name", "status", "loaded_rows", "refused_rows"
    ) == {
        "transactions": ("FINISHED", 1, 1),
        "shipments": ("FINISHED", 1, 0),
        "sellers": ("FINISHED", 1, 0),
    }
    rejection_reasons = collect_by_key(
        warehouse.read_refused(tables.TRANSACTIONS), "transaction_id", "reasons"
    )
    assert rejection_reasons == {
        "é" * 19: ["order_date:not_null", "transaction_id:max_length"]
    }
    assert warehouse.read(tables.TRANSACTIONS).columns == schemas.TRANSACTIONS.names


def test_load_scans_source_once_before_writing(
    warehouse, cleaned, tmp_path, event_log, monkeypatch
):
    monkeypatch.setattr(catalog, "BUCKET_ROWS", 500)
    ids = [*(f"t{i}" for i in range(1999)), *["crowded"] * 2000, "", None]
    source_path = write_parquet_file(
        tmp_path / "many", schemas.TRANSACTIONS, map(order, ids)
    )
    with event_log.watch() as metrics:
        results = load.load_staging(warehouse, cleaned | {"transactions": source_path})
    report = collect_by_key(
        load.build_staging_report(warehouse, results),
        "table_name",
        "loaded_rows",
        "refused_rows",
    )
    assert report["transactions"] == (4000, 1)
    assert warehouse.version(tables.TRANSACTIONS) == (1, 16, ["crowded"])
    assert metrics.rows_read_from_files() // len(ids) == 2


def test_empty_source_truncates_table(warehouse, cleaned, tmp_path):
    load.load_staging(warehouse, cleaned)
    empty_path = write_parquet_file(tmp_path / "empty", schemas.SELLERS, [])
    assert {
        result.status
        for result in load.load_staging(warehouse, cleaned | {"sellers": empty_path})
    } == {"FINISHED"}
    assert warehouse.read(tables.SELLERS).count() == 0


def test_failed_staging_load_does_not_block_other_tables(warehouse, cleaned, tmp_path):
    results = load.load_staging(
        warehouse, cleaned | {"shipments": f"{tmp_path}/absent"}
    )
    report = collect_by_key(
        load.build_staging_report(warehouse, results),
        "table_name",
        "status",
        "loaded_rows",
        "error",
    )
    assert report["transactions"] == report["sellers"] == ("FINISHED", 1, None)
    status, loaded_rows, error = report["shipments"]
    assert (status, loaded_rows) == ("FAILED", None)
    assert f"{tmp_path}/absent" in error


def test_failed_load_or_refresh_leaves_tables_and_views_unchanged(
    spark, warehouse, cleaned, tmp_path
):
    def take_snapshot(reader: Warehouse) -> list:
        dfs = [
            *map(reader.read, tables.ALL),
            *(spark.table(reader.name("analytics", view)) for view in views.VIEWS),
        ]
        return [*map(rows_of, dfs), rows_of(reader.read_refused(tables.TRANSACTIONS))]

    load.load_staging(attach_warehouse(warehouse), cleaned)
    refresh_from_staging(warehouse).check()
    before = take_snapshot(warehouse)

    write_parquet_file(
        tmp_path / "damaged/a.parquet", schemas.TRANSACTIONS, [order("new")]
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged/b.parquet").write_text("not Parquet")
    results = load.load_staging(
        warehouse, cleaned | {"transactions": f"{tmp_path}/damaged"}
    )
    assert [result.status for result in results] == ["FAILED", "FINISHED", "FINISHED"]
    summary_df = warehouse.read(tables.DAILY_SUMMARY)
    partially_failing_df = summary_df.union(
        summary_df.withColumn("aov", raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_rows(tables.DAILY_SUMMARY, partially_failing_df)
    assert before[0] and take_snapshot(warehouse) == before
    assert (
        take_snapshot(
            attach_warehouse(
                Warehouse(spark, warehouse.root, f"{warehouse.prefix}reopened_")
            )
        )
        == before
    )


def test_table_stays_readable_when_load_fails_after_write_by_another_session(
    spark, warehouse
):
    other_warehouse = attach_warehouse(
        Warehouse(spark, warehouse.root, f"{warehouse.prefix}other_")
    )
    segments_df = make_df(spark, schemas.USER_SEGMENTS, [BUYER_SEGMENT_ROW])
    warehouse.replace_rows(tables.USER_SEGMENTS, segments_df)
    other_warehouse.replace_rows(tables.USER_SEGMENTS, segments_df.union(segments_df))
    failing_df = other_warehouse.read(tables.USER_SEGMENTS).withColumn(
        "user_id", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_rows(tables.USER_SEGMENTS, failing_df)
    assert warehouse.read(tables.USER_SEGMENTS).count() == 2


def test_bucket_count_scales_with_source_size(spark, warehouse, cleaned, monkeypatch):
    assert [
        catalog.compute_bucket_count(size) for size in (0, 3 * 2**30, 10**12, 10**14)
    ] == [8, 16, 2**12, 2**16]
    load.load_staging(attach_warehouse(warehouse), cleaned)
    monkeypatch.setattr(catalog, "BUCKET_BYTES", 200)
    load.load_staging(warehouse, cleaned)
    assert (
        warehouse.version(tables.TRANSACTIONS).buckets
        == warehouse.version(tables.SHIPMENTS).buckets
        > 8
    )
    assert warehouse.read(tables.SHIPMENTS).filter("transaction_id = 't1'").count() == 1
    assert spark.table(warehouse.name("analytics", "seller_revenue")).count() == 1


def test_bucket_count_scales_with_row_count_for_highly_compressed_source(
    spark, warehouse, cleaned, tmp_path
):
    duplicates_df = spark.range(4_000_001).crossJoin(
        broadcast(make_df(spark, schemas.SELLERS, [{"seller_id": "s1"}]))
    )
    duplicates_df.drop("id").write.parquet(f"{tmp_path}/copies")
    load.load_staging(warehouse, cleaned | {"sellers": f"{tmp_path}/copies"})
    assert [warehouse.version(table).buckets for table in tables.STAGING_TABLES] == [
        8,
        8,
        16,
    ]
    assert warehouse.read(tables.SELLERS).count() == 4_000_001


def test_orders_and_shipments_keep_equal_bucket_counts_when_one_load_fails(
    warehouse, cleaned, tmp_path, monkeypatch
):
    def snapshot_orders() -> list:
        return [
            rows_of(read(tables.TRANSACTIONS))
            for read in (warehouse.read, warehouse.read_refused)
        ]

    monkeypatch.setattr(catalog, "BUCKET_ROWS", 2)
    load.load_staging(warehouse, cleaned)
    before = snapshot_orders()
    large_path = write_parquet_file(
        tmp_path / "many",
        schemas.SHIPMENTS,
        [shipment(transaction_id=f"t{i}") for i in range(40)],
    )
    for shipments_path in (large_path, cleaned["shipments"]):
        sources = cleaned | {
            "transactions": f"{tmp_path}/absent",
            "shipments": shipments_path,
        }
        results = load.load_staging(warehouse, sources)
        assert [result.status for result in results] == [
            "FAILED",
            "FINISHED",
            "FINISHED",
        ]
        assert f"{tmp_path}/absent" in str(results[0].error)
        assert [
            warehouse.version(table).buckets for table in tables.STAGING_TABLES
        ] == [32, 32, 8]
        assert snapshot_orders() == before


def test_files_per_bucket_stay_bounded_with_many_buckets(spark, warehouse, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    template_df = broadcast(make_df(spark, schemas.SELLERS, [seller()]))
    sellers_df = (
        spark.range(4000, numPartitions=8)
        .crossJoin(template_df)
        .withColumn("seller_id", expr("md5(string(id))"))
    )
    warehouse.replace_rows(tables.SELLERS, sellers_df, buckets=32)
    assert len(warehouse.read(tables.SELLERS).inputFiles()) < 3 * 32


def test_summary_refresh_from_staging_shuffles_only_skewed_keys(
    spark, warehouse, event_log, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    ids = [*(f"t{i}" for i in range(4000)), *["crowded"] * 2000]
    orders_df = make_df(spark, schemas.TRANSACTIONS, map(order, ids))
    shipments_df = make_df(
        spark,
        schemas.SHIPMENTS,
        (shipment(transaction_id=key) for key in [*ids[:4005], None]),
    )
    warehouse.replace_rows(tables.TRANSACTIONS, orders_df)
    warehouse.replace_rows(tables.SHIPMENTS, shipments_df)
    assert warehouse.version(tables.TRANSACTIONS).crowded == ["crowded"]
    with event_log.watch() as metrics:
        refresh_from_staging(warehouse).check()
    assert metrics.rows_shuffled() < 100
    assert_same_rows(
        rows_of(warehouse.read(tables.DAILY_SUMMARY)),
        rows_of(daily_summary(orders_df, shipments_df)),
    )


def test_builtin_queries_leave_catalog_and_session_unchanged(spark, awkward_dir):
    def snapshot_catalog() -> list:
        return [
            spark.catalog.listDatabases(),
            spark.catalog.listTables("scratch_analytics"),
        ]

    first_run_df = sales.province_heatmap_view(spark, awkward_dir)
    before = snapshot_catalog()
    assert_same_rows(
        rows_of(sales.province_heatmap_view(spark, awkward_dir)), rows_of(first_run_df)
    )
    assert snapshot_catalog() == before
    caller_session = spark.newSession()
    caller_session.range(3).createTempView("sellers")
    sales.adhoc_sql_export(caller_session, awkward_dir)
    assert caller_session.table("sellers").columns == ["id"]


def test_replace_rows_matches_columns_by_name_and_widens_numeric_types(
    spark, warehouse
):
    warehouse.create(tables.USER_SEGMENTS)
    warehouse.replace_rows(
        tables.USER_SEGMENTS,
        make_df(spark, schemas.USER_SEGMENTS, [BUYER_SEGMENT_ROW | {"user_id": "old"}]),
    )
    new_df = make_df(spark, schemas.USER_SEGMENTS, [BUYER_SEGMENT_ROW])
    drifted_df = new_df.withColumns(
        {"frequency": new_df.frequency.cast("int"), "note": new_df.user_id}
    )
    warehouse.replace_rows(
        tables.USER_SEGMENTS, drifted_df.select(drifted_df.columns[::-1])
    )
    assert rows_of(warehouse.read(tables.USER_SEGMENTS)) == [
        tuple(BUYER_SEGMENT_ROW.values())
    ]

    with pytest.raises(SchemaMismatchError, match="monetary is missing"):
        warehouse.replace_rows(tables.USER_SEGMENTS, new_df.drop("monetary"))
    assert warehouse.read(tables.USER_SEGMENTS).count() == 1


def test_feature_reload_validates_both_sources_before_dropping_tables(
    warehouse, tmp_path
):
    sources = {
        "seller_scores": write_parquet_file(
            tmp_path / "scores", schemas.SELLER_SCORES, [seller(), seller(None)]
        ),
        "user_segments": write_parquet_file(
            tmp_path / "segments", schemas.USER_SEGMENTS, [BUYER_SEGMENT_ROW]
        ),
    }
    for _ in range(2):
        counts = collect_by_key(
            load.reload_feature_tables(warehouse, sources), "tbl", "cnt", "refused_rows"
        )
        assert counts == {"seller_scores": (1, 1), "user_segments": (1, 0)}
    with pytest.raises(UnreadableInputError):
        load.reload_feature_tables(
            warehouse, sources | {"user_segments": f"{tmp_path}/absent"}
        )
    assert warehouse.read(tables.SELLER_SCORES).count() == 1


def test_constraint_check_reports_column_type_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="join_date is string, not date"):
        count_constraint_violations(
            make_df(spark, schemas.to_string_schema(schemas.SELLERS), [seller()]),
            tables.SELLERS,
        )


def test_reregistering_table_syncs_partitions_with_directory(
    spark, warehouse, tmp_path
):
    for order_dates in ([days_ago(1), TODAY], [TODAY, days_ago(400), None], [None]):
        orders_df = make_df(
            spark, schemas.TRANSACTIONS, (order(order_date=day) for day in order_dates)
        )
        write_partitioned_by_day(orders_df, str(tmp_path), "order_date")
        files = list_parquet_files(tmp_path)
        warehouse.register("transactions", str(tmp_path))
        partition_counts = collect_by_key(
            warehouse.partition_counts("transactions"), "partition_date", "row_count"
        )
        assert partition_counts == dict.fromkeys(order_dates, 1)
        assert list_parquet_files(tmp_path) == files
    assert not list_parquet_files(warehouse.root)


def test_drop_rejects_managed_table(spark, warehouse):
    table_name = warehouse.name("analytics", "user_segments")
    spark.range(2).write.saveAsTable(table_name)
    with pytest.raises(MarketmillError, match="not an external table"):
        warehouse.drop("analytics", "user_segments")
    assert spark.table(table_name).count() == 2


def test_views_reflect_loads_and_are_available_in_another_catalog(
    spark, warehouse, cleaned
):
    attach_warehouse(warehouse)
    assert spark.table(warehouse.name("analytics", "seller_revenue")).count() == 0
    load.load_staging(warehouse, cleaned)
    other_warehouse = attach_warehouse(
        Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_")
    )
    for view in views.VIEWS:
        assert spark.table(warehouse.name("analytics", view)).count() == 1
        assert spark.table(other_warehouse.name("analytics", view)).count() == 1


def test_summary_refresh_overwrites_all_rows_or_reports_error(spark, warehouse):
    shipments_df = make_df(spark, schemas.SHIPMENTS, [])
    for day in (days_ago(1), TODAY):
        orders_df = make_df(spark, schemas.TRANSACTIONS, [order(order_date=day)])
        assert refresh_summary(warehouse, orders_df, shipments_df).status == "FINISHED"
    failed_result = refresh_summary(
        warehouse, orders_df.drop("total_amount"), shipments_df
    )
    assert failed_result.status == "FAILED"
    assert "total_amount" in str(failed_result.error)
    assert rows_of(warehouse.read(tables.DAILY_SUMMARY).select("order_date")) == [
        (TODAY,)
    ]


@pytest.mark.parametrize("buckets", [1, 5])
def test_fulfilment_is_independent_of_bucket_count(
    spark, warehouse, awkward_dir, settings, buckets
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    input_dfs = read_tables(spark, awkward_dir, "transactions", "shipments")
    layout.write_bucketed_tables(warehouse, *input_dfs, buckets)
    assert_same_rows(
        rows_of(layout.read_fulfilment(warehouse)),
        rows_of(order_fulfilment(*input_dfs)),
    )


def test_fulfilment_rows_per_task_stay_bounded_as_tables_grow(
    spark, warehouse, event_log, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(catalog, "BUCKET_ROWS", 100)
    for row_count in (800, 3200):
        ids = [f"t{i}" for i in range(row_count)]
        shipments_df = make_df(
            spark, schemas.SHIPMENTS, (shipment(transaction_id=key) for key in ids)
        )
        layout.write_bucketed_tables(
            warehouse,
            make_df(spark, schemas.TRANSACTIONS, map(order, ids)),
            shipments_df,
        )
        with event_log.watch() as metrics:
            assert collect_by_key(
                layout.read_fulfilment(warehouse), "transaction_id", "parcels"
            ) == dict.fromkeys(ids, 1)
        assert metrics.rows_shuffled() == 0
        assert (
            max(task["Input Metrics"]["Records Read"] for task in metrics.tasks) < 300
        )


def test_bucketed_join_shuffles_only_skewed_keys(spark, warehouse, event_log, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    ids = [*(f"t{i}" for i in range(2000)), *["crowded"] * 1000]
    orders_df = make_df(spark, schemas.TRANSACTIONS, map(order, ids))
    layout.write_bucketed_tables(
        warehouse,
        orders_df,
        make_df(
            spark, schemas.SHIPMENTS, (shipment(transaction_id=key) for key in ids)
        ),
    )
    with event_log.watch() as metrics:
        assert len(layout.read_fulfilment(warehouse).collect()) == 2001
    assert metrics.most_rows_shuffled_to_a_task() < 50


def test_analyst_query_binds_parameters_as_literals(spark):
    # Simulate a SQL injection attempt.
    payload = "x' OR '1' = '1"
    assert rows_of(
        run_analyst_query(spark, "SELECT :name, :day;", {"name": payload, "day": TODAY})
    ) == [(payload, TODAY)]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE {}",
        "WITH none AS (SELECT 1 WHERE false) INSERT OVERWRITE {} FROM none",
        "SELECT 1; DROP TABLE {}",
    ],
)
def test_analyst_query_cannot_modify_tables(spark, warehouse, statement):
    table_name = warehouse.name("reporting", "numbers")
    spark.range(2).write.saveAsTable(table_name)
    with pytest.raises(InvalidRequestError):
        run_analyst_query(spark, statement.format(table_name))
    assert spark.table(table_name).count() == 2


def test_csv_export_writes_header_and_preserves_row_order(spark, tmp_path):
    result_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (3, 'a,b'), (2, '') AS t (n, label) ORDER BY n DESC"
    )
    assert rows_of(export_csv(result_df, str(tmp_path))) == [
        (3, "a,b"),
        (2, ""),
        (1, None),
    ]
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        'n,label\n3,"a,b"\n2,""\n1,\n'
    ]
