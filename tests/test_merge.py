"""Tests for upserts and incremental table updates, including recovery from mid-job failures."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, spark_partition_id

from marketmill import schemas
from marketmill.jobs import merge
from marketmill.jobs.incremental import IncrementalTables
from marketmill.jobs.summary import refresh_affected_dates, partitioned_summary_table
from marketmill.plans import cleaning
from marketmill.plans.summary import daily_summary
from marketmill.sources.updatable import PartitionedTable, SnapshotTable
from tests.support.compare import assert_same_rows, collect_by_key, rows_of
from tests.support.rows import (
    TODAY,
    list_parquet_files,
    days_ago,
    make_df,
    hours_on,
    order,
    shipment,
    seller,
)

MERGE_KEY = "transaction_id"


def _make_orders_df(spark, *rows):
    return make_df(spark, schemas.TRANSACTIONS, rows)


def _with_task_failure(df):
    """Return ``df`` with a filter that causes a task failure when evaluated."""
    return df.repartition(1).filter(
        assert_true(spark_partition_id() < 0, "executor lost").isNull()
    )


@pytest.fixture
def stored(spark, tmp_path):
    table = merge.date_partitioned_table(spark, cleaning.TRANSACTIONS, str(tmp_path))
    duplicate_orders = (
        order("moves", order_date=day) for day in (days_ago(1), days_ago(1), None)
    )
    table.overwrite(
        _make_orders_df(
            spark,
            *duplicate_orders,
            order("stays", order_date=days_ago(9)),
            order("neighbour"),
        )
    )
    return table


EXPECTED_MERGED_DATES = {
    "moves": TODAY,
    "new": TODAY,
    "neighbour": TODAY,
    "stays": days_ago(9),
}


def test_upsert_moves_order_between_partitions_without_rewriting_others(
    spark, stored, tmp_path
):
    untouched_files = list_parquet_files(tmp_path / f"order_date={days_ago(9)}")
    updates_df = _make_orders_df(spark, order("moves"), order("new"))
    assert collect_by_key(
        merge.upsert(stored, updates_df, MERGE_KEY), MERGE_KEY, "merge_action"
    ) == {"moves": "replaced", "new": "inserted"}
    assert (
        collect_by_key(stored.read(), MERGE_KEY, "order_date") == EXPECTED_MERGED_DATES
    )
    merge.upsert(stored, updates_df, MERGE_KEY)
    assert (
        collect_by_key(stored.read(), MERGE_KEY, "order_date") == EXPECTED_MERGED_DATES
    )
    assert untouched_files and untouched_files <= list_parquet_files(tmp_path)


def test_upsert_recovers_from_failed_partition_swap_without_data_loss(
    spark, stored, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(table, df, partition_dirs):
        df.limit(0).drop("order_date").write.mode("overwrite").parquet(
            f"{table.path}/order_date={TODAY}"
        )
        raise OSError("connection lost")

    updates_df = _make_orders_df(spark, order("moves"), order("new"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_swap_in", truncate_partition_and_fail)
        merge.upsert(stored, updates_df, MERGE_KEY)
    reopened_table = merge.date_partitioned_table(
        spark, cleaning.TRANSACTIONS, str(tmp_path)
    )
    merge.upsert(reopened_table, updates_df, MERGE_KEY)
    assert (
        collect_by_key(reopened_table.read(), MERGE_KEY, "order_date")
        == EXPECTED_MERGED_DATES
    )
    assert not list(tmp_path.glob("_staged*"))


def test_single_row_upload_avoids_full_shuffle_of_keys_and_shipments(
    spark, tmp_path, settings, event_log
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    tables = IncrementalTables(spark, str(tmp_path))
    row_count = 10_000
    older_orders = (order(f"t{i}", order_date=days_ago(1)) for i in range(1, row_count))
    shipments = (
        shipment(f"h{n}", transaction_id=f"t{n}", pickup_date=days_ago(min(n, 1)))
        for n in range(row_count)
    )
    tables.orders.overwrite(_make_orders_df(spark, order("t0"), *older_orders))
    tables.parcels.overwrite(make_df(spark, schemas.SHIPMENTS, shipments))
    shipment_updates_df = make_df(
        spark, schemas.SHIPMENTS, [shipment("h0", transaction_id="t0", shipping_cost=7)]
    )
    with event_log.watch() as metrics:
        tables.apply(
            _make_orders_df(spark, order("t0", total_amount=99)),
            shipment_updates_df,
            make_df(spark, schemas.SELLERS, []),
        )
    assert metrics.rows_shuffled() < row_count / 10
    assert collect_by_key(
        tables.daily_summary.read(), "order_date", "gmv", "total_shipping_cost"
    ) == {TODAY: (99, 7)}


def test_empty_upsert_writes_nothing(spark, stored, tmp_path):
    files_before = list_parquet_files(tmp_path)
    assert merge.upsert(stored, _make_orders_df(spark), MERGE_KEY).count() == 0
    assert list_parquet_files(tmp_path) == files_before


def test_upsert_does_not_replace_newer_version_with_older(spark, stored):
    updates_df = _make_orders_df(
        spark,
        order("stays", created_at=hours_on(-1)),
        order("moves", created_at=hours_on(1)),
    )
    merge.upsert(
        stored,
        updates_df.union(_make_orders_df(spark, order("new"))),
        MERGE_KEY,
        latest="created_at",
    )
    assert (
        collect_by_key(stored.read(), MERGE_KEY, "order_date") == EXPECTED_MERGED_DATES
    )


def test_snapshot_survives_failed_write_and_upsert_reports_merge_actions(
    spark, tmp_path
):
    snapshot = SnapshotTable(spark, str(tmp_path), schemas.SELLERS)
    snapshot.overwrite(
        make_df(
            spark,
            schemas.SELLERS,
            (seller(seller_id, province=None) for seller_id in "abc"),
        )
    )
    updates_df = make_df(
        spark,
        schemas.SELLERS,
        [seller("a", province=None), seller("b", province=""), seller("d")],
    )
    with pytest.raises(Exception, match="executor lost"):
        snapshot.overwrite(_with_task_failure(updates_df))
    assert collect_by_key(snapshot.read(), "seller_id", "province") == dict.fromkeys(
        "abc"
    )

    actions = collect_by_key(
        merge.upsert_snapshot(snapshot, updates_df, "seller_id"),
        "seller_id",
        "merge_action",
    )
    assert actions == {"a": "unchanged", "b": "updated", "c": "kept", "d": "inserted"}
    assert collect_by_key(snapshot.read(), "seller_id", "province") == {
        "a": None,
        "b": "",
        "c": None,
        "d": "NORTH",
    }


def test_snapshot_recovers_from_failed_partition_swap_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(table, df, partition_dirs):
        df.limit(0).drop(table.partition_column).write.mode("overwrite").parquet(
            f"{table.path}/{partition_dirs[0]}"
        )
        raise OSError("connection lost")

    snapshot = SnapshotTable(spark, str(tmp_path), schemas.SELLERS)
    snapshot.overwrite(make_df(spark, schemas.SELLERS, [seller("a")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_swap_in", truncate_partition_and_fail)
        merge.upsert_snapshot(
            snapshot, make_df(spark, schemas.SELLERS, [seller("b")]), "seller_id"
        )
    assert set(collect_by_key(snapshot.read(), "seller_id", "tier")) == {"a", "b"}
    merge.upsert_snapshot(
        snapshot, make_df(spark, schemas.SELLERS, [seller("c")]), "seller_id"
    )
    assert set(collect_by_key(snapshot.read(), "seller_id", "tier")) == {"a", "b", "c"}


def test_append_load_is_idempotent_and_does_not_rewrite_other_loads(spark, tmp_path):
    table = merge.load_partitioned_table(spark, schemas.SHIPMENTS, str(tmp_path))
    shipments_df = make_df(spark, schemas.SHIPMENTS, [shipment()])
    merge.append_load(table, shipments_df, 0)
    first_load_files = list_parquet_files(tmp_path)
    with pytest.raises(Exception, match="executor lost"):
        merge.append_load(
            table, shipments_df.union(_with_task_failure(shipments_df)), 1
        )
    merge.append_load(table, shipments_df, 1)
    merge.append_load(table, shipments_df, 1)
    assert sorted(rows_of(table.read().select("load_no"))) == [(0,), (1,)]
    assert first_load_files < list_parquet_files(tmp_path)


def test_incremental_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    transaction_ids = ("moves", "loses parcel", "gains parcel", "untouched")
    orders_df = _make_orders_df(
        spark,
        *(
            order(transaction_id, order_date=days_ago(age))
            for age, transaction_id in enumerate(transaction_ids, 1)
        ),
    )
    shipments_df = make_df(
        spark, schemas.SHIPMENTS, [shipment(transaction_id="loses parcel")]
    )
    table = partitioned_summary_table(spark, str(tmp_path))
    table.overwrite(daily_summary(orders_df, shipments_df))
    untouched_files = list_parquet_files(tmp_path / f"order_date={days_ago(4)}")

    order_updates_df = _make_orders_df(spark, order("moves", order_date=None))
    shipment_updates_df = make_df(
        spark, schemas.SHIPMENTS, [shipment(transaction_id="gains parcel")]
    )
    refreshed_dates = refresh_affected_dates(
        table, orders_df, shipments_df, order_updates_df, shipment_updates_df
    )
    assert set(refreshed_dates) == {None, days_ago(1), days_ago(2), days_ago(3)}
    costs = collect_by_key(table.read(), "order_date", "total_shipping_cost")
    assert costs == {None: None, days_ago(2): None, days_ago(3): 2, days_ago(4): None}
    assert untouched_files and untouched_files <= list_parquet_files(tmp_path)


def test_incremental_refresh_with_empty_upload_is_noop(spark, tmp_path):
    orders_df = _make_orders_df(spark, order())
    shipments_df = make_df(spark, schemas.SHIPMENTS, [])
    table = partitioned_summary_table(spark, str(tmp_path))
    table.overwrite(daily_summary(orders_df, shipments_df))
    files_before = list_parquet_files(tmp_path)
    assert (
        refresh_affected_dates(
            table, orders_df, shipments_df, _make_orders_df(spark), shipments_df
        )
        == []
    )
    assert list_parquet_files(tmp_path) == files_before


def test_retry_after_failure_keeps_summary_consistent_with_orders(
    spark, tmp_path, monkeypatch
):
    tables = IncrementalTables(spark, str(tmp_path))
    sellers_df = make_df(spark, schemas.SELLERS, [seller()])
    shipments_df = make_df(
        spark,
        schemas.SHIPMENTS,
        [shipment("h1"), shipment("h2", shipping_cost=None, pickup_date=None)],
    )
    tables.apply(
        _make_orders_df(spark, order("t1", order_date=days_ago(1)), order("t2")),
        shipments_df,
        sellers_df,
    )

    order_updates_df = _make_orders_df(spark, order("t1", order_date=days_ago(2)))
    shipment_updates_df = make_df(
        spark, schemas.SHIPMENTS, [shipment("h1", transaction_id="t2")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables.parcels, "rewrite", Mock(side_effect=OSError("disk full")))
        tables.apply(order_updates_df, shipment_updates_df, sellers_df)
    tables.apply(order_updates_df, shipment_updates_df, sellers_df)

    summary_df = tables.daily_summary.read()
    assert collect_by_key(summary_df, "order_date", "total_shipping_cost") == {
        days_ago(2): None,
        TODAY: 2,
    }
    assert_same_rows(
        rows_of(summary_df),
        rows_of(daily_summary(tables.orders.read(), tables.parcels.read())),
    )
