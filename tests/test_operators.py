"""Tests that compare the generic operators with plain Python or less scalable built-in Spark equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    grouping_id,
    isnull,
    lit,
    ntile,
    row_number,
)

from marketmill.errors import InvalidRequestError
from marketmill.operators.aggregates import DistinctCount, aggregate
from marketmill.operators.cube import exact_cube
from marketmill.operators.dedup import keep_latest
from marketmill.operators.frames import filter_by_dates
from marketmill.operators.joins import join_aggregates, upsert_by_key
from marketmill.operators.ranking import ntile_from_rank, global_rank, top_n_per_group
from marketmill.operators.scaling import min_max_scale, z_score
from marketmill.operators.skew import split_by_hot_keys, find_hot_keys, salted_join
from marketmill.schemas import DATE, DOUBLE, INT, TEXT, schema_of
from tests.support.compare import assert_same_rows, rows_of
from tests.support.rows import TODAY, days_ago, make_df, write_parquet_file

SCHEMA = schema_of(key=TEXT, day=DATE, label=TEXT, size=INT)


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice([*"abcdefghijklmnop", *"a" * 8, "", None]),
            "day": rng.choice([TODAY, days_ago(1), days_ago(30_000), None]),
            "label": rng.choice(
                ["x", "Y", "", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}", None]
            ),
            "size": rng.choice([-1, 0, 7, None]),
        }
        for _ in range(120)
    ]
    return make_df(spark, SCHEMA, rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_latest_selects_same_row_regardless_of_partitioning(table, partitions):
    def sort_key(row):
        _, day, label, size = row
        return (
            day is None,
            day and -day.toordinal(),
            label is None,
            label,
            size is None,
            size,
        )

    rows_by_key = {}
    for row in rows_of(table):
        rows_by_key.setdefault(row[0], []).append(row)
    expected = [(*min(rows, key=sort_key), len(rows)) for rows in rows_by_key.values()]
    assert_same_rows(
        rows_of(keep_latest(table.repartition(partitions), "key", "day", "copies")),
        expected,
    )


@pytest.mark.parametrize(
    "dimensions", [["day"], ["day", "label", "size"], ["day", "label", "size", "early"]]
)
def test_exact_cube_matches_builtin_cube(table, dimensions):
    df = table.withColumns({"early": col("key") < "c", "amount": col("size")})
    expected_df = df.cube(*dimensions).agg(
        grouping_id().alias("level"),
        count_distinct("key").alias("keys"),
        F.sum("amount").alias("total"),
    )
    actual_df = exact_cube(
        df, dimensions, {"keys": "key"}, {"total": F.sum("amount")}, "level"
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df.select(actual_df.columns)))


def test_separate_distinct_counts_match_single_aggregation(table):
    actual_df = aggregate(
        table.repartition(4),
        ["day"],
        keys=DistinctCount("key"),
        top=F.max("size"),
        labels=DistinctCount("label"),
    )
    expected_df = table.groupBy("day").agg(
        count_distinct("key"), F.max("size"), count_distinct("label")
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_single_key_upsert_avoids_full_shuffle(spark, settings, event_log):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    existing_df = make_df(
        spark, SCHEMA, ({"key": f"k{i}", "size": 1} for i in range(5000))
    )
    with event_log.watch() as metrics:
        merged_df = upsert_by_key(
            existing_df, make_df(spark, SCHEMA, [{"key": "k0", "size": 2}]), "key"
        )
        assert rows_of(merged_df.agg(F.count("*"), F.sum("size"))) == [(5000, 5001)]
    assert metrics.rows_shuffled() < 500


@pytest.mark.parametrize("keys", [[], [None], ["", None, "k1", "k1", "new"]])
def test_upsert_by_key_preserves_null_keys_and_unmatched_duplicates(spark, keys):
    existing_keys = [None, "", *(f"k{i}" for i in range(500))] * 2
    existing_df = make_df(
        spark, SCHEMA, ({"key": key, "label": "stored"} for key in existing_keys)
    )
    updates_df = make_df(
        spark, SCHEMA, ({"key": key, "label": "incoming"} for key in keys)
    )
    unmatched_rows = [
        (key, None, "stored", None)
        for key in existing_keys
        if key is None or key not in keys
    ]
    expected = unmatched_rows + [(key, None, "incoming", None) for key in keys]
    assert_same_rows(rows_of(upsert_by_key(existing_df, updates_df, "key")), expected)


@pytest.mark.parametrize("count", [1, 3, 12])
def test_reading_non_hot_keys_skips_hot_key_files(spark, tmp_path, event_log, count):
    hot_keys = [f"hot{i}" for i in range(count)]
    for i, keys in enumerate([["plain", "", None], *([key] * 100 for key in hot_keys)]):
        write_parquet_file(
            tmp_path / f"{i}.parquet", SCHEMA, ({"key": key} for key in keys)
        )
    non_hot_df, hot_df = split_by_hot_keys(
        spark.read.parquet(str(tmp_path)), "key", hot_keys
    )
    with event_log.watch() as metrics:
        assert set(rows_of(non_hot_df.select("key"))) == {("plain",), ("",), (None,)}
    assert metrics.rows_read_from_files() == 3
    assert hot_df.count() == 100 * count


def test_find_hot_keys_scans_input_once(spark, event_log):
    skewed_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS key"
    )
    with event_log.watch() as metrics:
        assert sorted(find_hot_keys(skewed_df, "key")) == [-2, -1]
    assert metrics.rows_read_from_files() == 200_000
    assert find_hot_keys(skewed_df.filter("key < -2"), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("crowded", [[], ["a", "p", "absent"]])
def test_salted_join_matches_unsalted_join(table, settings, how, crowded):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = table.filter(isnull("key") | (col("key") < "f")).groupBy("key").count()
    salted_df = salted_join(table.repartition(7), lookup_df, "key", how, crowded)
    assert_same_rows(rows_of(salted_df), rows_of(table.join(lookup_df, "key", how)))


def test_join_aggregates_preserves_null_keys(table):
    counts_df = table.groupBy("key").count()
    assert join_aggregates(table, counts_df, ["key"]).count() == table.count()


def test_filter_by_dates_includes_null_dates_only_when_requested(table):
    def get_matched_dates(dates):
        return {
            day
            for (day,) in rows_of(filter_by_dates(table, "day", dates).select("day"))
        }

    assert (
        get_matched_dates([TODAY]),
        get_matched_dates([TODAY, None]),
        get_matched_dates([]),
    ) == ({TODAY}, {TODAY, None}, set())


def test_global_rank_matches_row_number_across_range_partitions(table, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 9,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = table.select("size", "key").repartition(4)
    order_by = [desc("size"), "key"]
    ranked_df, total = global_rank(df, order_by)
    assert total == 120
    assert_same_rows(
        rows_of(ranked_df),
        rows_of(df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))),
    )


def test_global_rank_handles_empty_input(table):
    ranked_df, total = global_rank(table.filter("size > 99"), ["key"])
    assert (ranked_df.count(), total) == (0, 0)


@pytest.mark.parametrize("total", [1, 3, 4, 10, 23])
def test_ntile_from_rank_matches_builtin_ntile(spark, total):
    comparisons = [
        ntile_from_rank(col("id"), total, num_buckets)
        == ntile(num_buckets).over(Window.orderBy("id")) - 1
        for num_buckets in (1, 3, 4, 7)
    ]
    assert set(rows_of(spark.range(1, total + 1).select(*comparisons))) == {(True,) * 4}


def test_ntile_from_rank_rejects_zero_buckets(spark):
    with pytest.raises(InvalidRequestError):
        ntile_from_rank(lit(1), 5, 0)


def test_top_n_per_group_limits_rows_before_shuffle(spark, event_log):
    df = spark.range(0, 30_000, numPartitions=4).withColumn("group", lit("all"))
    with event_log.watch() as metrics:
        top_rows = rows_of(top_n_per_group(df, "group", [desc("id")], 2, "place"))
    assert top_rows == [(29_999, "all", 1), (29_998, "all", 2)]
    assert metrics.most_rows_shuffled_to_a_task() <= 8


def _apply_scaler(spark, scaler, values):
    df = make_df(spark, schema_of(value=DOUBLE), ({"value": value} for value in values))
    return [row.scaled for row in scaler(df, {"value": "scaled"}).collect()]


def test_min_max_scale_spans_zero_to_one(spark):
    assert _apply_scaler(spark, min_max_scale, [-2.0, 0.0, None, 6.0]) == [
        0,
        0.25,
        None,
        1,
    ]


def test_z_score_uses_sample_stddev(spark):
    values = [1.0, 2.0, 9.0]
    expected = [(value - 4) / statistics.stdev(values) for value in values]
    assert _apply_scaler(spark, z_score, [*values, None]) == pytest.approx(
        [*expected, None]
    )


@pytest.mark.parametrize("operator", [min_max_scale, z_score])
@pytest.mark.parametrize("values", [[0.1] * 7, [5.0], [None], []])
def test_scaling_returns_zero_for_zero_variance(spark, operator, values):
    assert _apply_scaler(spark, operator, values) == [value and 0 for value in values]
