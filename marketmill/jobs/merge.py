"""Merge cleaned uploads into stored tables. An interrupted job is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from marketmill import schemas
from marketmill.operators.dedup import keep_latest
from marketmill.operators.frames import get_distinct_dates
from marketmill.operators.joins import find_key_dates
from marketmill.operators.skew import find_hot_keys, salted_join
from marketmill.plans.cleaning import CleaningRules
from marketmill.sources.scratch import checkpointed
from marketmill.sources.updatable import PartitionedTable, SnapshotTable


def date_partitioned_table(
    spark: SparkSession, rules: CleaningRules, path: str
) -> PartitionedTable:
    """Return the date-partitioned target table that a dataset's uploads are merged into."""
    return PartitionedTable(spark, path, rules.schema, rules.date_column)


def upsert(
    table: PartitionedTable, incoming: DataFrame, key: str, latest: str | None = None
) -> DataFrame:
    """Upsert rows with unique keys into a date-partitioned table, and return each key's ``merge_action``.

    An incoming row replaces all existing rows with its key, in any partition. If ``latest`` is set, incoming and
    existing rows are deduplicated with ``keep_latest`` instead. Matches are found by scanning only the key column;
    only partitions that contain or receive an incoming key are read in full and rewritten.
    """
    table.recover()
    date_column = table.partition_column
    incoming = checkpointed(incoming.select(table.schema.names))
    matches = checkpointed(find_key_dates(table.read(), incoming, key, date_column))
    matched_keys = matches.select(key).distinct()
    affected_dates = get_distinct_dates(
        matches.select(date_column).union(incoming.select(date_column)), date_column
    )
    if affected_dates:
        existing_df = table.read(affected_dates)
        upserts_df = incoming
        hot_keys = find_hot_keys(existing_df, key)
        if latest:
            matched_df = salted_join(
                existing_df, matched_keys, key, "left_semi", hot_keys
            )
            upserts_df = keep_latest(incoming.unionByName(matched_df), key, latest)
        table.rewrite(
            salted_join(
                existing_df, matched_keys, key, "left_anti", hot_keys
            ).unionByName(upserts_df),
            affected_dates,
        )
    replaced_keys = matched_keys.withColumn("merge_action", lit("replaced"))
    return (
        incoming.select(key)
        .join(replaced_keys, key, "left")
        .fillna({"merge_action": "inserted"})
    )


def upsert_snapshot(
    snapshot: SnapshotTable, incoming: DataFrame, key: str
) -> DataFrame:
    """Upsert rows with unique keys into a snapshot, and return all resulting rows with their ``merge_action``.

    The action is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a row whose key is not in the upload.
    """
    snapshot.recover()
    existing_df = snapshot.read()
    value_struct = struct(*(name for name in existing_df.columns if name != key))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = checkpointed(
        existing_df.select(key, value_struct.alias("old"))
        .join(incoming.select(key, value_struct.alias("new")), key, "full")
        .select(key, coalesce(new, old).alias("row"), action.alias("merge_action"))
        .select(key, "row.*", "merge_action")
    )
    snapshot.rewrite(merged_df)
    return merged_df


def load_partitioned_table(
    spark: SparkSession, schema: StructType, path: str
) -> PartitionedTable:
    """Return an append-only table partitioned by ``load_no``."""
    return PartitionedTable(
        spark, path, schemas.extend_schema(schema, load_no=schemas.INT), "load_no"
    )


def append_load(table: PartitionedTable, df: DataFrame, load_no: int) -> None:
    """Append rows as a numbered load. Reusing a ``load_no`` overwrites only that partition."""
    table.overwrite_partitions(df.withColumn("load_no", lit(load_no)), [load_no])
