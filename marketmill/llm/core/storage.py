"""Intermediate tables materialized in the shared scratch directory, where they survive executor loss."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmill.session import default_settings
from marketmill.sources.files import Folder, StagingFolder
from marketmill.sources.scratch import new_scratch_path, get_scratch_root

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class BucketSpec(NamedTuple):
    """The bucketing of a materialized table, which can then be grouped or joined by ``key`` without being shuffled."""

    key: str
    count: int


def _unique_table_name() -> str:
    return f"marketmill_{uuid.uuid4().hex}"


def _read_and_unregister_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read an external table, preserving its bucketing, and drop it from the catalog."""
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType | str, buckets: BucketSpec
) -> DataFrame:
    """Read a table that ``materialize`` wrote with the same bucket spec."""
    table_name = _unique_table_name()
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({buckets.key}) INTO {buckets.count} BUCKETS LOCATION :path",
        {"path": Folder(spark, path).qualified_path()},
    )
    return _read_and_unregister_table(spark, table_name)


def materialize(
    df: DataFrame, buckets: BucketSpec | None = None, path: str | None = None
) -> DataFrame:
    """Write ``df`` to an unused ``path``, by default in the shared scratch directory, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    writer = df.write.format("parquet").option("compression", "zstd")
    writer = writer.option("parquet.compression.codec.zstd.level", 1)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        if buckets is None:
            writer.save(path)
            return spark.read.schema(df.schema).parquet(path)
        table_name = _unique_table_name()
        writer.bucketBy(buckets.count, buckets.key).saveAsTable(
            table_name, path=Folder(spark, path).qualified_path()
        )
        return _read_and_unregister_table(spark, table_name)


class Workspace:
    """A temporary directory for intermediate tables that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = StagingFolder(spark, get_scratch_root(spark))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def store(self, df: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
        """Materialize ``df`` in this workspace. The result is valid only until the ``with`` block exits."""
        return materialize(df, buckets, f"{self._folder.path}/{uuid.uuid4().hex}")
