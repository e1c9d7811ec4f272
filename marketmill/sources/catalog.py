"""Tables in the Spark catalog. All are external, so dropping a table never deletes its files.

Each warehouse table alternates between two directories. A load writes to the inactive directory, commits a version
file there, and only then switches the table's location in the catalog. Loads are therefore atomic, and the files that
a running query reads stay available until the second subsequent load.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when
from pyspark.sql.types import ArrayType

from marketmill import schemas
from marketmill.errors import MarketmillError, UnreadableInputError
from marketmill.operators.conform import TableDefinition, validate_rows
from marketmill.operators.skew import find_hot_keys, get_shuffle_partitions
from marketmill.sources.files import Folder
from marketmill.sources.parquet import partition_date, read_parquet, write_parquet
from marketmill.sources.scratch import new_scratch_path

NAMESPACES = ("processed", "staging", "analytics", "reporting")

BUCKET_BYTES = 256 * 2**20
_MIN_BUCKETS = 8

# A single task aggregates and joins a whole bucket, using over 1 kB of memory per row regardless of file compression.
BUCKET_ROWS = 500_000

# Spark allows at most 100,000 buckets by default.
_MAX_BUCKETS = 2**16

_VERSION_FILE = "_version.json"
_ACCEPTED = "refused=false"
_REFUSED = "refused=true"


def compute_bucket_count(table_bytes: int = 0, table_rows: int = 0) -> int:
    """Return the smallest power-of-two bucket count that satisfies ``BUCKET_BYTES`` and ``BUCKET_ROWS``.

    The result is clamped between ``_MIN_BUCKETS`` and ``_MAX_BUCKETS``, and rarely changes as a table grows.
    """
    required_buckets = max(
        table_bytes / BUCKET_BYTES, table_rows / BUCKET_ROWS, _MIN_BUCKETS
    )
    return min(2 ** math.ceil(math.log2(required_buckets)), _MAX_BUCKETS)


def repartition_by_bucket(
    df: DataFrame, buckets: int, key: str, apart: Column
) -> DataFrame:
    """Rebalance rows for writing by bucket ID and the ``apart`` expression, splitting skewed partitions across tasks.

    Each task writes one file per bucket it receives, so the partition count is at least the bucket count.
    """
    shuffle_keys = {"_bucket": pmod(F.hash(key), buckets), "_apart": apart}
    return (
        df.withColumns(shuffle_keys)
        .hint("rebalance", max(buckets, get_shuffle_partitions(df)), *shuffle_keys)
        .drop(*shuffle_keys)
    )


class TableVersion(NamedTuple):
    """Metadata for one version of a table.

    ``number`` starts at 1, and 0 means the table was never loaded. ``crowded`` lists hot keys that would skew a bucket.
    """

    number: int = 0
    buckets: int = _MIN_BUCKETS
    crowded: Sequence[str] = ()


class Warehouse:
    """Manages the ``NAMESPACES`` and their tables, stored under ``root``.

    ``prefix`` is prepended to namespace names and ``suffix`` is appended to table names, so that multiple warehouses
    can share a catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", suffix: str = ""
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.suffix = suffix
        self._declared: dict[str, str] = {}

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a new, empty warehouse in shared scratch storage. All scratch warehouses share one set of namespaces.

        Its tables and views are dropped on exit. DataFrames over unpartitioned tables remain readable.
        """
        warehouse = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            "scratch_",
            f"_{uuid.uuid4().hex[:12]}",
        )
        try:
            yield warehouse
        finally:
            for name, object_type in warehouse._declared.items():
                spark.sql(f"DROP {object_type} IF EXISTS {name}")

    def name(self, namespace: str, table: str) -> str:
        """Return the table's quoted, qualified SQL identifier."""
        return f"`{self.prefix}{namespace}`.`{table}{self.suffix}`"

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def create_namespaces(self) -> None:
        """Create any namespaces that do not exist."""
        for namespace in NAMESPACES:
            self._declare(
                f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{namespace}`",
                self.path(namespace),
            )

    def create(self, table: TableDefinition) -> None:
        """Create the table if it does not exist, exposing any data loaded by an earlier session."""
        columns = ", ".join(
            f"{column.name} {column.dataType.simpleString()}{' NOT NULL' * (column.name in table.required)}"
            for column in table.schema
        )
        name = self.name(table.namespace, table.name)
        version = self.version(table)
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
        if table.bucket_key:
            statement += (
                f" CLUSTERED BY ({table.bucket_key}) SORTED BY ({table.sort_key})"
            )
            statement += f" INTO {version.buckets} BUCKETS"
        self._declare(
            statement, f"{self._folder(table, version.number).path}/{_ACCEPTED}"
        )
        self._declared[name] = "TABLE"

    def create_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view in the ``analytics`` namespace and return it as a DataFrame."""
        name = self.name("analytics", view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        self._declared[name] = "VIEW"
        return self.spark.table(name)

    def has(self, namespace: str, table: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(namespace, table))

    def drop(self, namespace: str, table: str) -> None:
        """Drop a table if it exists. Raises ``MarketmillError`` for a managed table, whose files Spark would delete."""
        name = self.name(namespace, table)
        if self.has(namespace, table):
            self._require_external(name)
            self.spark.sql(f"DROP TABLE {name}")

    def read(self, table: TableDefinition) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.name(table.namespace, table.name))

    def version(self, table: TableDefinition) -> TableVersion:
        """Return the table's latest committed version."""
        versions = (
            TableVersion(**self._folder(table, number).read_note(_VERSION_FILE))
            for number in range(2)
        )
        return max(versions, key=lambda version: version.number)

    def read_stored(self, table: TableDefinition) -> DataFrame:
        """Read a table's files, bypassing the catalog.

        Raises ``UnreadableInputError`` with the table name if it was never loaded.
        """
        return read_parquet(
            self.spark, f"{self._loaded_folder(table).path}/{_ACCEPTED}", table.schema
        )

    def read_refused(self, table: TableDefinition) -> DataFrame:
        """Read the rows rejected by the table's latest committed load, with their ``reasons``."""
        schema = schemas.extend_schema(table.schema, reasons=ArrayType(schemas.TEXT))
        return read_parquet(
            self.spark, f"{self._loaded_folder(table).path}/{_REFUSED}", schema
        )

    def replace_rows(
        self,
        table: TableDefinition,
        df: DataFrame,
        buckets: int = _MIN_BUCKETS,
        recreate: bool = False,
        crowded: Sequence[str] | None = None,
    ) -> None:
        """Overwrite a table with the declared columns of ``df``, quarantining rows that violate its constraints.

        On failure, the table keeps its previous data. The catalog entry is recreated only if ``recreate`` is set or
        the number of ``buckets`` changes. Pass known hot keys as ``crowded`` to avoid an extra scan.
        """
        validated_df = validate_rows(df, table)
        current_version = self.version(table)
        if current_version.number:
            # After a load by another session, a stale catalog still points at the directory about to be overwritten.
            self.serve(table)
        folder = self._folder(table, current_version.number + 1)
        if key := table.bucket_key:
            crowded = find_hot_keys(df, key) if crowded is None else list(crowded)
            # Repartition by bucket, isolating hot keys so that they are written to separate files.
            bucketed_df = repartition_by_bucket(
                validated_df, buckets, key, apart=when(col(key).isin(crowded), col(key))
            )
            self.write_bucketed(
                bucketed_df,
                f"{table.name}_loading",
                folder.path,
                "refused",
                (buckets, key),
                table.sort_key,
            )
            self.drop("staging", f"{table.name}_loading")
        else:
            write_parquet(
                validated_df.sortWithinPartitions("refused", table.sort_key),
                folder.path,
                "refused",
            )
        for partition in (_ACCEPTED, _REFUSED):
            Folder(self.spark, f"{folder.path}/{partition}").create()
        folder.write_note(
            _VERSION_FILE,
            TableVersion(current_version.number + 1, buckets, crowded or [])._asdict(),
        )
        self.serve(table, recreate)

    def rebucket(self, table: TableDefinition, buckets: int) -> None:
        """Rewrite a loaded table with the given bucket count, preserving both accepted and rejected rows."""
        current_version = self.version(table)
        if current_version.number and current_version.buckets != buckets:
            self.replace_rows(
                table,
                self.read_stored(table).union(self.read_refused(table).drop("reasons")),
                buckets,
            )

    def serve(self, table: TableDefinition, recreate: bool = False) -> None:
        """Point the catalog entry at the table's latest committed version."""
        name = self.name(table.namespace, table.name)
        version = self.version(table)
        if self.has(table.namespace, table.name):
            metadata = dict(
                row[:2] for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            )
            if (
                not recreate
                and int(metadata.get("Num Buckets", version.buckets)) == version.buckets
            ):
                self._require_external(name)
                self._declare(
                    f"ALTER TABLE {name} SET",
                    f"{self._folder(table, version.number).path}/{_ACCEPTED}",
                )
                return
            self.drop(table.namespace, table.name)
        self.create(table)

    def write_bucketed(
        self,
        df: DataFrame,
        table: str,
        path: str,
        folders: str,
        buckets: tuple[int, str],
        sort_key: str,
    ) -> None:
        """Overwrite a partitioned, bucketed ``staging`` table at ``path``.

        ``folders`` is the partition column, and ``buckets`` is a (bucket count, bucket column) pair.
        """
        name = self.name("staging", table)
        self.drop("staging", table)
        writer = (
            df.write.mode("overwrite")
            .partitionBy(folders)
            .bucketBy(*buckets)
            .sortBy(sort_key)
        )
        location = Folder(self.spark, path).qualified_path()
        writer.saveAsTable(
            name, format="parquet", path=location, partitionOverwriteMode="static"
        )
        self._declared[name] = "TABLE"

    def register(self, table: str, path: str) -> None:
        """Register a Parquet directory as an external table in the ``processed`` namespace, without copying data.

        The schema and partitions are inferred from the directory, so registering again picks up any changes.
        """
        if not Folder(self.spark, path).exists():
            raise UnreadableInputError(f"cannot register {table}: nothing at {path}")
        name = self.name("processed", table)
        self.drop("processed", table)
        self._declare(f"CREATE TABLE {name} USING parquet", path)
        self._declared[name] = "TABLE"
        if any(column.isPartition for column in self.spark.catalog.listColumns(name)):
            self.spark.catalog.recoverPartitions(name)

    def partition_counts(self, table: str) -> DataFrame:
        """Count the rows in each day partition of a registered table, as read through the catalog."""
        df = self.spark.table(self.name("processed", table))
        counts_df = df.groupBy(partition_date().alias("partition_date")).agg(
            count("*").alias("row_count")
        )
        return counts_df.select(lit(table).alias("table_name"), "*")

    def _folder(self, table: TableDefinition, version: int) -> Folder:
        return Folder(
            self.spark, self.path(table.namespace, table.name, f"copy-{version % 2}")
        )

    def _loaded_folder(self, table: TableDefinition) -> Folder:
        if not (version_number := self.version(table).number):
            raise UnreadableInputError(
                f"the warehouse at {self.root} has no table {table.namespace}.{table.name}"
            )
        return self._folder(table, version_number)

    def _require_external(self, name: str) -> None:
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise MarketmillError(f"{name} exists and is not an external table")

    def _declare(self, statement: str, path: str) -> None:
        # Qualify the path: the catalog resolves relative paths against its own directory, not the working directory.
        self.spark.sql(
            f"{statement} LOCATION :path",
            {"path": Folder(self.spark, path).qualified_path()},
        )
