"""Load Parquet directories into the warehouse's staging and feature tables.

A load overwrites the table, so it is idempotent, and a failed load leaves the existing rows unchanged.
Rejected rows are stored alongside the table with their rejection reasons.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from marketmill import schemas
from marketmill.jobs import tables
from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.conform import TableDefinition
from marketmill.operators.frames import union_all
from marketmill.operators.skew import find_hot_keys
from marketmill.sources.catalog import Warehouse, compute_bucket_count
from marketmill.sources.files import Folder
from marketmill.sources.parquet import read_checked

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading or refreshing one table."""

    table: TableDefinition
    error: Exception | None = None

    @property
    def status(self) -> str:
        """``FINISHED`` or ``FAILED``."""
        return "FAILED" if self.error else "FINISHED"

    def check(self) -> None:
        """Raise the error, if there was one."""
        if self.error:
            raise self.error


def outcome_of(table: TableDefinition, work: Callable[[], None]) -> LoadResult:
    """Run ``work`` for a table, capturing any exception in the result instead of raising it."""
    try:
        work()
    except Exception as error:
        log.error("%s.%s FAILED: %s", table.namespace, table.name, error)
        return LoadResult(table, error)
    log.info("%s.%s FINISHED", table.namespace, table.name)
    return LoadResult(table)


def _count_stored_rows(warehouse: Warehouse, table: TableDefinition) -> DataFrame:
    """Return a single row with the ``loaded_rows`` and ``refused_rows`` counts of the stored data."""
    loaded_df = warehouse.read(table).select(lit(True).alias("loaded"))
    return loaded_df.union(warehouse.read_refused(table).select(lit(False))).agg(
        count_if("loaded").alias("loaded_rows"),
        count_if(~col("loaded")).alias("refused_rows"),
    )


@dataclass(frozen=True)
class _BucketLayout:
    """The bucket count and hot keys for a table's source, or the ``error`` raised while reading it."""

    buckets: int
    crowded: Sequence[str] = ()
    error: Exception | None = None


def _count_rows_and_find_hot_keys(df: DataFrame, key: str) -> tuple[int, list[str]]:
    """Compute both in one scan of the key column. Retried tasks may double-count, which can only add buckets."""
    observation = Observation()
    hot_keys = find_hot_keys(
        df.select(key).observe(observation, count("*").alias("rows")), key
    )
    try:
        return observation.get["rows"], hot_keys
    except (KeyError, Py4JJavaError):
        # Spark drops the observed count if the source is so small that the hot key sample is empty.
        return df.count(), hot_keys


def _align_buckets(warehouse: Warehouse, table: TableDefinition, buckets: int) -> None:
    """Rebucket existing rows to match the tables they are joined with. A failure only costs a shuffle in the join."""
    try:
        warehouse.rebucket(table, buckets)
    except Exception as error:
        log.warning(
            "%s.%s keeps its earlier buckets: %s", table.namespace, table.name, error
        )


def load_staging(warehouse: Warehouse, sources: Mapping[str, str]) -> list[LoadResult]:
    """Load each staging table from its cleaned directory in ``sources``. A failed load does not stop the others.

    Tables with the same bucket key get the same bucket count, based on the row count and size of the larger source.
    The count never decreases. When it increases, a table whose load failed has its existing rows rebucketed to match.
    """
    source_sizes = {
        table.name: Folder(warehouse.spark, sources[table.name]).size()
        for table in tables.STAGING_TABLES
    }

    @cache
    def read_source(name: str) -> DataFrame:
        return read_checked(warehouse.spark, sources[name], schemas.TABLES[name])

    def plan_layout(table: TableDefinition) -> _BucketLayout:
        buckets = compute_bucket_count()
        try:
            buckets = warehouse.version(table).buckets
            row_count, hot_keys = _count_rows_and_find_hot_keys(
                read_source(table.name), table.bucket_key
            )
        except Exception as error:
            # Defer read errors so that the table's own load reports them.
            return _BucketLayout(buckets, error=error)
        return _BucketLayout(
            max(buckets, compute_bucket_count(source_sizes[table.name], row_count)),
            hot_keys,
        )

    def load_table(table: TableDefinition) -> None:
        layout = layout_by_table[table.name]
        buckets = max(
            layout_by_table[other.name].buckets
            for other in tables.STAGING_TABLES
            if other.bucket_key == table.bucket_key
        )
        warehouse.create(table)
        try:
            if layout.error:
                raise layout.error
            warehouse.replace_rows(
                table, read_source(table.name), buckets, crowded=layout.crowded
            )
        except Exception:
            _align_buckets(warehouse, table, buckets)
            raise

    warehouse.create_namespaces()
    layouts = run_in_parallel(
        warehouse.spark,
        [partial(plan_layout, table) for table in tables.STAGING_TABLES],
    )
    layout_by_table = {
        table.name: layout for table, layout in zip(tables.STAGING_TABLES, layouts)
    }
    return run_in_parallel(
        warehouse.spark,
        [
            partial(outcome_of, table, partial(load_table, table))
            for table in tables.STAGING_TABLES
        ],
    )


def build_staging_report(warehouse: Warehouse, results: list[LoadResult]) -> DataFrame:
    """Return one row per load with its status and row counts. Failed loads have null counts and an ``error``."""

    def build_report_row(result: LoadResult) -> DataFrame:
        if result.error:
            counts = warehouse.spark.sql(
                "SELECT bigint(NULL) AS loaded_rows, bigint(NULL) AS refused_rows"
            )
        else:
            counts = _count_stored_rows(warehouse, result.table)
        return counts.select(
            lit(result.table.name).alias("table_name"),
            lit(result.status).alias("status"),
            (col("loaded_rows") + col("refused_rows")).alias("offered_rows"),
            "*",
            lit(result.error and str(result.error)).cast("string").alias("error"),
        )

    return union_all(map(build_report_row, results))


def reload_feature_tables(
    warehouse: Warehouse, sources: Mapping[str, str]
) -> DataFrame:
    """Recreate both feature tables from their directories in ``sources``, and return their row counts.

    Both sources are validated before either table is modified. Any failure is raised.
    """
    table_sources = [
        (table, read_checked(warehouse.spark, sources[table.name], table.schema))
        for table in tables.FEATURE_TABLES
    ]
    reload_tasks = [
        partial(warehouse.replace_rows, *table_source, recreate=True)
        for table_source in table_sources
    ]
    warehouse.create_namespaces()
    run_in_parallel(warehouse.spark, reload_tasks)
    return union_all(
        _count_stored_rows(warehouse, table).select(
            lit(table.name).alias("tbl"),
            col("loaded_rows").alias("cnt"),
            "refused_rows",
        )
        for table in tables.FEATURE_TABLES
    )
