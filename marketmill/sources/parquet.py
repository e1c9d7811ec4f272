"""Readers and writers for Parquet datasets, unpartitioned or partitioned by year, month and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, make_date, month, year
from pyspark.sql.types import StructType, TimestampNTZType

from marketmill import schemas
from marketmill.operators.conform import conform_to_schema
from marketmill.sources.files import opening

DAY_PARTITION_COLUMNS = ("_year", "_month", "_day")

# The partition value Spark uses in directory names when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory. It may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset, inferring the schema from its files if none is given.

    Timestamps stored without a time zone are read as UTC. Raises ``UnreadableInputError`` with the path if the
    dataset cannot be opened.
    """
    with opening("Parquet data", path):
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    ntz_columns = [
        column.name
        for column in schema or df.schema
        if column.dataType == TimestampNTZType()
    ]
    if not ntz_columns:
        return df
    types = {column.name: column.dataType for column in df.schema} | dict.fromkeys(
        ntz_columns, schemas.TIMESTAMP
    )
    return read_parquet(spark, path, schemas.schema_of(**types))


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from a dataset, failing on a missing column or a type mismatch."""
    return conform_to_schema(read_parquet(spark, path), schema, path)


def write_parquet(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite the entire dataset with Snappy-compressed Parquet, optionally partitioned by the given columns."""
    writer = df.write.mode("overwrite").options(
        compression="snappy", partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_columns).parquet(path)


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows so that small output partitions share a task and skewed ones are split across tasks."""
    return df.hint("rebalance", *partition_columns)


def repartition_by_day(df: DataFrame, date_column: str) -> DataFrame:
    """Derive ``DAY_PARTITION_COLUMNS`` from ``date_column`` and rebalance by them for writing."""
    date_parts = (year(date_column), month(date_column), dayofmonth(date_column))
    return rebalance_for_write(
        df.withColumns(dict(zip(DAY_PARTITION_COLUMNS, date_parts))),
        *DAY_PARTITION_COLUMNS,
    )


def write_partitioned_by_day(df: DataFrame, path: str, date_column: str) -> None:
    """Overwrite a dataset with ``df``, partitioned by year, month and day. Rows with a null date are kept."""
    write_parquet(repartition_by_day(df, date_column), path, *DAY_PARTITION_COLUMNS)


def write_schema_only(df: DataFrame, path: str) -> None:
    """Write a zero-row file to an empty day-partitioned dataset so that readers can infer its schema."""
    null_partition_dir = "/".join(
        f"{column}={NULL_PARTITION}" for column in DAY_PARTITION_COLUMNS
    )
    write_parquet(
        df.drop(*DAY_PARTITION_COLUMNS).limit(0), f"{path}/{null_partition_dir}"
    )


def partition_date() -> Column:
    """Build a date column from the year, month and day partition columns."""
    return make_date(*(col(column).cast("int") for column in DAY_PARTITION_COLUMNS))


def read_date_range(
    spark: SparkSession, path: str, schema: StructType, start: date, end: date
) -> DataFrame:
    """Read rows dated from ``start`` to ``end`` inclusive, scanning only the matching partitions.

    The filter uses the partition columns because filtering on the date column would not trigger partition pruning.
    """
    df = read_parquet(
        spark,
        path,
        schemas.extend_schema(
            schema, **dict.fromkeys(DAY_PARTITION_COLUMNS, schemas.INT)
        ),
    )
    return df.filter(partition_date().between(start, end)).select(schema.names)
