"""Convert uploaded CSV files to typed, validated and deduplicated Parquet, partitioned by day."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    when,
)

from marketmill import schemas
from marketmill.functions.measures import null_to_zero
from marketmill.plans import cleaning
from marketmill.plans.cleaning import CleaningRules
from marketmill.sources import parquet
from marketmill.sources.csv import read_upload

log = logging.getLogger(__name__)

DATA_SOURCE = "batch_upload"


@dataclass(frozen=True)
class CleaningReport:
    """Row counts from cleaning an upload."""

    raw_rows: int
    valid_rows: int
    duplicates_removed: int
    written_rows: int


def clean_upload(
    spark: SparkSession,
    rules: CleaningRules,
    input_path: str,
    output_path: str,
    multi_line: bool = False,
) -> CleaningReport:
    """Clean the CSV files at ``input_path`` and overwrite the dataset at ``output_path`` with the result."""
    return write_cleaned(
        read_upload(spark, input_path, schemas.UPLOAD_SCHEMAS[rules.name], multi_line),
        rules,
        output_path,
    )


def write_cleaned(
    raw_df: DataFrame, rules: CleaningRules, output_path: str
) -> CleaningReport:
    """Clean raw rows, add the audit columns and overwrite the dataset at ``output_path``.

    The input is scanned once. Counts are carried in a column and observed in the write stage, where Spark
    counts each task once; an earlier stage would double-count tasks recomputed after an executor loss.
    """
    copies = col("copies")
    is_valid = isnotnull(rules.key)
    observation = Observation()
    cleaned_df = (
        parquet.repartition_by_day(
            cleaning.deduplicate_with_counts(raw_df, rules), rules.date_column
        )
        .observe(
            observation,
            null_to_zero(F.sum(copies)).alias("raw_rows"),
            null_to_zero(F.sum(when(is_valid, copies))).alias("valid_rows"),
            null_to_zero(F.sum(when(is_valid, copies - 1))).alias("duplicates_removed"),
            count_if(is_valid).alias("written_rows"),
        )
        .filter(is_valid)
        .drop("copies")
        .withColumns(
            {"etl_timestamp": current_timestamp(), "data_source": lit(DATA_SOURCE)}
        )
    )
    parquet.write_parquet(cleaned_df, output_path, *parquet.DAY_PARTITION_COLUMNS)
    report = CleaningReport(**observation.get)
    if not report.written_rows:
        parquet.write_schema_only(cleaned_df, output_path)
    log.info("cleaned %s into %s: %s", rules.name, output_path, report)
    return report


def read_cleaned(spark: SparkSession, rules: CleaningRules, path: str) -> DataFrame:
    """Read a cleaned dataset, including its audit columns."""
    schema = schemas.extend_schema(
        rules.schema, etl_timestamp=schemas.TIMESTAMP, data_source=schemas.TEXT
    )
    return parquet.read_parquet(spark, path, schema).select(schema.names)


def quarantine_invalid_rows(
    raw_df: DataFrame, rules: CleaningRules, output_path: str
) -> dict[str, int]:
    """Write rejected rows with their raw values and return the number of validation failures per column."""
    observation = Observation()
    failure_counts = (
        count_if(array_contains("failed_columns", name)).alias(name)
        for name in rules.checks
    )
    rejected_df = (
        cleaning.find_rejected_rows(raw_df, rules)
        .hint("rebalance")
        .observe(observation, *failure_counts)
    )
    parquet.write_parquet(rejected_df, output_path)
    log.info("quarantined %s in %s: %s", rules.name, output_path, observation.get)
    return observation.get
