"""Queries for ingest requests, landed files and data cleaning audits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketmill import schemas
from marketmill.jobs import clean
from marketmill.jobs.parallel import run_in_parallel
from marketmill.operators.frames import union_all
from marketmill.plans import cleaning, uploads
from marketmill.plans.cleaning import BATCH_UPLOAD_RULES, CleaningRules
from marketmill.plans.requests import validate_requests
from marketmill.queries.inputs import read_raw_upload
from marketmill.sources.parquet import read_parquet, read_table
from marketmill.sources.scratch import new_scratch_path


def validate_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch run request and list all of its errors."""
    validated = validate_requests(read_table(spark, data_dir, "ingest_requests"))
    return validated.select("request_id", "valid", "status_code", "errors")


def csv_uploads_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all landed order files as strings, using each file's own header."""
    files = read_table(spark, data_dir, "upload_files").filter(
        col("object_key").startswith("transactions/")
    )
    return uploads.read_records(files, schemas.TRANSACTIONS)


def upload_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each dataset in the landing zone."""
    return uploads.infer_schemas(read_table(spark, data_dir, "upload_files"))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files against valid requests for missing or unrequested files, header drift and ragged rows."""
    valid_requests = validate_requests(
        read_table(spark, data_dir, "ingest_requests")
    ).filter("valid")
    return uploads.audit_files(
        read_table(spark, data_dir, "upload_files"), valid_requests
    )


def cleaning_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate and written rows of each upload."""
    return union_all(
        cleaning.audit_counts(read_raw_upload(spark, data_dir, rules), rules)
        for rules in BATCH_UPLOAD_RULES
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each upload and the columns with conflicting values."""
    return union_all(
        cleaning.find_key_conflicts(read_raw_upload(spark, data_dir, rules), rules)
        for rules in BATCH_UPLOAD_RULES
    )


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail validation, and return each row's key and failed columns."""
    quarantine_dir = new_scratch_path(spark, "quarantine")

    def quarantine_dataset(rules: CleaningRules) -> DataFrame:
        clean.quarantine_invalid_rows(
            read_raw_upload(spark, data_dir, rules),
            rules,
            f"{quarantine_dir}/{rules.name}",
        )
        quarantined = read_parquet(spark, f"{quarantine_dir}/{rules.name}")
        return quarantined.select(
            lit(rules.name).alias("dataset"),
            col(rules.key).alias("raw_key"),
            "failed_columns",
        )

    return union_all(
        run_in_parallel(
            spark, [partial(quarantine_dataset, rules) for rules in BATCH_UPLOAD_RULES]
        )
    )


def etl_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the exported shop events, write them partitioned by day and read them back."""
    rules = cleaning.USER_EVENTS
    output = new_scratch_path(spark, "user-events")
    clean.write_cleaned(read_table(spark, data_dir, "user_events"), rules, output)
    return clean.read_cleaned(spark, rules, output).select(rules.schema.names)


def etl_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed order files using each file's header, write them partitioned by day and read them back."""
    rules = cleaning.TRANSACTIONS
    output = new_scratch_path(spark, "landed-orders")
    clean.write_cleaned(csv_uploads_read(spark, data_dir), rules, output)
    return clean.read_cleaned(spark, rules, output).select(rules.schema.names)
