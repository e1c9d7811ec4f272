"""CLI commands that write data. Each logs its row counts and is safe to rerun."""

from pyspark.sql import SparkSession

from marketmill import schemas
from marketmill.cli.command import argument, command
from marketmill.errors import InvalidRequestError
from marketmill.jobs import features
from marketmill.jobs.batch_run import BatchRun
from marketmill.jobs.clean import quarantine_invalid_rows, write_cleaned
from marketmill.jobs.dashboard import store_shop_events
from marketmill.jobs.incremental import IncrementalTables
from marketmill.plans import cleaning
from marketmill.plans.requests import BUCKET_PREFIX, KEY_PREFIXES
from marketmill.plans.uploads import read_records
from marketmill.sources.catalog import Warehouse
from marketmill.sources.csv import read_landing_area, read_upload, stream_uploads
from marketmill.sources.parquet import read_checked
from marketmill.streaming.archive import TARGET_FILE_BYTES, EventArchive
from marketmill.streaming.counters import (
    ActiveUsers,
    HourlyCounters,
    WatermarkedMetrics,
)
from marketmill.streaming.distinct import DeduplicatedMetrics, SessionFunnel
from marketmill.streaming.expiry import ExpiringCounters
from marketmill.streaming.records import start_record_stream
from marketmill.streaming.uploads import UploadIngest

DATASETS = {
    rules.name: rules for rules in (*cleaning.BATCH_UPLOAD_RULES, cleaning.USER_EVENTS)
}
STREAM_JOBS = {
    "counters": HourlyCounters,
    "expiring-counters": ExpiringCounters,
    "watermarked": WatermarkedMetrics,
    "deduplicated": DeduplicatedMetrics,
    "active-users": ActiveUsers,
    "funnel": SessionFunnel,
    "archive": EventArchive,
}

_DATASET_ARG = argument("dataset", "what the files hold", choices=DATASETS)
_CSV_SOURCE_ARG = argument("source", "folder of CSV files with a header")
_TRANSACTIONS_ARG = argument("transactions", "Parquet folder of typed orders")
_OUTPUT_ARG = argument("output", "Parquet folder to replace")
_WAREHOUSE_ARG = argument("warehouse", "root folder of the warehouse")
_TABLE_ARG = argument(
    "table",
    "folder to keep up to date; it also holds the progress that a restart continues from",
)
_MULTI_LINE_ARG = argument(
    "--multi-line", "allow line breaks in quoted fields", action="store_true"
)
_INTERVAL_ARG = argument(
    "--every",
    "keep running at an interval such as '1 minute'; otherwise stop when caught up",
)


@command(
    _DATASET_ARG,
    _CSV_SOURCE_ARG,
    _OUTPUT_ARG,
    _MULTI_LINE_ARG,
    argument(
        "--own-headers",
        "read each file under its own header; every line is a record",
        action="store_true",
    ),
    argument("--rejects", "folder for the invalid rows"),
)
def clean(
    spark: SparkSession,
    dataset: str,
    source: str,
    output: str,
    multi_line: bool,
    own_headers: bool,
    rejects: str | None,
) -> None:
    """Type, validate and deduplicate an upload into day folders."""
    if own_headers:
        raw_df = read_records(
            read_landing_area(spark, source), schemas.UPLOAD_SCHEMAS[dataset]
        )
    else:
        raw_df = read_upload(spark, source, schemas.UPLOAD_SCHEMAS[dataset], multi_line)
    write_cleaned(raw_df, DATASETS[dataset], output)
    if rejects:
        quarantine_invalid_rows(raw_df, DATASETS[dataset], rejects)


@command(
    _TRANSACTIONS_ARG,
    argument("sellers", "Parquet folder of typed sellers"),
    _OUTPUT_ARG,
)
def score_sellers(
    spark: SparkSession, transactions: str, sellers: str, output: str
) -> None:
    """Score and label every seller."""
    features.score_sellers(spark, transactions, sellers, output)


@command(
    _TRANSACTIONS_ARG,
    _OUTPUT_ARG,
    argument(
        "--estimate",
        "cut at estimated quartiles instead of ranking",
        action="store_true",
    ),
)
def segment_buyers(
    spark: SparkSession, transactions: str, output: str, estimate: bool
) -> None:
    """Split buyers into four segments by recency, frequency and spend."""
    features.segment_buyers(spark, transactions, output, exact=not estimate)


@command(
    argument("requests", "Parquet folder of ingest requests"),
    argument(
        "uploads", "folder with the CSV folders transactions, shipments and sellers"
    ),
    _WAREHOUSE_ARG,
    argument(
        "--run-id",
        "number of the run; an unfinished run with it is resumed",
        type=int,
        required=True,
    ),
    argument(
        "--bucket-prefix",
        "what a request's bucket must start with",
        default=BUCKET_PREFIX,
    ),
    argument(
        "--key-prefixes",
        "what a request's key may start with",
        nargs="+",
        default=KEY_PREFIXES,
    ),
    _MULTI_LINE_ARG,
)
def run_batch(
    spark: SparkSession,
    requests: str,
    uploads: str,
    warehouse: str,
    run_id: int,
    multi_line: bool,
    **prefixes,
) -> None:
    """Validate, clean, register, stage, summarise, score, segment and load."""
    batch_run = BatchRun(Warehouse(spark, warehouse), uploads, run_id, multi_line)
    if not batch_run.start(
        read_checked(spark, requests, schemas.INGEST_REQUESTS), **prefixes
    ):
        raise InvalidRequestError(f"no valid request in {requests}")
    batch_run.control_totals().show(truncate=False)


@command(
    argument(
        "cleaned", "folder with the cleaned folders transactions, shipments and sellers"
    ),
    argument("history", "root folder of the merged tables"),
)
def merge_upload(spark: SparkSession, cleaned: str, history: str) -> None:
    """Merge a cleaned upload into all earlier ones and refresh the summary dates that it touches."""
    upload_dfs = (
        read_checked(spark, f"{cleaned}/{rules.name}", rules.schema)
        for rules in cleaning.BATCH_UPLOAD_RULES
    )
    IncrementalTables(spark, history).apply(*upload_dfs)


@command(argument("events", "Parquet folder of exported shop events"), _WAREHOUSE_ARG)
def store_events(spark: SparkSession, events: str, warehouse: str) -> None:
    """Replace the shop events from which a warehouse's dashboard takes its funnel."""
    store_shop_events(
        Warehouse(spark, warehouse), read_checked(spark, events, schemas.USER_EVENTS)
    )


@command(
    argument("job", "what to keep", choices=STREAM_JOBS),
    argument("records", "folder in which Parquet files of stream records arrive"),
    _TABLE_ARG,
    _INTERVAL_ARG,
)
def stream(
    spark: SparkSession, job: str, records: str, table: str, every: str | None
) -> None:
    """Keep a table up to date from the live event stream."""
    start_record_stream(
        STREAM_JOBS[job](spark, table), records, every
    ).awaitTermination()


@command(
    argument("table", "folder kept by the archive stream, which must be stopped"),
    argument(
        "--file-bytes",
        "size of the new files (default: %(default)s)",
        type=int,
        default=TARGET_FILE_BYTES,
    ),
)
def compact_archive(spark: SparkSession, table: str, file_bytes: int) -> None:
    """Merge the small files of each day in the event archive."""
    EventArchive(spark, table).compact(file_bytes)


@command(_DATASET_ARG, _CSV_SOURCE_ARG, _TABLE_ARG, _MULTI_LINE_ARG, _INTERVAL_ARG)
def ingest(
    spark: SparkSession,
    dataset: str,
    source: str,
    table: str,
    multi_line: bool,
    every: str | None,
) -> None:
    """Clean CSV files as they land and merge them into a typed table."""
    raw_stream = stream_uploads(
        spark, source, schemas.UPLOAD_SCHEMAS[dataset], multi_line=multi_line
    )
    UploadIngest(spark, table, DATASETS[dataset]).start(
        raw_stream, every
    ).awaitTermination()


COMMANDS = (
    run_batch,
    clean,
    score_sellers,
    segment_buyers,
    merge_upload,
    store_events,
    stream,
    compact_archive,
    ingest,
)
