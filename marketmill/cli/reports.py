"""CLI report commands. Each prints the first rows of its result or writes the full result as CSV."""

import argparse
from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmill import schemas
from marketmill.cli.command import Argument, Command, argument, command
from marketmill.errors import UnreadableInputError
from marketmill.jobs import tables
from marketmill.jobs.attach import attach_warehouse
from marketmill.jobs.dashboard import serve_dashboard
from marketmill.jobs.export import run_analyst_query
from marketmill.jobs.run_log import read_run_events
from marketmill.operators.conform import TableDefinition
from marketmill.plans import funnels, live, runs, segments, summary
from marketmill.plans.sales import sales_by_seller
from marketmill.queries.listing import all_queries
from marketmill.sources.catalog import Warehouse
from marketmill.sources.csv import write_csv
from marketmill.sources.files import Folder
from marketmill.sources.parquet import read_checked
from marketmill.streaming.archive import EventArchive


def report(*arguments: Argument) -> Callable[[Callable[..., DataFrame]], Command]:
    """Turn a function that returns a DataFrame into a command that prints it or writes it as CSV."""

    def decorator(build_report: Callable[..., DataFrame]) -> Command:
        @command(
            *arguments,
            argument("--csv", "write all rows to this folder instead of printing"),
            argument(
                "--show",
                "most rows to print (default: %(default)s)",
                type=int,
                default=100,
            ),
        )
        @wraps(build_report)
        def wrapper(spark: SparkSession, csv: str | None, show: int, **options) -> None:
            report_df = build_report(spark, **options)
            if csv:
                write_csv(report_df, csv)
            else:
                report_df.show(show, truncate=False)

        return wrapper

    return decorator


def _parse_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _read_stored_table(
    spark: SparkSession, warehouse: str, table: TableDefinition
) -> DataFrame:
    return Warehouse(spark, warehouse).read_stored(table)


def _load_run_events(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_run_events(spark, Warehouse(spark, warehouse).path("runs"))


_WAREHOUSE_ARG = argument("warehouse", "root folder of the warehouse")
_DAY_ARG = argument("day", "date as yyyy-mm-dd", type=date.fromisoformat)
_PARTY_ARG = argument("party", "whose figures to show", choices=("sellers", "buyers"))


@report(
    _WAREHOUSE_ARG,
    argument(
        "--group-by",
        "grouping (default: %(default)s)",
        choices=summary.REPORT_GROUPINGS,
        default="category",
    ),
    argument(
        "--first",
        "first date (default: 30 days before the last)",
        type=date.fromisoformat,
    ),
    argument(
        "--last",
        "last date (default: the latest in the summary)",
        type=date.fromisoformat,
    ),
)
def sales(
    spark: SparkSession,
    warehouse: str,
    group_by: str,
    first: date | None,
    last: date | None,
) -> DataFrame:
    """Orders and revenue by category or province, from the daily summary."""
    return summary.sales_report(
        _read_stored_table(spark, warehouse, tables.DAILY_SUMMARY),
        group_by,
        first,
        last,
    )


@report(
    _WAREHOUSE_ARG,
    argument("first", "first date", type=date.fromisoformat),
    argument("last", "last date", type=date.fromisoformat),
)
def seller_sales(
    spark: SparkSession, warehouse: str, first: date, last: date
) -> DataFrame:
    """The sellers with the highest completed revenue in a period."""
    return sales_by_seller(
        _read_stored_table(spark, warehouse, tables.TRANSACTIONS), first, last
    )


@report(
    _WAREHOUSE_ARG,
    _PARTY_ARG,
    argument("--segment", "only this segment", default=schemas.ALL),
    argument(
        "--limit",
        f"length, up to {segments.MAX_RECOMMENDATION_LIMIT}",
        type=int,
        default=segments.DEFAULT_RECOMMENDATION_LIMIT,
    ),
)
def recommend(
    spark: SparkSession, warehouse: str, party: str, segment: str, limit: int
) -> DataFrame:
    """The best-scored sellers or the biggest recent spenders."""
    if party == "sellers":
        return segments.recommended_sellers(
            _read_stored_table(spark, warehouse, tables.SELLER_SCORES), segment, limit
        )
    return segments.recommended_users(
        _read_stored_table(spark, warehouse, tables.USER_SEGMENTS), segment, limit
    )


@report(_WAREHOUSE_ARG, _PARTY_ARG)
def segment_sizes(spark: SparkSession, warehouse: str, party: str) -> DataFrame:
    """How many sellers or buyers each segment holds."""
    if party == "sellers":
        return segments.seller_segment_summary(
            _read_stored_table(spark, warehouse, tables.SELLER_SCORES)
        )
    return segments.user_segment_summary(
        _read_stored_table(spark, warehouse, tables.USER_SEGMENTS)
    )


@report(
    argument("events", "Parquet folder of exported shop events"),
    _DAY_ARG,
    argument("--platform", "only this platform", default=schemas.ALL),
)
def funnel(spark: SparkSession, events: str, day: date, platform: str) -> DataFrame:
    """One day's conversion funnel by distinct users."""
    return funnels.user_funnel(
        read_checked(spark, events, schemas.USER_EVENTS), day, [platform]
    )


@report(
    argument("table", "folder kept by the counters or expiring-counters stream"),
    _DAY_ARG,
    argument("--hour", "only this hour, 0 to 23", type=int),
)
def counters(spark: SparkSession, table: str, day: date, hour: int | None) -> DataFrame:
    """A day's live revenue, orders and activity by hour."""
    return live.look_up(read_checked(spark, table, schemas.LIVE_COUNTERS), day, hour)


@report(
    _WAREHOUSE_ARG,
    _DAY_ARG,
    argument("hour", "hour of the live counters, 0 to 23", type=int),
    argument(
        "--period",
        "first and last sales date (default: 30 days to the day)",
        nargs=2,
        type=date.fromisoformat,
    ),
)
def dashboard(
    spark: SparkSession,
    warehouse: str,
    day: date,
    hour: int,
    period: tuple[date, date] | None,
) -> DataFrame:
    """Every figure of the dashboard for a day and hour, from the warehouse's stored tables."""
    return serve_dashboard(Warehouse(spark, warehouse), day, hour, period)


@report(argument("table", "folder kept by the archive stream"))
def dead_letters(spark: SparkSession, table: str) -> DataFrame:
    """The stream records that could not be read, and why."""
    return EventArchive(spark, table).dead_letters()


@report(
    _WAREHOUSE_ARG,
    argument(
        "--limit",
        f"length, up to {runs.MAX_RUN_LIMIT}",
        type=int,
        default=runs.DEFAULT_RUN_LIMIT,
    ),
)
def recent_runs(spark: SparkSession, warehouse: str, limit: int) -> DataFrame:
    """The most recently started batch runs."""
    return runs.recent_runs(_load_run_events(spark, warehouse), limit)


@report(
    _WAREHOUSE_ARG,
    argument("run_id", "number of the run", type=int),
    argument("--steps", "list the state of each step instead", action="store_true"),
)
def run_status(
    spark: SparkSession, warehouse: str, run_id: int, steps: bool
) -> DataFrame:
    """Where a batch run stands and what last went wrong in it."""
    events = _load_run_events(spark, warehouse).filter(col("run_id") == run_id)
    return (
        runs.step_states(events, named_failures=True)
        if steps
        else runs.run_statuses(events)
    )


@report(
    _WAREHOUSE_ARG,
    argument(
        "statement",
        "one query over the processed, staging, analytics and reporting tables",
    ),
    argument(
        "--bind",
        "value of a :NAME marker",
        metavar="NAME=VALUE",
        type=_parse_parameter,
        action="append",
        default=[],
    ),
)
def sql(
    spark: SparkSession, warehouse: str, statement: str, bind: list[tuple[str, str]]
) -> DataFrame:
    """An analyst's own SQL query."""
    if not Folder(spark, warehouse).exists():
        raise UnreadableInputError(f"no warehouse at {warehouse}")
    attach_warehouse(Warehouse(spark, warehouse), processed=True)
    return run_analyst_query(spark, statement, dict(bind))


@report(
    argument("name", "one of: %(choices)s", metavar="name", choices=all_queries()),
    argument("data_dir", "folder with each table as <name>.parquet"),
)
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """A ready-made query over a data folder."""
    return all_queries()[name](spark, data_dir)


COMMANDS = (
    sales,
    seller_sales,
    recommend,
    segment_sizes,
    funnel,
    counters,
    dashboard,
    dead_letters,
    recent_runs,
    run_status,
    sql,
    query,
)
