"""Batch run and step status, derived from the run event history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from marketmill.functions.clock import seconds_between
from marketmill.functions.measures import label_at, null_to_zero

# The event types that start, finish and fail a step, and the run status for each terminal event.
ENTERED_EVENT_TYPES = ("TaskStateEntered", "ParallelStateEntered")
EXITED_EVENT_TYPES = ("TaskStateExited", "ParallelStateExited")
FAILED = ("TaskFailed", "ExecutionFailed")
TERMINAL_STATUS_BY_EVENT = {
    "ExecutionSucceeded": "SUCCEEDED",
    "ExecutionFailed": "FAILED",
    "ExecutionAborted": "ABORTED",
    "ExecutionTimedOut": "TIMED_OUT",
}

DEFAULT_RUN_LIMIT = 10
MAX_RUN_LIMIT = 20


def _step_history(
    events: DataFrame, named_failures: bool, block_size: int
) -> DataFrame:
    """Return one row per run and step, with its final ``state``, ``is_current`` flag and duration in ``seconds``.

    A failure without a step name is attributed to the most recently entered step. A window over the whole run
    would find that step but put a very long run into a single task, so step names are first forward-filled
    within blocks of ``block_size`` sequence numbers. Only the few aggregate rows per block are then partitioned
    by run, where failures at the start of a block inherit the last step entered in an earlier block.
    """
    event_type = col("event_type")
    seq = col("seq")
    step = col("step_name")
    is_entry = event_type.isin(*ENTERED_EVENT_TYPES)
    is_exit = event_type.isin(*EXITED_EVENT_TYPES)
    is_failure = event_type.isin(*FAILED)
    explicit_step = when(~is_failure, coalesce(step, lit(""))).when(
        lit(named_failures), step
    )
    block_window = Window.partitionBy("run_id", "block").orderBy(seq)
    block_summaries = (
        events.filter(
            event_type.isin(*ENTERED_EVENT_TYPES, *EXITED_EVENT_TYPES, *FAILED)
        )
        .select(
            "run_id", seq, event_type, "event_time", explicit_step.alias("step_name")
        )
        .distinct()
        .withColumn("block", floor(seq / block_size))
        .withColumn(
            "step_name",
            coalesce(step, last(when(is_entry, step), True).over(block_window)),
        )
        .groupBy("run_id", "block", step)
        .agg(
            F.min(when(is_entry, seq)).alias("first_entered"),
            F.max(when(is_entry, seq)).alias("entered"),
            F.max(when(is_exit, seq)).alias("exited"),
            F.max(when(is_failure, seq)).alias("failed"),
            min_by("event_time", when(is_entry, seq)).alias("entered_at"),
            max_by("event_time", when(is_exit, seq)).alias("exited_at"),
        )
    )
    run_window = Window.partitionBy("run_id")
    last_entered_step = last(when(isnotnull("entered"), step), True).over(
        run_window.orderBy(coalesce("entered", "failed"))
    )
    steps = (
        block_summaries.withColumn("step_name", coalesce(step, last_entered_step))
        .filter(step.isNotNull())
        .groupBy("run_id", step)
        .agg(
            *(F.max(name).alias(name) for name in ("entered", "exited", "failed")),
            seconds_between(
                min_by("entered_at", "first_entered"), max_by("exited_at", "exited")
            ).alias("seconds"),
        )
    )
    latest_seq = greatest("entered", "exited", "failed")
    state = (
        when(latest_seq == col("failed"), "failed")
        .when(latest_seq == col("exited"), "success")
        .otherwise("running")
    )
    is_current = coalesce(
        col("entered") == F.max("entered").over(run_window), lit(False)
    )
    return steps.select(
        "run_id", step, state.alias("state"), is_current.alias("is_current"), "seconds"
    )


def step_states(
    events: DataFrame, named_failures: bool = False, block_size: int = 100_000
) -> DataFrame:
    """Return each step's latest state per run (``running``, ``success`` or ``failed``) and flag the current step.

    A failure is attributed to the most recently entered step, which may be wrong for parallel steps. A ``BatchRun``
    log records the name of the failed step; set ``named_failures`` to use that name when present.
    """
    return _step_history(events, named_failures, block_size).drop("seconds")


def step_reliability(
    events: DataFrame, named_failures: bool = False, block_size: int = 100_000
) -> DataFrame:
    """Aggregate each step's final state counts and duration, including retries, across all runs."""
    state = col("state")
    return (
        _step_history(events, named_failures, block_size)
        .groupBy("step_name")
        .agg(
            count("*").alias("runs"),
            count_if(state == "success").alias("succeeded"),
            count_if(state == "failed").alias("failed"),
            count_if(state == "running").alias("running"),
            avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def run_statuses(events: DataFrame) -> DataFrame:
    """Return each run's status, start and stop times, current step and last error.

    The last terminal event determines the status; without one it is ``RUNNING``. Task errors take precedence over
    run-level errors because they are more specific. A run that succeeded on a retry still reports its last error.
    """
    event_type = col("event_type")
    seq = col("seq")
    status_index = array_position(lit(list(TERMINAL_STATUS_BY_EVENT)), event_type)
    terminal_seq = when(status_index > 0, seq)
    return events.groupBy("run_id").agg(
        label_at(
            null_to_zero(max_by(status_index, terminal_seq)),
            ["RUNNING", *TERMINAL_STATUS_BY_EVENT.values()],
        ).alias("status"),
        F.min("event_time").alias("started_at"),
        max_by("event_time", terminal_seq).alias("stopped_at"),
        max_by("step_name", when(event_type.isin(*ENTERED_EVENT_TYPES), seq)).alias(
            "current_step"
        ),
        coalesce(
            *(
                max_by("error_text", when(event_type == failure_type, seq))
                for failure_type in FAILED
            )
        ).alias("last_error"),
    )


def recent_runs(events: DataFrame, limit: int = DEFAULT_RUN_LIMIT) -> DataFrame:
    """Return the most recently started runs, newest first. ``limit`` is capped at ``MAX_RUN_LIMIT``."""
    runs = run_statuses(events).select("run_id", "status", "started_at", "stopped_at")
    return runs.orderBy(desc("started_at"), desc("run_id")).limit(
        min(limit, MAX_RUN_LIMIT)
    )


def request_outcomes(validated_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count requests by validation result (first error or ``valid``) and run status (``NOT_RUN`` if there is no run).

    ``run_seconds`` is the total duration of their finished runs, which is wasted time for invalid requests.
    """
    validation_result = coalesce(get("errors", 0), lit("valid")).alias("verdict")
    return (
        validated_requests.select(col("request_id").alias("run_id"), validation_result)
        .join(run_statuses(events), "run_id", "left")
        .fillna({"status": "NOT_RUN"})
        .groupBy("verdict", "status")
        .agg(
            count("*").alias("requests"),
            null_to_zero(
                F.sum(seconds_between(col("started_at"), col("stopped_at")))
            ).alias("run_seconds"),
        )
    )
