"""End-to-end batch pipeline, from an ingest request and three CSV uploads to the warehouse tables.

::

    clean transactions -+               +- load staging - refresh summary -+
    clean shipments ----+- register ----+- score sellers ------------------+- load features
    clean sellers ------+               +- segment buyers -----------------+

Independent steps run in parallel. Each step overwrites its entire output and is logged as finished only
afterwards, so a restart reruns exactly the steps whose output may be incomplete.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marketmill import schemas
from marketmill.errors import StepFailedError
from marketmill.functions.measures import null_to_zero
from marketmill.jobs import clean, features, load, summary, tables
from marketmill.jobs.attach import attach_warehouse
from marketmill.jobs.parallel import run_in_parallel
from marketmill.jobs.run_log import RunLog
from marketmill.operators.frames import empty_dataframe
from marketmill.plans import requests as request_rules
from marketmill.plans.cleaning import BATCH_UPLOAD_RULES, CleaningRules
from marketmill.sources.catalog import Warehouse

log = logging.getLogger(__name__)

INGEST_STEPS = (
    "clean_transactions",
    "clean_shipments",
    "clean_sellers",
    "register",
    "load_staging",
)
STEPS = (
    *INGEST_STEPS,
    "refresh_summary",
    "score_sellers",
    "segment_buyers",
    "load_features",
)

# Steps that are retried once before the run fails.
RETRIED_STEPS = ("score_sellers", "segment_buyers")

# Column summed to produce each dataset's control total.
CONTROL_COLUMNS = {
    "transactions": "total_amount",
    "shipments": "shipping_cost",
    "sellers": "rating",
    "daily_summary": "gmv",
    "seller_scores": "composite_score",
    "user_segments": "monetary",
}
CONTROL_TOTALS_SCHEMA = schemas.schema_of(
    table_name=schemas.TEXT,
    row_count=schemas.BIGINT,
    control_total=schemas.DOUBLE,
    attempt=schemas.INT,
)


class BatchRun:
    """A single attempt of the run ``run_id``. A new ``BatchRun`` with the same id resumes that run.

    ``uploads_path`` contains the CSV directories ``transactions``, ``shipments`` and ``sellers``. All output is
    written under the warehouse root, with the run log in ``runs``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        uploads_path: str,
        run_id: int,
        multi_line: bool = False,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._uploads = uploads_path
        self._multi_line = multi_line
        self._log = RunLog(self._spark, warehouse.path("runs"), run_id)
        self._cleaned = {
            rules.name: warehouse.path("processed", rules.name)
            for rules in BATCH_UPLOAD_RULES
        }
        self._features = {
            table.name: warehouse.path("features", table.name)
            for table in tables.FEATURE_TABLES
        }

    def start(
        self,
        requests: DataFrame,
        selected_steps: Collection[str] = STEPS,
        bucket_prefix: str = request_rules.BUCKET_PREFIX,
        key_prefixes: Sequence[str] = request_rules.KEY_PREFIXES,
    ) -> bool:
        """Run the unfinished steps if any request is valid; otherwise write nothing and return false.

        Steps not in ``selected_steps``, and their downstream steps, are deferred to a later attempt. A step
        failure is logged and raised as ``StepFailedError`` once the concurrent steps have ended.
        """
        if (
            request_rules.validate_requests(requests, bucket_prefix, key_prefixes)
            .filter("valid")
            .isEmpty()
        ):
            log.warning("no valid request, so the batch does not start")
            return False
        attach_warehouse(
            self._warehouse, processed="register" in self._log.finished_steps()
        )
        if not self._log.has_succeeded():
            self._log.record("ExecutionStarted")
            try:
                all_finished = self._run_steps(selected_steps)
            except StepFailedError as error:
                self._log.record("ExecutionFailed", error.step, error)
                raise
            self._log.record(
                "ExecutionSucceeded" if all_finished else "ExecutionAborted"
            )
        return True

    def control_totals(self) -> DataFrame:
        """Return each finished output's ``row_count`` and ``control_total``, and the ``attempt`` that wrote it."""
        finished_steps = self._log.finished_steps()
        total_dfs = []

        def add_total(
            step: str, table_name: str, dataset: str, read_df: Callable[[], DataFrame]
        ) -> None:
            if step in finished_steps:
                total = null_to_zero(F.sum(CONTROL_COLUMNS[dataset])).cast("double")
                total_dfs.append(
                    read_df().agg(
                        lit(table_name), count("*"), total, lit(finished_steps[step])
                    )
                )

        for rules, table in zip(BATCH_UPLOAD_RULES, tables.STAGING_TABLES):
            read_cleaned = partial(
                clean.read_cleaned, self._spark, rules, self._cleaned[rules.name]
            )
            add_total(
                f"clean_{rules.name}",
                f"processed_{rules.name}",
                rules.name,
                read_cleaned,
            )
            add_total(
                "load_staging",
                f"staging_{table.name}",
                table.name,
                partial(self._warehouse.read, table),
            )
        add_total(
            "refresh_summary",
            "daily_summary",
            "daily_summary",
            partial(self._warehouse.read, tables.DAILY_SUMMARY),
        )
        for table in tables.FEATURE_TABLES:
            add_total(
                "load_features",
                table.name,
                table.name,
                partial(self._warehouse.read, table),
            )
        return reduce(
            DataFrame.union,
            total_dfs,
            empty_dataframe(self._spark, CONTROL_TOTALS_SCHEMA),
        )

    def _run_steps(self, selected_steps: Collection[str]) -> bool:
        """Run the selected steps in dependency order and return whether all pipeline steps are finished."""
        run_step = partial(self._step, selected_steps)

        def run_branches(*branches: Callable[[], bool]) -> bool:
            return all(run_in_parallel(self._spark, branches))

        return (
            run_branches(
                *(
                    partial(
                        run_step, f"clean_{rules.name}", partial(self._clean, rules)
                    )
                    for rules in BATCH_UPLOAD_RULES
                )
            )
            and run_step("register", self._register)
            and run_branches(
                lambda: run_step("load_staging", self._load_staging)
                and run_step("refresh_summary", self._refresh_summary),
                lambda: run_step("score_sellers", self._score_sellers),
                lambda: run_step("segment_buyers", self._segment_buyers),
            )
            and run_step("load_features", self._load_features)
        )

    def _step(
        self, selected_steps: Collection[str], name: str, step_fn: Callable[[], None]
    ) -> bool:
        """Run a step unless it is already finished or not selected, and return whether it is now finished."""
        if name in self._log.finished_steps():
            return True
        if name not in selected_steps:
            return False
        tries_left = 2 if name in RETRIED_STEPS else 1
        while True:
            self._log.record("TaskStateEntered", name)
            try:
                step_fn()
            except Exception as error:
                self._log.record("TaskFailed", name, error)
                tries_left -= 1
                if not tries_left:
                    raise StepFailedError(name, error) from error
            else:
                self._log.record("TaskStateExited", name)
                return True

    def _clean(self, rules: CleaningRules) -> None:
        input_path = f"{self._uploads}/{rules.name}"
        clean.clean_upload(
            self._spark, rules, input_path, self._cleaned[rules.name], self._multi_line
        )

    def _register(self) -> None:
        run_in_parallel(
            self._spark,
            [
                partial(self._warehouse.register, *entry)
                for entry in self._cleaned.items()
            ],
        )

    def _load_staging(self) -> None:
        for result in load.load_staging(self._warehouse, self._cleaned):
            result.check()

    def _refresh_summary(self) -> None:
        summary.refresh_from_staging(self._warehouse).check()

    def _score_sellers(self) -> None:
        transactions_path = self._cleaned["transactions"]
        sellers_path = self._cleaned["sellers"]
        features.score_sellers(
            self._spark,
            transactions_path,
            sellers_path,
            self._features["seller_scores"],
        )

    def _segment_buyers(self) -> None:
        features.segment_buyers(
            self._spark, self._cleaned["transactions"], self._features["user_segments"]
        )

    def _load_features(self) -> None:
        for counts in load.reload_feature_tables(
            self._warehouse, self._features
        ).collect():
            log.info("loaded %s: %d rows, %d refused", *counts)
