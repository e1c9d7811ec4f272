"""Capture query plans and task metrics for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)


@dataclass
class ExecutionMetrics:
    """Physical operators from all executed plans and metrics from all tasks."""

    operators: list[dict] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    def unscalable_operators(self) -> list[str]:
        """Return joins without a join key, Python UDFs, and single-partition windows or sorts."""

        def is_single_partition_window_or_sort(node: dict) -> bool:
            return node["nodeName"] in ("Window", "Sort") and any(
                child["simpleString"].startswith("Exchange SinglePartition")
                for child in node["children"]
            )

        banned_operators = (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
            "ArrowEvalPython",
        )
        return [
            node["simpleString"]
            for node in self.operators
            if node["nodeName"] in banned_operators
            or is_single_partition_window_or_sort(node)
        ]

    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    def rows_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    def rows_read_from_files(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)


class EventLog:
    """Reader for the uncompressed event log of an active Spark session."""

    UNUSED_EVENTS = (
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
        "SparkListenerJobStart",
        "SparkListenerStageSubmitted",
        "SparkListenerTaskStart",
    )

    def __init__(self, spark: SparkSession, log_dir: Path):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._file = next(log_dir.glob(f"{spark.sparkContext.applicationId}*"))

    @contextmanager
    def watch(self) -> Iterator[ExecutionMetrics]:
        """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
        metrics = ExecutionMetrics()
        self._bus.waitUntilEmpty()
        with self._file.open("rb") as log:
            log.seek(0, 2)
            yield metrics
            self._bus.waitUntilEmpty()
            for event in map(json.loads, log):
                if "sparkPlanInfo" in event:
                    metrics.operators.extend(_iter_plan_nodes(event["sparkPlanInfo"]))
                if "Task Metrics" in event:
                    metrics.tasks.append(event["Task Metrics"])
