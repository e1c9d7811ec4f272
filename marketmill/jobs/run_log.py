"""The durable event log of a batch run, which is a restart's only record of earlier attempts."""

import json
import threading
from datetime import datetime, timezone
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.sources.files import Folder, opening


class RunLog:
    """The event log of one run, stored as one JSON file per event in the format that ``plans.runs`` expects."""

    def __init__(self, spark: SparkSession, root: str, run_id: int):
        self._folder = Folder(spark, f"{root}/{run_id}")
        self._run_id = run_id
        self._lock = threading.Lock()
        self._events = [
            self._load(name)
            for name in takewhile(self._folder.exists, map(self._file_name, count(1)))
        ]
        self.attempt = 1 + max(
            (event.get("attempt", 0) for event in self._events), default=0
        )

    def record(
        self,
        event_type: str,
        step_name: str | None = None,
        error: Exception | None = None,
    ) -> None:
        """Persist an event for the current attempt."""
        with self._lock:
            event = {
                "run_id": self._run_id,
                "seq": len(self._events) + 1,
                "event_time": datetime.now(timezone.utc).isoformat(),
                "event_type": event_type,
                "step_name": step_name,
                "error_text": error and str(error),
                "attempt": self.attempt,
            }
            self._folder.write_text(self._file_name(event["seq"]), json.dumps(event))
            self._events.append(event)

    def finished_steps(self) -> dict[str, int]:
        """Map each completed step to the attempt that completed it."""
        return {
            event["step_name"]: event["attempt"]
            for event in self._of_type("TaskStateExited")
        }

    def has_succeeded(self) -> bool:
        """Return whether any attempt completed the whole run."""
        return bool(self._of_type("ExecutionSucceeded"))

    def _of_type(self, event_type: str) -> list[dict]:
        return [
            event for event in self._events if event.get("event_type") == event_type
        ]

    def _load(self, file_name: str) -> dict:
        """Read an event, or return an empty dict if the attempt crashed while writing it."""
        try:
            return json.loads(self._folder.read_text(file_name))
        except json.JSONDecodeError:
            return {}

    @staticmethod
    def _file_name(seq: int) -> str:
        return f"{seq:06d}.json"


def read_run_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the events of all runs logged under ``root``."""
    with opening("run logs", root):
        return spark.read.json(
            root, schemas.RUN_EVENTS, recursiveFileLookup=True
        ).dropna(subset="event_type")
