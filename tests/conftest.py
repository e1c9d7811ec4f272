"""Shared fixtures for the Spark session and test datasets."""

from pathlib import Path

import pytest

from marketmill.session import build_session
from marketmill.sources.catalog import Warehouse
from tests.support.activity import EventLog
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with daylight saving, to catch results that depend on the time zone."""
    base_dir = tmp_path_factory.getbasetemp()
    (base_dir / "event-log").mkdir(exist_ok=True)
    session = build_session(
        local_cores=8,
        settings={
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(base_dir / "event-log"),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(EventLog.UNUSED_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def event_log(spark):
    return EventLog(spark, Path(spark.conf.get("spark.eventLog.dir")))


@pytest.fixture
def warehouse(spark):
    with Warehouse.scratch(spark) as scratch_warehouse:
        scratch_warehouse.create_namespaces()
        yield scratch_warehouse


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, awkward_dir):
    """Parametrize a test over the realistic dataset and the edge-case dataset."""
    return awkward_dir if request.param == "awkward" else get_data_dir(request.param)
