"""Shared fixtures for the Spark session and sample catalogues."""

import os

import pytest

from nichescout.session import build_session
from tests.event_log import EventLog
from tests.planted import write_synthetic_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.ui.explainMode": "simple",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples):
    """Path to a catalogue of about 1,400 games and its feeds."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def small_sample(samples):
    """Path to a catalogue of about 140 games and its feeds."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Path to a catalogue of about 14,000 games and its feeds."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    return write_synthetic_catalogue(tmp_path_factory.mktemp("planted"))


@pytest.fixture(params=["planted", "sample"])
def catalogue(request):
    """Parametrize a test over the synthetic edge-case catalogue and a sample catalogue."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def event_log(spark):
    """Spark events logged since the start of the test."""
    return EventLog(spark)


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Simulate large-table execution with many tasks and Arrow batches and no auto-broadcast."""
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
