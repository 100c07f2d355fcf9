import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from starloom.session import build_session
from tests.odd_data import write_edge_case_folder

UNLOGGED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("JobStart", "StageSubmitted", "StageCompleted", "TaskStart")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Shuffle tests read their metrics from the event log.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
    }
    session = build_session("starloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def like_a_cluster(configured):
    """Disable partition coalescing and automatic broadcast joins so small tables are processed like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(settings):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"), seed=1)
