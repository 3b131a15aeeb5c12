import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from postflow.catalog import discover_snapshot_jobs
from postflow.session import build_session, default_settings
from tests.builders import write_snapshot
from tests.odd_rows import build_edge_case_tables
from tests.planted_rows import build_synthetic_tables
from tests.results import collect_rows
from tests.running import (
    LARGE_DATA_CONF,
    MAX_CONCURRENT_JOBS,
    SPARK_RUNS,
    get_selected_cases,
    run_concurrently,
)

# The tests run many short jobs on small inputs, so startup overhead dominates the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.hadoop.spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **FAST_STARTUP_CONF,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use neither UTC nor Tehran, to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("postflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def planted_snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("planted"), **build_synthetic_tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, snapshot):
    """Return the directory of the snapshot that the test is parametrized with."""
    return request.getfixturevalue(snapshot)


@pytest.fixture(scope="module")
def job_runs(request, spark):
    """Concurrently run each (job, snapshot) pair required by the module's selected tests."""

    def run_job(name, data_dir):
        return collect_rows(
            discover_snapshot_jobs()[name](spark.newSession(), data_dir)
        )

    cases = get_selected_cases(request, "name", "snapshot")
    yield from run_concurrently(
        {
            case: partial(run_job, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }
    )


@pytest.fixture(scope="session")
def spark_runs(request, spark):
    """Run each ``spark_run`` the selected tests need, finishing before any test applies patches."""
    requested_fixtures = {
        name for test in request.session.items for name in test.fixturenames
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        names = [name for name in SPARK_RUNS if name in requested_fixtures]
        return {
            name: pool.submit(SPARK_RUNS[name], spark.newSession()) for name in names
        }


@pytest.fixture
def rows(job_runs, name, snapshot):
    """Return the output rows of the job that the test is parametrized with."""
    return job_runs[name, snapshot].result()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths: non-broadcast joins, hot key handling and many chunks."""
    monkeypatch.setattr("postflow.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("postflow.operators.joins.HOT_KEY_ROWS", 3)
    with default_settings(spark, LARGE_DATA_CONF):
        yield
