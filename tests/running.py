"""Helpers for running Spark jobs in tests."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postflow.sources.topics import FolderTopic
from postflow.streaming.runner import get_checkpoint_dir
from tests.builders import create_table_df

MAX_CONCURRENT_JOBS = 6
SPARK_RUNS = {}

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parametrize_snapshots(job_name, *snapshots):
    """Run a test once per snapshot, with the job's result available as ``rows``."""
    cases = [(job_name, f"{snapshot}_snapshot") for snapshot in snapshots]
    return pytest.mark.parametrize(("name", "snapshot"), cases)


def get_selected_cases(request, *param_names):
    """Return the distinct parameter tuples of the module's selected tests that use the fixture."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    return dict.fromkeys(
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    )


def run_concurrently(jobs):
    """Submit jobs to a thread pool and yield their futures by case, for use as a fixture body.

    Running small jobs sequentially would leave most cores idle.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(job) for case, job in jobs.items()}
    pool.shutdown(cancel_futures=True)


def spark_run(function):
    """Register ``function(spark)`` for concurrent execution and expose its result as a fixture."""
    name = function.__name__
    assert name not in SPARK_RUNS
    SPARK_RUNS[name] = function

    @pytest.fixture(name=name)
    def result(spark_runs):
        return spark_runs[name].result()

    return result


def feed(spark, folder, start, *batches):
    """Publish each message batch, resume the streaming job to process it, and return the last run."""
    topic = FolderTopic(spark, f"{folder}-topic")
    for batch in batches:
        topic.publish(create_table_df(spark, "tagged_messages", batch))
        job = start(topic.stream(), folder).wait()
    return job


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each action in the block."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    plans, prior_executions = [], get_executions()
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    reverse_iter = get_executions().reverseIterator()
    while (
        reverse_iter.hasNext()
        and (execution := reverse_iter.next()).executionId() > last_id
    ):
        plans.insert(0, execution.physicalPlanDescription())


def drop_last_checkpoint_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(get_checkpoint_dir(folder), "commits")
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def corrupt_parquet_data_pages(folder):
    """Zero out the data pages of all Parquet files in ``folder`` so that reading rows fails."""
    for file in Path(folder).rglob("*.parquet"):
        data = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
