"""Test shared folder resolution and session settings."""

from unittest.mock import MagicMock

import pytest

from postflow.session import (
    default_settings,
    materialize_step,
    shared_folder,
    work_folder,
)


def cluster_session(folder):
    session = MagicMock()
    session.conf.get.return_value = folder
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_folders_are_unique_and_under_configured_shared_folder():
    session = cluster_session("hdfs://cluster.example/shared/")
    first, second = (work_folder(session, "job") for _ in range(2))
    assert (
        first.startswith("hdfs://cluster.example/shared/postflow/job-")
        and first != second
    )


def test_cluster_without_shared_folder_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session(None))


def test_size_estimates_do_not_grow_across_iterations(spark):
    df, estimates = spark.range(3), set()
    for _ in range(3):
        df = materialize_step(df.join(df, "id"))
        estimates.add(df._jdf.queryExecution().optimizedPlan().stats().toString())
    assert (len(estimates), df.count()) == (1, 3)


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with default_settings(spark, {configured_key: "99", unset_key: "1m"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "1m",
        )
    assert spark.conf.get(unset_key, None) is None
