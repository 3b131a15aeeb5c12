"""Tests that folder table writes are atomic and idempotent."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postflow.sources.commits import DayPartitionedTable, FolderTable, KeyedTable
from tests.builders import create_df
from tests.results import values


def test_append_is_idempotent_per_token(spark, folder):
    table = FolderTable(spark, folder, "id bigint")
    assert table.read().isEmpty()
    for token in ("batch-0", "batch-1", "batch-0"):
        table.append(spark.range(1), token)
    assert values(table.read(), "id") == [0, 0]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, folder):
    table = FolderTable(spark, folder, "id bigint")
    table.append(spark.range(1))
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, "batch-1")
    assert values(table.read(), "id") == [0]
    table.replace(spark.range(5, 6), "batch-1")
    assert values(table.read(), "id") == [5]


def test_reads_have_snapshot_isolation(spark, folder):
    table = FolderTable(spark, folder, "id bigint")
    table.append(spark.range(1), "old")
    snapshot_df = table.read()
    table.replace(spark.range(1, 2))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0], [1])
    assert [commit.token for commit in table.superseded_commits()] == ["old"]


def test_upsert_replaces_by_key_across_compactions(spark, folder, monkeypatch):
    monkeypatch.setattr("postflow.sources.commits.MAX_LIVE_COMMITS", 3)
    table = KeyedTable(spark, folder, "key string, step bigint", ["key"])
    expected = {}
    for step, keys in enumerate(
        [("a", None), ("a", "b"), (None, "b"), ("new 0",), ("a",)]
    ):
        table.upsert(create_df(spark, [(key, step) for key in keys], "key", "step"))
        table.append(create_df(spark, [(f"new {step}", step)], "key", "step"))
        expected |= dict.fromkeys([*keys, f"new {step}"], step)
        actual = values(table.read(), "key", "step")
        assert (dict(actual), len(actual)) == (expected, len(expected))
    assert table.superseded_commits()


def test_compaction_merges_small_commits_without_rewriting_large_base(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("postflow.sources.commits.MAX_LIVE_COMMITS", 2)
    table = KeyedTable(spark, folder, "id bigint, step int", ["id"])
    table.append(spark.range(50_000).withColumn("step", F.lit(0)), "base")
    for step in range(1, 5):
        table.upsert(spark.range(step, step + 2).withColumn("step", F.lit(step)))
    assert [commit.effect for commit in table.live_commits()] == [
        "adds",
        "merges",
        "changes",
    ]
    first_rows = values(table.read().filter("id < 7"), "id", "step")
    assert first_rows == list(enumerate([0, 1, 2, 3, 4, 4, 0]))


def test_replace_days_leaves_other_partitions_unchanged(spark, folder):
    first_day = date(2022, 3, 1)
    second_day = date(2022, 3, 2)
    table = DayPartitionedTable(spark, folder, "day date, step bigint", "day")
    table.replace_days(
        create_df(spark, [(None, 0), (first_day, 0), (second_day, 0)], "day", "step")
    )
    original_partitions = table.day_folders()
    table.replace_days(create_df(spark, [(second_day, 1)], "day", "step"))
    assert values(table.read(), "day", "step") == [
        (None, 0),
        (first_day, 0),
        (second_day, 1),
    ]
    assert dict(table.day_folders().items() - original_partitions.items()).keys() == {
        "day=2022-03-02"
    }
