"""Tests that merges avoid shuffling most stored rows when there are too many keys to broadcast."""

import pytest
from pyspark.sql import functions as F

from postflow.operators.joins import prefilter_by_keys
from postflow.plans.upkeep import upsert_latest_posts
from postflow.session import default_settings
from postflow.sources.commits import KeyedTable
from tests.builders import stored, tagged, write_snapshot
from tests.results import assert_same_rows, collect_rows, run_duckdb_query, values
from tests.running import LARGE_DATA_CONF


@pytest.fixture(autouse=True)
def small_broadcasts(spark, monkeypatch):
    monkeypatch.setattr("postflow.operators.joins.BROADCAST_BYTES", 2_000)
    with default_settings(spark, LARGE_DATA_CONF):
        yield


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    target_df = spark.range(10_000).withColumn("text", F.lit("wide"))
    keys_df = spark.range(9_800, 30_000).select(F.col("id").cast("int"))
    candidate_ids = values(prefilter_by_keys(target_df, keys_df), "id")
    assert set(candidate_ids) >= set(range(9_800, 10_000)) and len(candidate_ids) < 300


def test_large_upsert_replaces_only_matching_keys_including_null(spark, folder):
    def create_versioned_df(start, end, version):
        key = F.nullif("id", F.lit(9_900)).alias("key")
        return spark.range(start, end).select(key, F.lit(version).alias("version"))

    table = KeyedTable(spark, folder, "key bigint, version string", ["key"])
    table.append(create_versioned_df(0, 10_000, "old"))
    table.upsert(create_versioned_df(9_800, 12_000, "new"))
    expected_df = create_versioned_df(0, 9_800, "old").union(
        create_versioned_df(9_800, 12_000, "new")
    )
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))


def test_large_merge_matches_reference_sql(spark, tmp_path):
    posts = [stored(post_id=str(n), content="first") for n in range(3_000)]
    messages = [
        tagged(str(n), content=("first", "edited")[n % 2]) for n in range(2_800, 4_000)
    ]
    data_dir = write_snapshot(tmp_path, stored_posts=posts, tagged_messages=messages)
    rows = collect_rows(upsert_latest_posts(spark, data_dir))
    assert sum(row.merge_action == "updated" for row in rows) == 100
    assert_same_rows(rows, run_duckdb_query("upsert_latest_posts", data_dir))
