"""Test physical plan properties that affect performance on a cluster."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postflow.catalog import discover_snapshot_jobs
from postflow.operators.feed import screen_items
from postflow.operators.messages import filter_accepted, tag_messages
from postflow.plans.exports import INDEX_BUCKETS, HashtagIndex
from postflow.sources.snapshots import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan(spark, large_snapshot, plan_of, job):
    return plan_of(discover_snapshot_jobs()[job](spark, large_snapshot))


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("derive_post_times", 0),
        ("hashtag_window_top20", 1),
        ("user_activity_top10", 1),
        ("dedup_tagged_posts", 1),
        ("heavy_hashtags_approx", 1),
        ("arrival_delay_quantiles_approx", 1),
    ],
)
def test_topic_is_scanned_and_parsed_once(plan, shuffles):
    assert (count_operators(plan, "Scan"), plan.count("from_json(")) == (1, 1)
    assert count_operators(plan, "Exchange") == shuffles


@pytest.mark.parametrize(
    ("stage", "table"), [(screen_items, "feed_pages"), (tag_messages, "raw_messages")]
)
def test_ingestion_stages_parse_once_without_shuffle(
    spark, odd_snapshot, plan_of, stage, table
):
    plan = plan_of(filter_accepted(stage(read_table(spark, odd_snapshot, table))))
    assert (plan.count("parseJson("), count_operators(plan, "Exchange")) == (1, 0)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "snapshot", ["odd_snapshot", "sample_snapshot", "large_snapshot"]
)
def test_plan_has_no_shuffle_regardless_of_input_size(spark, data_dir, plan_of):
    assert (
        count_operators(
            plan_of(discover_snapshot_jobs()["derive_post_times"](spark, data_dir)),
            "Exchange",
        )
        == 0
    )


@pytest.mark.parametrize("job", ["hashtag_window_top20", "user_activity_top10"])
def test_leaderboards_select_top_n_without_global_sort(plan):
    assert (
        count_operators(plan, "TakeOrderedAndProject") == 1
        and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize("job", ["hashtag_latest_posts", "daily_top_hashtags"])
def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("trending_hashtags", {"send_time", "hashtags"}),
        ("rolling_active_senders", {"send_time", "sender_username"}),
        ("hashtag_sender_concentration", {"sender_username", "hashtags"}),
        ("posting_hour_profile", {"send_time", "post_type"}),
        ("user_activity_top10", {"msg_value"}),
    ],
)
def test_reports_prune_unused_columns(plan, columns):
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_tag_lookup_prunes_to_one_sorted_partition(
    spark, sample_snapshot, folder, plan_of
):
    index = HashtagIndex(spark, folder)
    index.rebuild(read_table(spark, sample_snapshot, "stored_posts"))
    buckets = list(Path(folder).glob("*/bucket=*"))
    assert len(buckets) == INDEX_BUCKETS
    for bucket in buckets:
        tags = pq.read_table(sorted(bucket.glob("*.parquet")))["hashtag"].to_pylist()
        assert tags == sorted(tags)
    plan = plan_of(index.find("a"))
    assert (
        re.search(r"PartitionFilters: .*bucket#\d+ = \d+", plan)
        and "EqualTo(hashtag,a)" in plan
    )
