"""Test that loads, merges and streams avoid redundant scans of their input."""

from functools import partial

import pytest
from postflow.plans.upkeep import upsert_latest_posts
from postflow.sources.topics import FolderTopic
from postflow.streaming.chain import feed_to_table_end_to_end
from postflow.streaming.tagging import start_tagging
from tests.builders import (
    create_table_df,
    item,
    message,
    page,
    raw,
    stored,
    tagged,
    write_snapshot,
)
from tests.results import assert_same_rows, collect_rows, run_duckdb_query, values
from tests.running import feed, recorded_plans


def posts(spark, post_ids):
    return create_table_df(
        spark, "stored_posts", [stored(post_id=key) for key in post_ids]
    )


def test_tagging_scans_batch_once_per_output(spark, folder):
    start = partial(start_tagging, topic=FolderTopic(spark, f"{folder}/published"))
    with recorded_plans(spark) as plans:
        job = feed(spark, folder, start, [raw("1"), message(None)])
    batch_scans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert len(batch_scans) == 2 and all("WriteFiles" in plan for plan in batch_scans)
    assert (job.read().count(), job.read_rejected().count()) == (1, 1)


def test_pipeline_handles_null_empty_and_duplicate_items(spark, tmp_path):
    items = [
        item("1"),
        item("1", content="again"),
        item(None),
        item(" "),
        item("2", type=None),
    ]
    pages = [page(items), page(None, 60), page([], 120), page([*items, item("3")], 180)]
    data_dir = write_snapshot(tmp_path, feed_pages=pages)
    rows = collect_rows(feed_to_table_end_to_end(spark, data_dir))
    assert sorted(row.post_id for row in rows) == ["1", "2", "3"]
    assert_same_rows(rows, run_duckdb_query("feed_to_table_end_to_end", data_dir))


def test_upserted_posts_are_read_back_once(spark, tmp_path):
    updates = [tagged("1", content="edited"), tagged("2")]
    data_dir = write_snapshot(
        tmp_path, stored_posts=[stored(post_id="1")], tagged_messages=updates
    )
    with recorded_plans(spark) as plans:
        merged = upsert_latest_posts(spark, data_dir)
    assert not any("-changes-" in plan for plan in plans)
    assert merged._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2


def test_upsert_handles_null_empty_and_duplicate_ids(spark, tmp_path):
    post_ids = [None, "", "same", "twice", "twice", "nulled", "😀\n", "alone", "alone"]
    updates = [tagged(key) for key in (None, "", "same", "new", "new")]
    updates += [
        tagged("twice", content="edited"),
        tagged("nulled", content=None),
        message(None),
    ]
    updates += [tagged("😀\n", content="")]
    target_rows = [stored(post_id=key) for key in post_ids]
    data_dir = write_snapshot(
        tmp_path, stored_posts=target_rows, tagged_messages=updates
    )
    assert values(
        upsert_latest_posts(spark, data_dir), "post_id", "content", "merge_action"
    ) == [
        (None, "plain words", "unchanged"),
        ("", "plain words", "unchanged"),
        *[("alone", "plain words", "unchanged")] * 2,
        ("new", "plain words", "inserted"),
        ("nulled", None, "updated"),
        ("same", "plain words", "unchanged"),
        *[("twice", "edited", "updated")] * 4,
        ("😀\n", "", "updated"),
    ]


@pytest.mark.parametrize("edits", [[], [message(None)]])
def test_upsert_without_valid_messages_is_noop(spark, tmp_path, edits):
    data_dir = write_snapshot(
        tmp_path, stored_posts=[stored(post_id="1")], tagged_messages=edits
    )
    assert values(upsert_latest_posts(spark, data_dir), "merge_action") == ["unchanged"]
