"""Test streaming across micro-batches: late data, corrections and state eviction."""

import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.streaming.listener import QueryProgressEvent

from postflow.operators.messages import parse_tagged
from postflow.sources.topics import FolderTopic
from postflow.streaming import counters, hashtags, senders
from postflow.streaming.deduplication import start_deduplication
from postflow.streaming.latency import start_tagging_latency, pending_messages_table
from postflow.streaming.progress import ProgressLogger
from postflow.streaming.replay import replay
from postflow.streaming.tagging import tagger_offsets_table, take_over_tagging
from tests.builders import DAY, HOUR, MINUTE, at, commit, create_table_df, raw, tagged
from tests.results import (
    assert_closed_windows,
    assert_deduplicated_within_watermark,
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    values,
)
from tests.running import feed, parametrize_snapshots


def tehran_time(hour, minute=0):
    """Return a Tehran local time on the first day of the test data, which starts at 09:30."""
    return datetime(2022, 3, 1, hour, minute)


def posts(count, send_time, tags=("a",), **fields):
    return [tagged(f"{send_time}-{i}", send_time, tags, **fields) for i in range(count)]


def count_state_rows(job):
    return max(
        operator.numRowsTotal for operator in job.query.lastProgress.stateOperators
    )


@parametrize_snapshots("hashtag_windows_closed_stream", "odd", "sample")
def test_closed_windows_include_all_on_time_events(rows, data_dir):
    assert_closed_windows(rows, data_dir)


@parametrize_snapshots("dedup_tagged_stream", "sample")
def test_deduplication_emits_each_post_once_within_watermark(rows, data_dir):
    assert_deduplicated_within_watermark(rows, data_dir)


def test_untagged_post_closes_window_and_late_events_are_reported(
    spark, folder, caplog
):
    run = partial(feed, spark, folder, hashtags.start_closed_windows)
    assert run(posts(3, 0) + posts(1, 40 * MINUTE - 1, tags=[])).read().isEmpty()
    closed_windows = [(tehran_time(9), "a", 3)]
    job = run(posts(1, 40 * MINUTE, tags=[]))
    assert values(job.read(), "window_start", "hashtag", "use_count") == closed_windows

    job = run(posts(1, 1))
    assert values(job.read(), "window_start", "hashtag", "use_count") == closed_windows
    assert (job.dropped_as_late(), count_state_rows(job)) == (1, 1)
    ProgressLogger().onQueryProgress(QueryProgressEvent(job.query.recentProgress[0]))
    assert "read 1 rows, remembers 1, dropped 1 as late" in caplog.text


def test_live_counter_accepts_arbitrarily_late_messages(spark, folder):
    batches = posts(2, 0), posts(1, 9 * DAY), posts(1, 1)
    job = feed(spark, folder, counters.start_hashtag_counts, *batches)
    window_counts = [
        (row.window_start, row.use_count) for row in collect_rows(job.read())
    ]
    assert window_counts == [(tehran_time(9, 30), 3), (tehran_time(9), 3)]


@pytest.mark.parametrize(
    "start",
    [
        start_deduplication,
        hashtags.start_distinct_windows,
        hashtags.start_spike_alerts,
        senders.start_sessions,
    ],
)
def test_expired_state_is_evicted(spark, folder, start):
    old_posts = [
        tagged(f"{n}", 0, [f"tag{n}"], senderUsername=f"u{n}") for n in range(30)
    ]
    assert (
        count_state_rows(
            feed(spark, folder, start, old_posts + posts(1, 2 * DAY), posts(1, 3 * DAY))
        )
        <= 4
    )


def test_late_events_for_previous_hour_retract_spike_alert(spark, folder):
    run = partial(feed, spark, folder, hashtags.start_spike_alerts)
    assert collect_rows(run(posts(3, HOUR)).read()) == [(tehran_time(10), "a", 3, 0)]
    assert run(posts(2, 0, logged=2 * HOUR)).read().isEmpty()


def test_late_event_merges_two_sessions(spark, folder):
    run = partial(feed, spark, folder, senders.start_sessions)
    assert run(posts(1, 0) + posts(1, HOUR)).read().count() == 2
    merged = run(posts(1, 30 * MINUTE, logged=20 * HOUR)).read()
    assert collect_rows(merged) == [("u1", at(0), at(HOUR), 3)]


def test_late_event_triggers_flood_alerts_that_survive_state_eviction(spark, folder):
    run = partial(feed, spark, folder, senders.start_flood_alerts)
    assert run(posts(5, 599) + posts(1, -1)).read().isEmpty()
    job = run(posts(1, 0, logged=DAY), posts(1, 3 * DAY))
    assert values(job.read(), "send_time", "recent_posts") == [(at(599), 6)] * 5
    assert values(senders.flood_state_table(spark, folder).read(), "send_time") == [
        at(3 * DAY)
    ]


def test_raw_message_stays_pending_while_tagged_topic_lags(spark, folder):
    raw_topic = FolderTopic(spark, f"{folder}-raw")
    raw_topic.publish(
        create_table_df(spark, "raw_messages", [raw("1"), raw("2"), raw("3", DAY)])
    )
    start = partial(start_tagging_latency, raw_topic.stream())
    job = feed(
        spark, folder, start, [tagged("9", 1)], [tagged("1", 599), tagged("2", 600)]
    )
    assert values(job.read(), "latency_micros") == [None, None, 599_000_000]
    assert values(pending_messages_table(spark, folder).read(), "msg_key") == [b"3"]


def test_tagger_resumes_from_committed_offsets_and_commits_progress(spark, folder):
    messages = [raw(f"{offset}") | {"log_offset": offset} for offset in (1, 2, 5, 6)]
    messages.append(raw("done") | {"log_partition": 1, "log_offset": 3})
    rewind_commits = [commit(6, committed=1), commit(3, committed=2)]
    commits = create_table_df(
        spark, "consumer_offsets", [*rewind_commits, commit(4, partition=1)]
    )
    topic = FolderTopic(spark, f"{folder}-tagged")
    feed(
        spark,
        folder,
        partial(take_over_tagging, topic=topic, commits=commits),
        messages,
    )
    new_commits = tagger_offsets_table(spark, folder).read()
    assert values(new_commits, "log_partition", "next_offset") == [(0, 7), (1, 4)]

    feed(
        spark,
        f"{folder}-next",
        partial(take_over_tagging, topic=topic, commits=new_commits),
        messages,
    )
    assert values(parse_tagged(topic.read()), "post_id") == ["5", "6"]


def test_user_activity_for_given_year_is_queryable_as_view(spark, folder):
    start = partial(counters.start_user_activity, year="1401")
    feed(
        spark,
        folder,
        start,
        posts(2, 0, sendTimePersian="1401/01/02 10:00") + posts(1, 0),
    )
    assert spark.sql("SELECT content, tehran_time FROM tagged_posts").isStreaming
    assert collect_rows(spark.sql("SELECT * FROM user_activity")) == [
        ("01", "02", "u1", 2)
    ]


def test_snapshot_replay_supports_custom_batch_count(spark, sample_snapshot):
    result = replay(
        spark, sample_snapshot, ["tagged_messages"], hashtags.start_distinct_windows, 5
    )
    assert_same_rows(
        collect_rows(result),
        run_duckdb_query("hashtag_windows_distinct_stream", sample_snapshot),
    )
