"""Test reports on small synthetic inputs against hand-computed results."""

from collections import Counter
from datetime import date, datetime

from postflow.catalog import discover_snapshot_jobs
from postflow.session import work_folder
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    START,
    at,
    commit,
    item,
    page,
    raw,
    stored,
    tagged,
    write_snapshot,
)
from tests.results import values
from tests.running import spark_run

# Tags by send time for a single feed page of ten posts.
PAGE_TAGS_BY_TIME = {
    "22:35:52": [],
    "22:30:37": ["a"],
    "22:25:19": ["b"],
    "22:11:05": ["index"],
    "22:04:41": ["index"],
    "22:04:18": ["c"],
    "21:57:11": ["d"],
    "21:52:16": [],
    "21:50:18": ["e", "f"],
    "21:41:39": ["g"],
}


def run_report(spark, job, **tables):
    result = discover_snapshot_jobs()[job](
        spark, write_snapshot(work_folder(spark, "input"), **tables)
    )
    return values(result, *result.columns)


def simulate_polls(num_polls):
    return [
        tagged(send_time, tags=tags, sendTime=f"2024-05-20T{send_time}Z")
        for _ in range(num_polls)
        for send_time, tags in PAGE_TAGS_BY_TIME.items()
    ]


@spark_run
def windows_by_polls(spark):
    return {
        n: run_report(spark, "hashtag_window_top20", tagged_messages=simulate_polls(n))
        for n in (1, 4)
    }


def test_polling_same_page_four_times_populates_leaderboard(windows_by_polls):
    uses_by_window = Counter()
    for _, window_start, _, _, count in windows_by_polls[4]:
        uses_by_window[f"{window_start:%H:%M}"] += count
    assert (len(windows_by_polls[4]), windows_by_polls[1]) == (16, [])
    assert uses_by_window == {"00:30": 16, "01:00": 32, "01:30": 20, "02:00": 4}


@spark_run
def inflation(spark):
    null_id_posts = [tagged(None, tags=["a"], content=text) for text in "xyz"]
    return run_report(
        spark,
        "hashtag_board_inflation",
        tagged_messages=[*null_id_posts, *simulate_polls(4)],
    )


def test_duplicates_inflate_leaderboard_but_null_id_posts_do_not(inflation):
    assert inflation == [
        (date(2022, 3, 1), 2, 0, 6, 6),
        (date(2024, 5, 21), 16, 16, 72, 18),
    ]


@spark_run
def trends(spark):
    days_by_tag = {
        "early": [0, 0, 0],
        "new": [7] * 3,
        "rising": [1] * 7 + [8] * 3,
        "flat": [1] * 8 + [8] * 3,
    }
    posts = [
        stored(sent=day * DAY, hashtags=tag)
        for tag in days_by_tag
        for day in days_by_tag[tag]
    ]
    return run_report(spark, "trending_hashtags", stored_posts=posts)


def test_trending_requires_three_times_mean_of_full_prior_week(trends):
    assert trends == [
        (date(2022, 3, 8), "new", 3, 0, None),
        (date(2022, 3, 9), "rising", 3, 7, 3),
    ]


@spark_run
def lifecycles(spark):
    posts = [stored(f"u{day}", day * DAY, "a,a") for day in (5, 0, 2, 3, 3, 4, 5)]
    return run_report(
        spark,
        "hashtag_lifecycle",
        stored_posts=[*posts, stored(sent=None, hashtags="a")],
    )


def test_lifecycle_reports_earliest_peak_and_longest_streak(lifecycles):
    assert lifecycles == [("a", 7, START, at(5 * DAY), "u0", 5, date(2022, 3, 4), 2, 4)]


@spark_run
def profiles(spark):
    history = [(0, "b,a"), (0, "b"), (10, "a"), (40, None), (DAY, ","), (None, "c")]
    posts = [
        *(stored("u1", *post) for post in history),
        stored("u2", None),
        stored(None),
    ]
    return run_report(spark, "sender_profiles", stored_posts=posts)


def test_profile_reports_median_gap_and_breaks_tag_ties_alphabetically(profiles):
    assert profiles == [
        ("u1", 6, 4, 3, "a", START, at(DAY), 2, 20),
        ("u2", 1, 0, 0, None, None, None, 0, None),
    ]


@spark_run
def lateness(spark):
    arrivals = [("1", HOUR), ("2", HOUR - 600), ("3", HOUR - 601), ("3", 0)]
    messages = [tagged(*arrival, logged=2 * HOUR) for arrival in arrivals]
    return run_report(
        spark,
        "late_message_audit",
        tagged_messages=[*messages, tagged("4", 5, logged=DAY)],
    )


def test_message_is_late_when_over_ten_minutes_behind_max_event_time(lateness):
    assert lateness == [
        (date(2022, 3, 1), 4, 2, 1, HOUR),
        (date(2022, 3, 2), 1, 1, 1, HOUR - 5),
    ]


@spark_run
def poll_health(spark):
    polls = [
        page([*map(item, ids)], n * MINUTE)
        for n, ids in enumerate(["121", "12", "23", ""])
    ]
    return run_report(
        spark, "feed_poll_health", feed_pages=[*polls, page([item("9")], HOUR, 500)]
    )


def test_polls_are_classified_by_new_ids(poll_health):
    assert poll_health == [(START, 4, 0, 6, 3, 2, 1), (at(HOUR), 1, 1, 0, 0, 0, 0)]


@spark_run
def lags(spark):
    positions = [(0, 1), (0, 5), (0, 9), (1, 2)]
    messages = [
        raw(sent=offset) | {"log_partition": partition, "log_offset": offset}
        for partition, offset in positions
    ]
    rewind_commits = [commit(10, committed=1), commit(3, committed=2)]
    return run_report(
        spark, "consumer_lag", raw_messages=messages, consumer_offsets=rewind_commits
    )


def test_lag_counts_from_latest_commit_and_skips_offset_gaps(lags):
    assert lags == [
        ("tagger", "raw_messages", 0, 3, 10, 2, at(5)),
        ("tagger", "raw_messages", 1, None, 3, 1, at(2)),
    ]


@spark_run
def board_history(spark):
    arrivals = [(1, ["a"] * 3), (10 * MINUTE, []), (HOUR, ["a"])]
    messages = [tagged(tags=tags, logged=log_time) for log_time, tags in arrivals]
    return run_report(spark, "hashtag_board_history", tagged_messages=messages)


def test_late_message_affects_only_subsequent_leaderboards(board_history):
    latest_window = datetime(2022, 3, 1, 9, 30), datetime(2022, 3, 1, 10, 30)
    assert board_history[::2] == [
        (at(minutes * MINUTE), 1, *latest_window, "a", use_count)
        for minutes, use_count in ((10, 3), (20, 3), (70, 4))
    ]


@spark_run
def replies(spark):
    reply_rows = [
        ("2", 10, "b", "1"),
        ("3", 25, "b", "1"),
        ("4", 5, "a", "2"),
        ("5", 30, "b", "2"),
    ]
    messages = [
        raw(post_id, send_time, {"parentId": parent_id}, senderUsername=sender)
        for post_id, send_time, sender, parent_id in [
            *reply_rows,
            ("6", 0, "c", "lost"),
        ]
    ]
    posts = [stored("a", post_id="1"), stored("stale", post_id="2")]
    return run_report(
        spark, "sender_reply_network", raw_messages=messages, stored_posts=posts
    )


def test_replies_are_counted_per_direction_excluding_self_replies(replies):
    assert replies == [("a", "b", 1, 2, -5), ("b", "a", 2, 1, 17.5)]
