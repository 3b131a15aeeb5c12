"""Streaming sender metrics: running totals, active senders per window, sessions and floods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import time_bucket
from postflow.operators.counts import sliding_window, timed_posts, window_bounds
from postflow.operators.joins import lookup
from postflow.operators.messages import parse_tagged
from postflow.operators.posts import count_posts, filter_not_null
from postflow.schemas import LOG_ORDER, LOG_POSITION
from postflow.session import materialize, work_folder
from postflow.sources.commits import FolderTable, KeyedTable
from postflow.sources.snapshots import stream_table
from postflow.sources.storage import Folder
from postflow.streaming.deduplication import (
    INSTANT_WATERMARK,
    MAX_DELAY_SECONDS,
    deduplicate_by_key,
    timely_posts,
)
from postflow.streaming.replay import replay
from postflow.streaming.runner import (
    RunningJob,
    get_checkpoint_dir,
    start_append_sink,
    start_foreach_batch,
    start_upsert_sink,
)

SESSION_GAP = "30 minutes"
FLOOD_WINDOW_SECONDS = 600
FLOOD_POST_LIMIT = 5

# A theta sketch of 2^14 hashes takes at most 128 KB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

POST_KEYS = ("sender_username", "post_id", "send_time")
SENT_POST_SCHEMA = "sender_username string, post_id string, send_time timestamp"


def start_sender_totals(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain running totals and the latest display name per sender, upserting changed rows."""
    parsed = parse_tagged(
        messages, "sender_username", "sender_name", "send_time", "hashtags"
    )
    name_sort_key = F.when(F.col("sender_name").isNotNull(), F.struct(*LOG_ORDER))
    hashtag_count = F.coalesce(F.array_size(F.array_compact("hashtags")), F.lit(0))
    totals = (
        filter_not_null(parsed, "sender_username")
        .groupBy("sender_username")
        .agg(
            F.max_by("sender_name", name_sort_key).alias("sender_name"),
            F.count("*").alias("messages"),
            F.sum(hashtag_count).alias("hashtag_uses"),
            F.max("sent_at").alias("last_send_time"),
        )
    )
    return start_upsert_sink(totals, ["sender_username"], folder, every)


def start_window_senders(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain the message count and approximate distinct sender count per sliding window.

    A theta sketch depends only on the set of senders, so order and duplicates do not affect it.
    """
    posts = filter_not_null(timed_posts(messages, "sender_username"), "sender_username")
    # Hash usernames first: sketches ignore the empty string, which is a valid username.
    sender_sketch = F.theta_sketch_agg(F.xxhash64("sender_username"), SKETCH_LOG_SIZE)
    estimates = (
        posts.groupBy(sliding_window())
        .agg(
            F.count("*").alias("messages"),
            F.theta_sketch_estimate(sender_sketch).alias("senders_estimate"),
        )
        .select(*window_bounds(), "messages", "senders_estimate")
    )
    return start_upsert_sink(estimates, ["window_start"], folder, every)


def start_sessions(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Sessionize each sender's deduplicated on-time posts, splitting on gaps over 30 minutes.

    A session is appended to the result table and evicted from state once no on-time post can
    extend it. The job's ``read`` also includes sessions that are still open.
    """
    posts = _parse_sent_posts(messages, *LOG_POSITION).withWatermark(
        "send_time", INSTANT_WATERMARK
    )
    sessions = (
        deduplicate_by_key(posts, POST_KEYS)
        .groupBy("sender_username", F.session_window("send_time", SESSION_GAP))
        .agg(
            F.min("send_time").alias("started_at"),
            F.max("send_time").alias("ended_at"),
            F.count("*").alias("posts"),
        )
        .drop("session_window")
    )
    job = start_append_sink(sessions, folder, every)
    return RunningJob(job.query, lambda: _with_open_sessions(job.read(), folder))


def start_flood_alerts(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain a table of posts that exceed the per-sender limit of five posts in ten minutes.

    The last day of posts is stored in a table, because keyed state would send all posts of a
    flooding sender to one task. Each batch recomputes counts for its senders, starting from their
    earliest post in the batch. Counts never decrease, so alerts are never retracted.
    """
    spark = messages.sparkSession
    state_table = flood_state_table(spark, folder)
    alerts = KeyedTable(
        spark, f"{folder}/result", f"{SENT_POST_SCHEMA}, recent_posts bigint", POST_KEYS
    )

    def write_batch(batch_df: DataFrame, token: str) -> None:
        state_table.append(batch_df.select(*POST_KEYS).distinct(), token)
        alerts.upsert(_find_affected_floods(batch_df, state_table.read()), token)
        _evict_expired_posts(
            state_table, now=batch_df.agg(F.max(F.unix_seconds("logged_at"))).first()[0]
        )

    posts = _parse_sent_posts(messages, "logged_at")
    return RunningJob(
        start_foreach_batch(posts, write_batch, folder, every), alerts.read
    )


def flood_state_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the state table of posts retained for flood detection."""
    return FolderTable(spark, f"{folder}/remembered", SENT_POST_SCHEMA)


def find_floods(posts: DataFrame) -> DataFrame:
    """Filter deduplicated ``posts`` to those over the flood limit, adding ``recent_posts``.

    Send times have one-second precision. Posts are pre-aggregated per second and each count is
    replicated into the next ten-minute bucket, so a window partition has at most 1,200 rows
    regardless of the sender's volume.
    """
    bucket = time_bucket("send_time", FLOOD_WINDOW_SECONDS)
    trailing_window = (
        Window.partitionBy("sender_username", "slot")
        .orderBy(F.unix_seconds("send_time"))
        .rangeBetween(1 - FLOOD_WINDOW_SECONDS, 0)
    )
    floods = (
        count_posts(posts, "sender_username", "send_time")
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .withColumn("recent_posts", F.sum("posts").over(trailing_window))
        .filter((F.col("slot") == bucket) & (F.col("recent_posts") > FLOOD_POST_LIMIT))
        .select("sender_username", "send_time", "recent_posts")
    )
    return lookup(posts, materialize(floods), ["sender_username", "send_time"])


def sender_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table of each sender's latest display name and lifetime totals.

    Returns the lookup table. Totals include duplicate and late messages.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_sender_totals(messages, work_folder(spark, "sender-totals")).wait().read()
    )


def window_senders_stream_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active senders without storing every username in state.

    Returns one row per sliding window, with an exact message count and approximate sender count.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_window_senders(messages, work_folder(spark, "window-senders"))
        .wait()
        .read()
    )


def sender_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's posts into sessions that close after 30 minutes of inactivity.

    Returns one row per sender and session, including open sessions. Duplicate posts count once.
    """
    return replay(spark, data_dir, ["tagged_messages"], start_sessions)


def sender_flood_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each post that is at least its sender's sixth within ten minutes.

    Returns the flagged posts with their trailing ten-minute post count. Duplicate posts count once.
    """
    return replay(spark, data_dir, ["tagged_messages"], start_flood_alerts)


def _parse_sent_posts(messages: DataFrame, *columns: str) -> DataFrame:
    posts = filter_not_null(
        timely_posts(messages, "sender_username"), "sender_username"
    )
    return posts.withColumn("send_time", F.col("sent_at")).select(*POST_KEYS, *columns)


def _with_open_sessions(closed_sessions: DataFrame, folder: str) -> DataFrame:
    spark = closed_sessions.sparkSession
    checkpoint_dir = get_checkpoint_dir(folder)
    if not Folder(spark, f"{checkpoint_dir}/commits").names():
        return closed_sessions
    open_sessions = spark.read.format("statestore").load(checkpoint_dir)
    return closed_sessions.unionByName(
        open_sessions.select(
            "value.sender_username",
            F.col("value.min").alias("started_at"),
            F.col("value.max").alias("ended_at"),
            F.col("value.count").alias("posts"),
        )
    )


def _evict_expired_posts(state_table: FolderTable, now: int) -> None:
    """Evict posts too old to affect on-time posts, if most are expired or compaction is due."""
    is_live = (
        F.unix_seconds("send_time") >= now - MAX_DELAY_SECONDS - FLOOD_WINDOW_SECONDS
    )
    posts = state_table.read()
    live_count, expired_count = posts.agg(
        F.count_if(is_live), F.count_if(~is_live)
    ).first()
    if expired_count > live_count or state_table.needs_compaction():
        state_table.replace(posts.filter(is_live).distinct())


def _find_affected_floods(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    send_seconds = F.unix_seconds("send_time")
    senders = materialize(
        batch_df.groupBy("sender_username").agg(F.min(send_seconds).alias("since"))
    )
    lookback_posts = lookup(state_df, senders, ["sender_username"]).filter(
        send_seconds > F.col("since") - FLOOD_WINDOW_SECONDS
    )
    return find_floods(materialize(lookback_posts.distinct())).filter(
        send_seconds >= F.col("since")
    )
