"""Hashtag streams with bounded state: closed windows, distinct posts, spikes and new hashtags."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import SECONDS_PER_HOUR, to_utc_ntz
from postflow.functions.text import filter_non_empty_tags
from postflow.operators.counts import (
    MIN_USES,
    count_hashtag_windows,
    sliding_window,
    timed_posts,
    window_bounds,
)
from postflow.operators.joins import find_new_rows
from postflow.operators.messages import parse_tagged
from postflow.operators.posts import explode_tags
from postflow.operators.ranking import first_per_key
from postflow.schemas import LOG_ORDER
from postflow.session import materialize
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table
from postflow.streaming.deduplication import (
    deduplicate_salted,
    timely_posts,
    with_wall_clock_watermark,
)
from postflow.streaming.replay import replay
from postflow.streaming.runner import (
    RunningJob,
    start_append_sink,
    start_foreach_batch,
    start_upsert_sink,
)

log = logging.getLogger(__name__)

ALLOWED_LATENESS = "10 minutes"
SPIKE_FACTOR = 3
NEW_HASHTAG_SCHEMA = (
    "hashtag string, first_logged_at timestamp, post_id string, sender_username string"
)


def start_closed_windows(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    lateness: str = ALLOWED_LATENESS,
) -> RunningJob:
    """Append each sliding window's final hashtag counts once, ``lateness`` after the window ends.

    The window's state is then evicted. Later updates count towards the job's ``dropped_as_late``.
    """
    posts = timed_posts(messages, "hashtags").withWatermark("event_time", lateness)
    return start_append_sink(count_hashtag_windows(posts), folder, every)


def start_distinct_windows(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Upsert distinct post counts per sliding window and hashtag, ignoring duplicates."""
    occurrences = _timely_tag_uses(messages).withColumn("window", sliding_window())
    counts = (
        occurrences.dropDuplicates(["window", "hashtag", "post_id"])
        .groupBy("window", "hashtag")
        .agg(F.count("*").alias("posts"))
        .filter(F.col("posts") >= MIN_USES)
        .select(*window_bounds(), "hashtag", "posts")
    )
    return start_upsert_sink(counts, ["window_start", "hashtag"], folder, every)


def start_spike_alerts(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain a table of hours in which a hashtag's post count at least triples hour over hour.

    A two-hour window covers both the current and previous hour, which avoids a join. Late data for
    the previous hour can invalidate a spike; the row then remains with ``is_spike`` set to false.
    """
    hour_start = F.timestamp_seconds(F.unix_seconds("window.end") - SECONDS_PER_HOUR)
    occurrences = (
        _timely_tag_uses(messages)
        .withColumn("window", sliding_window("2 hours", "1 hour"))
        .withColumn("in_hour", F.col("event_time") >= hour_start)
    )
    counts = (
        occurrences.dropDuplicates(["window", "in_hour", "hashtag", "post_id"])
        .groupBy("window", "hashtag")
        .agg(
            F.count_if("in_hour").alias("posts"),
            F.count_if(~F.col("in_hour")).alias("previous_posts"),
        )
        .filter(F.col("posts") >= MIN_USES)
        .select(
            to_utc_ntz(hour_start).alias("hour_start"),
            "hashtag",
            "posts",
            "previous_posts",
        )
        .withColumn(
            "is_spike", F.col("posts") >= SPIKE_FACTOR * F.col("previous_posts")
        )
    )
    job = start_upsert_sink(counts, ["hour_start", "hashtag"], folder, every)
    return RunningJob(job.query, lambda: job.read().filter("is_spike").drop("is_spike"))


def start_new_hashtags(
    messages: DataFrame, folder: str, history: DataFrame, every: str | None = None
) -> RunningJob:
    """Emit each hashtag absent from ``history`` once, with the first message that contains it.

    Historical hashtags are persisted on the first run to avoid scanning the posts in every batch.
    """
    spark = messages.sparkSession
    known_tags_table = FolderTable(spark, f"{folder}/known", "hashtag string")
    known_tags_table.append(explode_tags(history).distinct(), token="history")
    result_table = FolderTable(spark, f"{folder}/result", NEW_HASHTAG_SCHEMA)
    occurrences = parse_tagged(
        messages, "post_id", "sender_username", "hashtags"
    ).select(
        F.explode(filter_non_empty_tags("hashtags")).alias("hashtag"),
        "post_id",
        "sender_username",
        *LOG_ORDER,
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        first_occurrences = materialize(first_per_key(batch, ["hashtag"], LOG_ORDER))
        seen_tags = known_tags_table.read().union(result_table.read().select("hashtag"))
        new_tags = find_new_rows(first_occurrences, seen_tags, ["hashtag"])
        result_table.append(
            new_tags.withColumnRenamed("logged_at", "first_logged_at"), token
        )

    return RunningJob(
        start_foreach_batch(occurrences, write_batch, folder, every), result_table.read
    )


def hashtag_windows_closed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final hashtag counts per window, using a watermark to keep state bounded.

    Returns each closed window and hashtag with at least three occurrences, and logs the number of
    late updates dropped.
    """

    def run_and_report(messages: DataFrame, folder: str) -> RunningJob:
        job = start_closed_windows(messages, folder).wait()
        dropped_count = job.dropped_as_late()
        level = logging.WARNING if dropped_count else logging.INFO
        log.log(
            level, "dropped %d late updates of closed hashtag windows", dropped_count
        )
        return job

    return replay(spark, data_dir, ["tagged_messages"], run_and_report)


def hashtag_windows_distinct_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per hashtag, so that duplicates from polling do not inflate counts.

    Returns each sliding window and hashtag with at least three timely posts.
    """
    return replay(spark, data_dir, ["tagged_messages"], start_distinct_windows)


def hashtag_spike_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a hashtag's post count at least triples hour over hour, in Tehran time.

    Returns each such hour and hashtag with at least three timely posts, with both hourly counts.
    """
    return replay(spark, data_dir, ["tagged_messages"], start_spike_alerts)


def new_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect previously unseen hashtags, such as those of newly listed stocks.

    Returns one row per new hashtag, with the first message that contained it.
    """
    start_job = partial(
        start_new_hashtags, history=read_table(spark, data_dir, "stored_posts")
    )
    return replay(spark, data_dir, ["tagged_messages"], start_job)


def _timely_tag_uses(messages: DataFrame) -> DataFrame:
    """Explode the hashtags of timely messages after partial (salted) deduplication."""
    posts = with_wall_clock_watermark(timely_posts(messages, "hashtags"))
    partially_deduped = deduplicate_salted(posts, ["event_time", "post_id", "hashtags"])
    tags = F.array_distinct(filter_non_empty_tags("hashtags"))
    return partially_deduped.select(
        "event_time", "post_id", F.explode(tags).alias("hashtag")
    )
