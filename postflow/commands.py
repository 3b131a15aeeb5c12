"""CLI commands that run jobs against folders, topics and database URLs.

Each command takes the Spark session, followed by parameters named after its CLI options, and
returns the result to display, if any. Streams stop once they have processed all available data,
or run indefinitely when ``every`` sets a trigger interval.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postflow.catalog import discover_snapshot_jobs
from postflow.operators.counts import (
    LEADERBOARD_YEAR,
    LeaderboardConfig,
    register_posts_view,
)
from postflow.operators.messages import as_tagged_messages, mend_messages
from postflow.plans.archive import (
    LoadReport,
    compact_records,
    load_archive,
    profile_archive,
)
from postflow.plans.boards import replay_leaderboards
from postflow.plans.erasure import STAGE_TABLES, erase_senders
from postflow.plans.exports import HashtagIndex
from postflow.plans.recovery import restore_posts
from postflow.plans.upkeep import (
    DailyHashtagCounts,
    merge_latest,
    repair_hashtags,
    repair_send_times,
    widen_posts,
)
from postflow.plans.user_sql import STORED_VIEW, run_query
from postflow.schemas import CONSUMER_OFFSET_SCHEMA, TAGGED_FIELDS
from postflow.sources.archive import Archive
from postflow.sources.commits import COMMIT_COLUMN, CommitLog, KeyedTable
from postflow.sources.database import DEFAULT_TABLE
from postflow.sources.lossless_tsv import write_lossless
from postflow.sources.pages import stream_feed_pages
from postflow.sources.posts_table import PostsFolder, open_posts_table
from postflow.sources.snapshots import read_table
from postflow.sources.topics import open_topic
from postflow.streaming import counters, hashtags, senders
from postflow.streaming.archiving import start_archiving
from postflow.streaming.chain import (
    measure_outputs,
    run_chain,
    start_consumers,
    wait_for_all,
)
from postflow.streaming.deduplication import start_deduplication
from postflow.streaming.ingestion import start_ingestion
from postflow.streaming.latency import start_tagging_latency
from postflow.streaming.loading import start_loading
from postflow.streaming.quarantine import start_quarantine
from postflow.streaming.runner import start_foreach_batch
from postflow.streaming.tagging import start_tagging, take_over_tagging
from postflow.streaming.user_sql import start_statement

COLUMNS = tuple(TAGGED_FIELDS)

BOARDS = {
    "hashtags": lambda messages, year, config: counters.hashtag_leaderboard(
        messages, config
    ),
    "activity": lambda messages, year, config: counters.activity_leaderboard(
        messages, year
    ),
    "types": lambda messages, year, config: counters.post_type_leaderboard(
        messages, year
    ),
}

STREAMS = {
    "hashtag-counts": counters.start_hashtag_counts,
    "user-activity": counters.start_user_activity,
    "post-types": counters.start_post_type_counts,
    "quarantine": start_quarantine,
    "deduplication": start_deduplication,
    "closed-windows": hashtags.start_closed_windows,
    "distinct-windows": hashtags.start_distinct_windows,
    "spike-alerts": hashtags.start_spike_alerts,
    "sender-totals": senders.start_sender_totals,
    "window-senders": senders.start_window_senders,
    "sessions": senders.start_sessions,
    "flood-alerts": senders.start_flood_alerts,
}


def ingest(
    spark: SparkSession,
    pages: str,
    raw_topic: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Publish the items of landed feed pages to the raw topic."""
    start_ingestion(
        stream_feed_pages(spark, pages), folder, open_topic(spark, raw_topic), every
    ).wait()


def tag(
    spark: SparkSession,
    raw_topic: str,
    tagged_topic: str,
    folder: str,
    offsets: str | None = None,
    every: str | None = None,
) -> None:
    """Extract hashtags from raw messages and publish the results to the tagged topic."""
    raw = open_topic(spark, raw_topic)
    tagged = open_topic(spark, tagged_topic)
    if offsets:
        committed_offsets = spark.read.schema(CONSUMER_OFFSET_SCHEMA).parquet(offsets)
        take_over_tagging(raw.stream(), folder, tagged, committed_offsets, every).wait()
    else:
        start_tagging(raw.stream(), folder, tagged, every).wait()


def write_archive(
    spark: SparkSession,
    tagged_topic: str,
    archive: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Append messages from the tagged topic to the TSV archive."""
    messages = open_topic(spark, tagged_topic).stream()
    start_archiving(messages, folder, Archive(spark, archive), every).wait()


def inspect(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the archive: its schema, first records, and each field's completeness and length."""
    return profile_archive(Archive(spark, archive))


def load(
    spark: SparkSession,
    archive: str,
    posts: str,
    folder: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> LoadReport:
    """Insert archived posts that are not yet in the posts table."""
    target = open_posts_table(spark, posts, table=table, columns=columns)
    return load_archive(Archive(spark, archive), folder, target)


def load_stream(
    spark: SparkSession,
    tagged_topic: str,
    posts: str,
    folder: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
    every: str | None = None,
) -> None:
    """Stream the tagged topic directly into the posts table."""
    target = open_posts_table(spark, posts, table=table, columns=columns)
    start_loading(
        open_topic(spark, tagged_topic).stream(), folder, target, every
    ).wait()


def chain(
    spark: SparkSession,
    pages: str,
    raw_topic: str,
    tagged_topic: str,
    archive: str,
    posts: str,
    folder: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> LoadReport:
    """Process all new pages end to end: ingest, tag, archive and load into the posts table."""
    return run_chain(
        stream_feed_pages(spark, pages),
        folder,
        open_topic(spark, raw_topic),
        open_topic(spark, tagged_topic),
        Archive(spark, archive),
        open_posts_table(spark, posts, table=table, columns=columns),
    )


def consumers(
    spark: SparkSession,
    tagged_topic: str,
    archive: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Run the archive writer and the three streaming counters concurrently."""
    messages = open_topic(spark, tagged_topic).stream()
    jobs = start_consumers(messages, folder, Archive(spark, archive), every)
    wait_for_all(jobs.values())
    return measure_outputs(jobs)


def watch(
    spark: SparkSession,
    board: str,
    tagged_topic: str,
    folder: str,
    year: str = LEADERBOARD_YEAR,
    window: str = LeaderboardConfig.length,
    slide: str = LeaderboardConfig.slide,
    min_uses: int = LeaderboardConfig.min_uses,
    board_lines: int = LeaderboardConfig.lines,
    every: str | None = None,
) -> None:
    """Print a live leaderboard after each micro-batch."""
    config = LeaderboardConfig(window, slide, min_uses, board_lines)
    leaderboard = BOARDS[board](open_topic(spark, tagged_topic).stream(), year, config)
    counters.start_console_leaderboard(leaderboard, folder, every).awaitTermination()


def board_history(
    spark: SparkSession,
    tagged_topic: str,
    window: str = LeaderboardConfig.length,
    slide: str = LeaderboardConfig.slide,
    min_uses: int = LeaderboardConfig.min_uses,
    board_lines: int = LeaderboardConfig.lines,
) -> DataFrame:
    """Reconstruct the hashtag leaderboard's history at ten-minute intervals."""
    config = LeaderboardConfig(window, slide, min_uses, board_lines)
    return replay_leaderboards(open_topic(spark, tagged_topic).read(), config)


def follow(
    spark: SparkSession,
    stream: str,
    tagged_topic: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Run the named streaming job on the tagged topic, keeping its result up to date."""
    return (
        STREAMS[stream](open_topic(spark, tagged_topic).stream(), folder, every)
        .wait()
        .read()
    )


def new_hashtags(
    spark: SparkSession,
    tagged_topic: str,
    posts: str,
    folder: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
    every: str | None = None,
) -> DataFrame:
    """Report hashtags from the tagged topic that do not appear in any stored post."""
    messages = open_topic(spark, tagged_topic).stream()
    stored_posts = open_posts_table(spark, posts, table=table, columns=columns).read()
    return (
        hashtags.start_new_hashtags(messages, folder, stored_posts, every).wait().read()
    )


def latency(
    spark: SparkSession,
    raw_topic: str,
    tagged_topic: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Record the tagging latency of each raw message."""
    raw = open_topic(spark, raw_topic)
    tagged = open_topic(spark, tagged_topic)
    return (
        start_tagging_latency(raw.stream(), tagged.stream(), folder, every)
        .wait()
        .read()
    )


def sql(
    spark: SparkSession,
    statement: str,
    tagged_topic: str | None = None,
    posts: str | None = None,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Run SQL over the tagged topic (as tagged_posts) and the posts table (as stored_posts)."""
    if tagged_topic:
        register_posts_view(open_topic(spark, tagged_topic).read())
    if posts:
        stored_posts = open_posts_table(
            spark, posts, table=table, columns=columns
        ).read()
        stored_posts.createOrReplaceTempView(STORED_VIEW)
    return run_query(spark, statement)


def follow_sql(
    spark: SparkSession,
    statement: str,
    tagged_topic: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Run streaming SQL over the tagged_posts view, keeping its result up to date."""
    messages = open_topic(spark, tagged_topic).stream()
    return start_statement(messages, folder, statement, every).wait().read()


def repair_messages(spark: SparkSession, tagged_topic: str, target_topic: str) -> None:
    """Publish corrected versions of the invalid tagged messages that can be repaired."""
    open_topic(spark, target_topic).publish(
        mend_messages(open_topic(spark, tagged_topic).read())
    )


def merge(
    spark: SparkSession, tagged_topic: str, posts_folder: str, folder: str
) -> DataFrame:
    """Upsert the latest version of each post in the tagged topic into the posts table."""
    messages = open_topic(spark, tagged_topic).read()
    return merge_latest(messages, folder, PostsFolder(spark, posts_folder))


def repair_tags(spark: SparkSession, posts_folder: str) -> DataFrame:
    """Re-extract hashtags from all stored posts and update the rows that differ."""
    return repair_hashtags(PostsFolder(spark, posts_folder))


def repair_times(spark: SparkSession, posts_folder: str) -> DataFrame:
    """Backfill missing send times of stored posts from their Persian datetime."""
    return repair_send_times(PostsFolder(spark, posts_folder))


def restore(
    spark: SparkSession, archive: str, posts_folder: str, folder: str
) -> DataFrame:
    """Delete fragments of split records from the posts table and restore the corrupted posts."""
    records = Archive(spark, archive).read()
    return restore_posts(PostsFolder(spark, posts_folder), records, folder)


def widen(spark: SparkSession, raw_topic: str, posts_folder: str) -> DataFrame:
    """Add typed columns to the posts table for fields found only in the raw payloads."""
    return widen_posts(
        PostsFolder(spark, posts_folder), open_topic(spark, raw_topic).read()
    ).read()


def delete_user_posts(
    spark: SparkSession, data_dir: str, usernames: str, path: str
) -> DataFrame:
    """Copy a snapshot to a new folder, excluding posts by the listed users."""
    tables = {name: read_table(spark, data_dir, name) for name in STAGE_TABLES}
    return erase_senders(tables, spark.read.text(usernames), path)


def refresh_counts(
    spark: SparkSession,
    tagged_topic: str,
    posts: str,
    folder: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Incrementally update daily hashtag counts; the first run also counts the stored posts."""
    daily = DailyHashtagCounts(spark, folder)
    daily.build(open_posts_table(spark, posts, table=table, columns=columns).read())
    messages = open_topic(spark, tagged_topic).stream()
    start_foreach_batch(
        messages, lambda batch, _: daily.refresh(batch), folder
    ).awaitTermination()
    return daily.counts.read()


def compact_archive(
    spark: SparkSession, archive: str, folder: str, days: Sequence[date] | None = None
) -> None:
    """Compact the archive into Parquet files partitioned by Tehran date."""
    compact_records(Archive(spark, archive).read(), folder, days)


def export(
    spark: SparkSession,
    posts: str,
    path: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> None:
    """Export the posts table to a new folder as lossless TSV."""
    write_lossless(
        open_posts_table(spark, posts, table=table, columns=columns).read(), path
    )


def republish_posts(
    spark: SparkSession,
    posts: str,
    target_topic: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> None:
    """Publish every stored post as a tagged message."""
    stored_posts = open_posts_table(spark, posts, table=table, columns=columns).read()
    open_topic(spark, target_topic).publish(as_tagged_messages(stored_posts))


def index(
    spark: SparkSession,
    posts: str,
    path: str,
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = COLUMNS,
) -> None:
    """Rebuild the index of posts by hashtag."""
    stored_posts = open_posts_table(spark, posts, table=table, columns=columns).read()
    HashtagIndex(spark, path).rebuild(stored_posts)


def find(spark: SparkSession, hashtag: str, path: str) -> DataFrame:
    """Look up one hashtag in the index."""
    return HashtagIndex(spark, path).find(hashtag)


def read(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read a keyed table, such as the output of a stream running in another process."""
    return KeyedTable(
        spark, path, spark.read.parquet(path).drop(COMMIT_COLUMN).schema, keys
    ).read()


def superseded(spark: SparkSession, path: str) -> str:
    """List commit folders that new readers no longer need, for a retention policy to expire."""
    commits = CommitLog(spark, path).superseded_commits()
    return "\n".join(f"{path}/{commit.name}" for commit in commits)


def run(spark: SparkSession, job: str, data_dir: str) -> DataFrame:
    """Run a job on a snapshot folder; "postflow jobs" lists the available jobs."""
    return discover_snapshot_jobs()[job](spark, data_dir)
