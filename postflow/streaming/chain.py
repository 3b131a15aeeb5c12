"""Orchestration of the end-to-end pipeline and of a topic's concurrent consumers."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.plans.archive import LoadReport, load_new_commits
from postflow.session import work_folder
from postflow.sources.archive import Archive
from postflow.sources.posts_table import PostsTable, open_posts_table
from postflow.sources.snapshots import stream_table
from postflow.sources.topics import FolderTopic, Topic
from postflow.streaming.archiving import start_archiving
from postflow.streaming.counters import (
    start_hashtag_counts,
    start_post_type_counts,
    start_user_activity,
)
from postflow.streaming.ingestion import start_ingestion
from postflow.streaming.replay import replay_in_slices
from postflow.streaming.runner import RunningJob
from postflow.streaming.tagging import start_tagging

# Consumer name -> output column holding its message or hashtag count.
COUNT_COLUMNS = {
    "hashtag_windows": "use_count",
    "user_activity": "activity_count",
    "post_types": "type_count",
}


def run_chain(
    pages: DataFrame,
    folder: str,
    raw_topic: Topic,
    tagged_topic: Topic,
    archive: Archive,
    table: PostsTable,
) -> LoadReport:
    """Process all new pages through both topics and the archive into the posts table.

    Each stage stores its own checkpoint and rejected records under ``folder``. An interrupted run
    resumes from the stage where it stopped. A run with no new pages is a no-op.
    """
    start_ingestion(pages, f"{folder}/ingestion", raw_topic).wait()
    start_tagging(raw_topic.stream(), f"{folder}/tagging", tagged_topic).wait()
    start_archiving(
        tagged_topic.stream(), f"{folder}/archiving", archive, in_log_order=True
    ).wait()
    return load_new_commits(archive, f"{folder}/loading", table)


def topic_consumers(
    messages: DataFrame, folder: str, archive: Archive, every: str | None = None
) -> dict[str, Callable[[], RunningJob]]:
    """Return start functions for the archive writer and streaming counters, keyed by output name.

    The consumers share only the topic, so each can be stopped and restarted independently.
    """
    start_fns = {
        "archive": partial(start_archiving, archive=archive),
        "hashtag_windows": start_hashtag_counts,
        "user_activity": start_user_activity,
        "post_types": start_post_type_counts,
    }
    return {
        name: partial(start_job, messages, f"{folder}/{name}", every=every)
        for name, start_job in start_fns.items()
    }


def start_consumers(
    messages: DataFrame, folder: str, archive: Archive, every: str | None = None
) -> dict[str, RunningJob]:
    """Start all ``topic_consumers`` as concurrent queries."""
    start_fns = topic_consumers(messages, folder, archive, every)
    return {name: start_job() for name, start_job in start_fns.items()}


def wait_for_all(jobs: Iterable[RunningJob]) -> None:
    """Wait for all jobs to terminate. A failure is raised only after the other jobs finish."""
    first_job, *remaining_jobs = jobs
    try:
        first_job.wait()
    finally:
        if remaining_jobs:
            wait_for_all(remaining_jobs)


def measure_outputs(jobs: dict[str, RunningJob]) -> DataFrame:
    """Return each consumer's output row count and total messages or hashtag occurrences."""
    metrics = [
        job.read().agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(COUNT_COLUMNS.get(name, F.lit(1))), F.lit(0)).alias(
                "total"
            ),
        )
        for name, job in jobs.items()
    ]
    return reduce(DataFrame.unionByName, metrics)


def feed_to_table_end_to_end(
    spark: SparkSession, data_dir: str, posts: str | None = None
) -> DataFrame:
    """Run the full pipeline from feed pages into an empty posts table.

    ``posts`` is the table's JDBC URL or directory and defaults to a new directory. Returns the
    table's contents: the earliest accepted record for each post.
    """
    folder = work_folder(spark, "chain")
    table = open_posts_table(spark, posts or f"{folder}/posts")
    process_slice = partial(
        run_chain,
        folder=folder,
        raw_topic=FolderTopic(spark, f"{folder}/raw"),
        tagged_topic=FolderTopic(spark, f"{folder}/tagged"),
        archive=Archive(spark, f"{folder}/archive"),
        table=table,
    )
    replay_in_slices(spark, data_dir, ["feed_pages"], "fetched_at", process_slice)
    return table.read()


def run_topic_consumers_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four tagged-topic consumers concurrently and report totals for reconciliation.

    Returns one row per output, with its row count and total messages or hashtag occurrences.
    """
    folder = work_folder(spark, "consumers")
    messages = stream_table(spark, data_dir, "tagged_messages")
    jobs = start_consumers(messages, folder, Archive(spark, f"{folder}/archive-files"))
    wait_for_all(jobs.values())
    return measure_outputs(jobs)
