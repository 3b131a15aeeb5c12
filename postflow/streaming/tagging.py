"""Stage 2: drop the raw payload, extract hashtags and publish messages to the tagged topic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.joins import broadcast_if_small
from postflow.operators.messages import filter_accepted, parse_tagged, tag_messages
from postflow.operators.offsets import is_pending, latest_commits
from postflow.schemas import CONSUMER_OFFSET_SCHEMA, LOG_POSITION, TAGGED_FIELDS
from postflow.session import materialize, work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table, stream_table
from postflow.sources.topics import FolderTopic, Topic
from postflow.streaming.runner import (
    RunningJob,
    rejected_messages_table,
    start_foreach_batch,
)

# Names of the tagger and its source topic in the consumer offsets log.
CONSUMER_NAME = "tagger"
TOPIC_NAME = "raw_messages"


def tagger_offsets_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the table of consumer offsets that a tagger has committed since taking over."""
    return FolderTable(spark, f"{folder}/positions", CONSUMER_OFFSET_SCHEMA)


def start_tagging(
    raw: DataFrame,
    folder: str,
    topic: Topic,
    every: str | None = None,
    after_batch: Callable[[DataFrame, str], None] | None = None,
) -> RunningJob:
    """Tag and publish raw messages, routing any that cannot be tagged to the dead-letter table."""
    rejected_table = rejected_messages_table(raw.sparkSession, folder)

    def publish_batch(messages: DataFrame, token: str) -> None:
        topic.publish(filter_accepted(messages), token)
        if after_batch:
            after_batch(messages, token)

    query = start_foreach_batch(
        tag_messages(raw), publish_batch, folder, every, rejected_table
    )
    return RunningJob(query, topic.read, rejected_table.read)


def take_over_tagging(
    raw: DataFrame,
    folder: str,
    topic: Topic,
    commits: DataFrame,
    every: str | None = None,
) -> RunningJob:
    """Resume each partition from a previous tagger's ``commits``, committing offsets per batch."""
    start_offsets = get_resume_offsets(commits)
    offsets_table = tagger_offsets_table(raw.sparkSession, folder)
    backlog = raw.join(
        broadcast_if_small(start_offsets), "log_partition", "left"
    ).filter(is_pending())

    def commit_offsets(messages: DataFrame, token: str) -> None:
        offsets_table.replace(
            _compute_next_offsets(messages, start_offsets, offsets_table.read()), token
        )

    return start_tagging(backlog, folder, topic, every, commit_offsets)


def get_resume_offsets(commits: DataFrame) -> DataFrame:
    """Return the tagger's latest ``next_offset`` per partition, even if it is not in the log."""
    is_tagger_commit = (F.col("consumer_name") == CONSUMER_NAME) & (
        F.col("topic_name") == TOPIC_NAME
    )
    return materialize(
        latest_commits(commits.filter(is_tagger_commit)).select(
            "log_partition", "next_offset"
        )
    )


def tag_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw messages with hashtags so that downstream consumers need not parse the text.

    Returns the decoded published messages with their source log positions. Duplicates are kept.
    """
    return _run_tagger(spark, data_dir, start_tagging, *TAGGED_FIELDS)


def resume_tagging_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume tagging from a stopped tagger's committed offsets to avoid reprocessing messages.

    Returns the post ID, hashtags and source log position of each published message.
    """
    start_job = partial(
        take_over_tagging, commits=read_table(spark, data_dir, "consumer_offsets")
    )
    return _run_tagger(spark, data_dir, start_job, "post_id", "hashtags")


def _run_tagger(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., RunningJob],
    *columns: str,
) -> DataFrame:
    folder = work_folder(spark, "tagging")
    raw = stream_table(spark, data_dir, "raw_messages")
    published = (
        start_job(raw, folder, FolderTopic(spark, f"{folder}/topic")).wait().read()
    )
    return parse_tagged(published, *columns).select(*LOG_POSITION, *columns)


def _compute_next_offsets(
    messages: DataFrame, start_offsets: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return each partition's next offset, even if it has no messages in this or any batch."""
    batch_offsets = messages.select(
        "log_partition", (F.col("log_offset") + 1).alias("next_offset")
    )
    return (
        batch_offsets.unionByName(start_offsets)
        .unionByName(committed_offsets.select(*batch_offsets.columns))
        .groupBy("log_partition")
        .agg(F.max("next_offset").alias("next_offset"))
        .withColumns(
            {
                "consumer_name": F.lit(CONSUMER_NAME),
                "topic_name": F.lit(TOPIC_NAME),
                "committed_at": F.current_timestamp(),
            }
        )
    )
