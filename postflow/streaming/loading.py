"""Load the tagged topic directly into the posts table, bypassing the archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.messages import (
    filter_accepted,
    as_stored_posts,
    parse_tagged,
    with_rejection_reason,
    rejection_reason,
)
from postflow.operators.ranking import first_per_key
from postflow.schemas import LOG_ORDER, TAGGED_FIELDS
from postflow.sources.commits import CommitMode
from postflow.sources.posts_table import PostsTable
from postflow.sources.snapshots import copy_posts_table
from postflow.streaming.replay import replay
from postflow.streaming.runner import (
    RunningJob,
    rejected_messages_table,
    start_foreach_batch,
)


def start_loading(
    messages: DataFrame, folder: str, table: PostsTable, every: str | None = None
) -> RunningJob:
    """Insert the first valid message for each post ID that is not already in the table.

    Rows are deduplicated against the target table, so replaying a batch is idempotent.
    """
    rejected_table = rejected_messages_table(messages.sparkSession, folder)

    def write_batch(batch: DataFrame, _: str) -> None:
        earliest_posts = first_per_key(
            as_stored_posts(filter_accepted(batch)), ["post_id"], LOG_ORDER
        )
        table.insert_new(earliest_posts.select(*TAGGED_FIELDS))

    validated = with_rejection_reason(
        parse_tagged(messages), rejection_reason().otherwise(table.unfit_reason())
    )
    query = start_foreach_batch(validated, write_batch, folder, every, rejected_table)
    return RunningJob(query, table.read, rejected_table.read)


def load_tagged_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new posts as they arrive, without waiting for a batch load from the archive.

    Runs against a copy of the posts table and returns the inserted rows.
    """
    table = copy_posts_table(spark, data_dir)
    initial_commit_count = len(table.commits())
    replay(spark, data_dir, ["tagged_messages"], partial(start_loading, table=table))
    new_commits = table.commits()[initial_commit_count:]
    return table.read_commits(
        [commit for commit in new_commits if commit.effect is CommitMode.ADDS]
    )
