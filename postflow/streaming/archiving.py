"""Stage 3: append tagged messages to the archive, exactly once across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import join_tags
from postflow.operators.messages import (
    filter_accepted,
    parse_tagged,
    with_rejection_reason,
)
from postflow.schemas import LOG_ORDER, TAGGED_FIELDS
from postflow.session import work_folder
from postflow.sources.archive import Archive
from postflow.sources.snapshots import stream_table
from postflow.streaming.runner import (
    RunningJob,
    rejected_messages_table,
    start_foreach_batch,
)


def start_archiving(
    messages: DataFrame,
    folder: str,
    archive: Archive,
    every: str | None = None,
    in_log_order: bool = False,
) -> RunningJob:
    """Archive every message that is a JSON object, including duplicates, and reject the rest.

    All tasks write in parallel. ``in_log_order`` adds a sort per batch so that a post's first
    occurrence in the archive, which is the one the loader keeps, is also its first in the topic.
    """
    rejected_table = rejected_messages_table(messages.sparkSession, folder)
    parsed = parse_tagged(messages).withColumn("hashtags", join_tags("hashtags"))
    validated = with_rejection_reason(parsed, F.when(~F.col("readable"), "corrupt"))

    def write_batch(batch: DataFrame, token: str) -> None:
        records = filter_accepted(batch)
        archive.append(records.orderBy(*LOG_ORDER) if in_log_order else records, token)

    query = start_foreach_batch(validated, write_batch, folder, every, rejected_table)
    return RunningJob(
        query, lambda: archive.read().select(*TAGGED_FIELDS), rejected_table.read
    )


def archive_tagged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tagged topic as TSV files to preserve messages beyond its retention period.

    Returns the committed records: one per parseable message, with all fields as strings.
    """
    folder = work_folder(spark, "archiving")
    messages = stream_table(spark, data_dir, "tagged_messages")
    return (
        start_archiving(messages, folder, Archive(spark, f"{folder}/archive"))
        .wait()
        .read()
    )
