"""Split the tagged topic into valid posts and quarantined messages with their raw payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import null_if_empty
from postflow.operators.messages import (
    message_validation_error,
    parse_tagged,
    with_rejection_reason,
)
from postflow.schemas import LOG_ORDER, LOG_POSITION, TAGGED_FIELDS
from postflow.session import work_folder
from postflow.sources.snapshots import stream_table
from postflow.streaming.runner import RunningJob, start_split_sink


def start_quarantine(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Route each message to exactly one output: parsed if valid, or quarantined unmodified."""
    validated = with_rejection_reason(
        parse_tagged(messages), message_validation_error()
    )
    typed = validated.withColumn("send_time", F.col("sent_at"))
    return start_split_sink(typed, [*LOG_ORDER, *TAGGED_FIELDS], folder, every)


def quarantine_tagged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolate invalid messages from consumers, preserving them for repair and replay.

    Returns one row per invalid message, with its first validation error.
    """
    messages = stream_table(spark, data_dir, "tagged_messages")
    rejected = (
        start_quarantine(messages, work_folder(spark, "quarantine"))
        .wait()
        .read_rejected()
    )
    return rejected.select(
        *LOG_POSITION,
        "reason",
        null_if_empty("post_id").alias("post_id"),
        F.octet_length("msg_value").cast("bigint").alias("value_bytes"),
    )
