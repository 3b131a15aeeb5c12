"""Committed consumer offsets for topic partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.ranking import last_per_key


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer's most recently committed ``next_offset`` per partition.

    After a rewind, this is not the highest committed offset.
    """
    keys = ["consumer_name", "topic_name", "log_partition"]
    return last_per_key(commits, keys, ["committed_at", "next_offset"]).drop(
        "committed_at"
    )


def is_pending() -> Column:
    """Return whether a consumer positioned at ``next_offset`` has yet to read the message."""
    return F.col("next_offset").isNull() | (F.col("log_offset") >= F.col("next_offset"))
