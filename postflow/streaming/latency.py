"""Measure tagging latency by matching raw messages to tagged messages.

A stream-stream join would produce every raw/tagged pair for a key in a single task. Instead, this
job sorts both topics into one sequence per key and matches each raw message to the next tagged
one (a forward as-of join). Only messages that can still match are retained between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import MICROS_PER_SECOND
from postflow.operators.posts import filter_not_null
from postflow.operators.sequences import with_preceding_max
from postflow.schemas import LOG_POSITION
from postflow.session import materialize
from postflow.sources.commits import FolderTable
from postflow.streaming.replay import replay
from postflow.streaming.runner import RunningJob, start_foreach_batch

TIMEOUT_MICROS = 600 * MICROS_PER_SECOND

LATENCY_SCHEMA = "log_partition bigint, log_offset bigint, tagged_at timestamp, latency_micros bigint"
MESSAGE_EVENT_SCHEMA = "msg_key binary, log_partition bigint, log_offset bigint, micros bigint, is_raw boolean"


def pending_messages_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the state table of unmatched raw messages and tagged messages that can still match."""
    return FolderTable(spark, f"{folder}/waiting", MESSAGE_EVENT_SCHEMA)


def start_tagging_latency(
    raw: DataFrame, tagged: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Record when each raw message's key was next tagged, subject to a ten-minute timeout.

    Each topic must arrive in log order, but either may lag the other. Pending messages appear in
    the job's result with a null latency.
    """
    spark = raw.sparkSession
    result_table = FolderTable(spark, f"{folder}/result", LATENCY_SCHEMA)
    pending_table = pending_messages_table(spark, folder)
    is_raw, micros = F.col("is_raw"), F.col("micros")

    def write_batch(batch: DataFrame, token: str) -> None:
        matched = materialize(with_latency(batch.unionByName(pending_table.read())))
        max_raw_micros, max_tagged_micros = matched.agg(
            F.max(F.when(is_raw, micros)), F.max(F.when(~is_raw, micros))
        ).first()
        timed_out = F.lit(max_tagged_micros) >= micros + TIMEOUT_MICROS
        is_resolved = F.when(
            is_raw, F.col("latency_micros").isNotNull() | timed_out
        ).otherwise(F.lit(max_raw_micros) > micros)
        is_resolved = F.coalesce(is_resolved, F.lit(False))
        result_table.append(_select_latencies(matched.filter(is_resolved)), token)
        pending_table.replace(matched.filter(~is_resolved), token)

    def read_result() -> DataFrame:
        unmatched = pending_table.read().withColumn(
            "latency_micros", F.lit(None).cast("bigint")
        )
        return result_table.read().unionByName(_select_latencies(unmatched))

    events = _to_message_events(raw, True).unionByName(
        _to_message_events(filter_not_null(tagged, "msg_key"), False)
    )
    return RunningJob(
        start_foreach_batch(events, write_batch, folder, every), read_result
    )


def with_latency(events: DataFrame) -> DataFrame:
    """Add ``latency_micros``: the time to the key's next tagged message, if under the timeout."""
    # Negate timestamps to reverse the order, making the next tagged message the preceding maximum.
    reversed_events = events.withColumn("rewound", -F.col("micros"))
    order_by = ["rewound", "is_raw", *LOG_POSITION]
    tagged_time = F.when(~F.col("is_raw"), F.col("rewound"))
    matched = with_preceding_max(
        reversed_events, ["msg_key"], order_by, tagged_time, "answer"
    )
    latency = F.col("rewound") - F.col("answer")
    return matched.select(
        *events.columns,
        F.when(latency < TIMEOUT_MICROS, latency).alias("latency_micros"),
    )


def tagging_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the tagging stage for latency and dropped messages.

    Returns one row per raw message. The tagging timestamp and latency are null unless the message
    was tagged within ten minutes.
    """
    return replay(
        spark, data_dir, ["raw_messages", "tagged_messages"], start_tagging_latency
    )


def _to_message_events(messages: DataFrame, is_raw: bool) -> DataFrame:
    return messages.select(
        "msg_key",
        *LOG_POSITION,
        F.unix_micros("logged_at").alias("micros"),
        F.lit(is_raw).alias("is_raw"),
    )


def _select_latencies(matched: DataFrame) -> DataFrame:
    tagged_at = F.timestamp_micros(F.col("micros") + F.col("latency_micros"))
    return matched.filter("is_raw").select(
        *LOG_POSITION, tagged_at.alias("tagged_at"), "latency_micros"
    )
