"""Remove duplicates caused by polling, retaining about one day of state.

A message is timely if it was logged within one day after it was sent. In log order, timely
messages never lag the latest event time by more than a day, so a one-day watermark evicts old
keys without dropping any timely message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_tehran_event_time,
)
from postflow.operators.messages import (
    parse_tagged,
    with_rejection_reason,
    rejection_reason,
)
from postflow.schemas import LOG_POSITION
from postflow.session import shuffle_partitions
from postflow.streaming.replay import replay
from postflow.streaming.runner import RunningJob, start_split_sink

MAX_DELAY_SECONDS = SECONDS_PER_DAY

# Add one second because Spark drops rows that fall exactly on the watermark.
INSTANT_WATERMARK = f"{MAX_DELAY_SECONDS + 1} seconds"

# A daylight saving time transition can add up to an hour to a day in wall-clock time.
WALL_CLOCK_WATERMARK = f"{MAX_DELAY_SECONDS + SECONDS_PER_HOUR + 1} seconds"


def timeliness_rejection_reason() -> Column:
    """Return a parsed message's rejection reason, or null if it is both valid and timely."""
    delay_micros = F.unix_micros("logged_at") - F.unix_micros("sent_at")
    return (
        rejection_reason()
        .when(delay_micros < 0, "too_early")
        .when(delay_micros > MAX_DELAY_SECONDS * MICROS_PER_SECOND, "too_late")
    )


def timely_posts(messages: DataFrame, *columns: str) -> DataFrame:
    """Return valid, timely messages parsed into ``post_id``, ``sent_at`` and ``columns``."""
    parsed = parse_tagged(messages, "post_id", "send_time", *columns)
    return parsed.filter(timeliness_rejection_reason().isNull())


def with_wall_clock_watermark(posts: DataFrame) -> DataFrame:
    """Add ``event_time`` in Tehran time, with a watermark that never drops timely posts."""
    timestamped = posts.withColumn("event_time", to_tehran_event_time("sent_at"))
    return timestamped.withWatermark("event_time", WALL_CLOCK_WATERMARK)


def deduplicate_salted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key and salt bucket. ``keys`` must include the watermark column.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be
    shuffled to one task. Salting by log position spreads them across tasks to avoid this skew.
    """
    salt = F.pmod(F.xxhash64(*LOG_POSITION), F.lit(shuffle_partitions(df.sparkSession)))
    return df.withColumn("_lane", salt).dropDuplicates([*keys, "_lane"]).drop("_lane")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, using a salted first pass to handle skew."""
    return deduplicate_salted(df, keys).dropDuplicates(list(keys))


def start_deduplication(
    messages: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Append one row per post ID and send time, rejecting invalid, early and late messages."""
    columns = ("post_id", "send_time", "content", "sender_username", "hashtags")
    validated = with_rejection_reason(
        parse_tagged(messages, *columns), timeliness_rejection_reason()
    )

    # Rejected messages pass through deduplication with unique keys, so the topic is read only once.
    is_rejected = F.col("reason").isNotNull()
    keyed = validated.withColumns(
        {
            "event_time": F.when(is_rejected, F.col("logged_at")).otherwise(
                F.col("sent_at")
            ),
            "refused_at": F.when(is_rejected, F.concat_ws(":", *LOG_POSITION)),
            "send_time": F.col("sent_at"),
        }
    ).withWatermark("event_time", INSTANT_WATERMARK)
    deduplicated = deduplicate_by_key(keyed, ["post_id", "event_time", "refused_at"])
    return start_split_sink(deduplicated, columns, folder, every)


def dedup_tagged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by polling from the tagged stream.

    Returns one timely record per post ID and send time.
    """
    return replay(spark, data_dir, ["tagged_messages"], start_deduplication)
