"""Pipeline monitoring: offset gaps, consumer lag, late messages and feed polling health."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import to_utc_date, truncate_to_utc_hour
from postflow.functions.json_values import parse_json_string, member
from postflow.operators.feed import parse_pages
from postflow.operators.joins import lookup
from postflow.operators.messages import parse_tagged
from postflow.operators.offsets import is_pending, latest_commits
from postflow.operators.posts import count_posts, filter_not_null
from postflow.operators.ranking import first_per_key
from postflow.operators.sequences import with_preceding_max, with_previous
from postflow.schemas import LOG_ORDER
from postflow.session import materialize
from postflow.sources.snapshots import read_table

TOPIC_NAMES = ("raw_messages", "tagged_messages")
TOPIC_PARTITION_KEYS = ("topic_name", "log_partition")
ALLOWED_LATENESS_SECONDS = 600
OFFSET_BLOCK_BITS = 8


def log_entries(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the topics, keeping only each message's topic name, log position and log time."""
    return reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("topic_name"), *LOG_ORDER)
            for name, df in topics.items()
        ],
    )


def find_offset_gaps(entries: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    ranges = _contiguous_offset_ranges(entries)
    lagged = with_previous(
        ranges, TOPIC_PARTITION_KEYS, ["first"], "last", "last_logged_at"
    )
    first_missing = F.col("previous.last") + 1
    return lagged.filter(F.col("first") > first_missing).select(
        *TOPIC_PARTITION_KEYS,
        first_missing.alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - first_missing).alias("missing_count"),
        F.col("previous.last_logged_at").alias("logged_before"),
        F.col("first_logged_at").alias("logged_after"),
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost messages that the streaming queries silently skip.

    Returns one row per offset gap within a partition, across both topics.
    """
    return find_offset_gaps(_snapshot_entries(spark, data_dir))


def measure_consumer_lag(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Count unconsumed messages for each consumer and each partition of its topic."""
    offsets = materialize(latest_commits(commits))
    consumers = offsets.select("consumer_name", "topic_name").distinct()
    partitions = entries.select(*TOPIC_PARTITION_KEYS).distinct()
    keys = ["consumer_name", *TOPIC_PARTITION_KEYS]
    assignments = materialize(
        consumers.join(partitions, "topic_name").join(offsets, keys, "left")
    )
    return (
        lookup(entries, assignments, TOPIC_PARTITION_KEYS)
        .groupBy(*keys, "next_offset")
        .agg(
            (F.max("log_offset") + 1).alias("end_offset"),
            F.count_if(is_pending()).alias("pending_messages"),
            F.min(F.when(is_pending(), F.col("logged_at"))).alias("oldest_pending_at"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag as the pending message count and the oldest pending log time.

    Returns one row per consumer and partition. With no committed offset, all messages are pending.
    """
    commits = read_table(spark, data_dir, "consumer_offsets")
    return measure_consumer_lag(_snapshot_entries(spark, data_dir), commits)


def measure_lateness(
    messages: DataFrame, allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count messages per UTC day that exceed the allowed lateness.

    Lateness is measured against the latest send time seen so far. Dropping a late duplicate is
    harmless, so late first deliveries are also counted separately.
    """
    events = filter_not_null(
        parse_tagged(messages, "post_id", "send_time"), "sent_at"
    ).select("post_id", F.unix_seconds("sent_at").alias("sent"), *LOG_ORDER)
    lateness = F.greatest(F.col("newest") - F.col("sent"), F.lit(0))
    is_late = lateness > allowed_lateness_seconds
    daily_post_stats = (
        with_preceding_max(events, [], LOG_ORDER, F.col("sent"), "newest")
        .groupBy("post_id", to_utc_date("logged_at").alias("log_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_late).alias("late_messages"),
            F.min_by(is_late, F.struct(*LOG_ORDER)).alias("begins_late"),
            F.max(lateness).alias("lateness"),
        )
    )
    is_first_day = F.col("log_day") == F.min("log_day").over(
        Window.partitionBy("post_id")
    )
    is_first_delivery_late = (
        is_first_day & F.col("begins_late") & (F.col("post_id") != "")
    )
    return (
        daily_post_stats.withColumn("first_copy_late", is_first_delivery_late)
        .groupBy("log_day")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("late_messages").alias("late_messages"),
            F.count_if("first_copy_late").alias("late_first_copies"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many messages a ten-minute watermark would drop if enabled.

    Returns one row per UTC log date.
    """
    return measure_lateness(read_table(spark, data_dir, "tagged_messages"))


def summarise_polls(pages: DataFrame) -> DataFrame:
    """Count polls per UTC hour that failed, returned no new posts, or may have missed posts."""
    item_ids = F.transform("items", lambda item: parse_json_string(member(item, "id")))
    polls = materialize(
        parse_pages(pages).select(
            "fetch_id",
            "fetched_at",
            F.array_distinct(F.array_compact(item_ids)).alias("ids"),
        )
    )
    occurrences = polls.select(
        "fetch_id", "fetched_at", F.explode("ids").alias("post_id")
    )
    first_occurrences = first_per_key(
        occurrences, ["post_id"], ["fetched_at", "fetch_id"]
    )
    is_successful = F.col("is_good")
    seen_count = F.col("seen")
    new_count = F.col("new")
    return (
        polls.withColumns(
            {"is_good": F.col("ids").isNotNull(), "seen": F.array_size("ids")}
        )
        .join(
            count_posts(first_occurrences, "fetch_id", name="new"), "fetch_id", "left"
        )
        .fillna(0, ["seen", "new"])
        .groupBy(truncate_to_utc_hour("fetched_at").alias("fetch_hour"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(~is_successful).alias("failed_polls"),
            F.sum(seen_count).alias("ids_seen"),
            F.sum(new_count).alias("new_ids"),
            F.count_if(is_successful & (new_count == 0)).alias("idle_polls"),
            F.count_if((seen_count > 0) & (new_count == seen_count)).alias(
                "all_new_polls"
            ),
        )
    )


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether feed polling is too frequent, too infrequent or failing.

    Returns one row per UTC hour. A poll that returns only new posts may have missed others.
    """
    return summarise_polls(read_table(spark, data_dir, "feed_pages"))


def _contiguous_offset_ranges(entries: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offsets of contiguous ranges, with their log times.

    Gaps are rare, so most offset blocks are aggregated into a single range before any shuffle.
    Only blocks that contain a gap produce one range per message.
    """
    entries = entries.withColumn("block", F.shiftright("log_offset", OFFSET_BLOCK_BITS))
    keys = [*TOPIC_PARTITION_KEYS, "block"]
    blocks = materialize(
        entries.groupBy(*keys).agg(
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            F.min_by("logged_at", "log_offset").alias("first_logged_at"),
            F.max_by("logged_at", "log_offset").alias("last_logged_at"),
            (F.count("*") <= F.max("log_offset") - F.min("log_offset")).alias(
                "has_hole"
            ),
        )
    )
    singleton_ranges = lookup(
        entries, blocks.filter("has_hole").select(*keys), keys, "left_semi"
    )
    singleton_ranges = singleton_ranges.select(
        *keys,
        *[F.col("log_offset").alias(bound) for bound in ("first", "last")],
        *[
            F.col("logged_at").alias(f"{bound}_logged_at")
            for bound in ("first", "last")
        ],
    )
    return (
        blocks.filter(~F.col("has_hole")).drop("has_hole").unionByName(singleton_ranges)
    )


def _snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    topics = {
        name: read_table(spark, data_dir, name).select(*LOG_ORDER)
        for name in TOPIC_NAMES
    }
    return log_entries(topics)
