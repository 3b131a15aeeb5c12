"""Per-sender reports: activity profiles and display name history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import MICROS_PER_SECOND, tehran_day
from postflow.functions.text import has_tags
from postflow.operators.posts import count_posts, filter_not_null, sender_tag_counts
from postflow.operators.ranking import most_frequent
from postflow.operators.sequences import runs, with_previous
from postflow.sources.snapshots import read_table


def posting_gaps(posts: DataFrame) -> DataFrame:
    """Count occurrences (``gaps``) of each interval (``gap_micros``) between a sender's posts.

    Gaps between a sender's consecutive posts sum to at most the time span of the data, so the
    number of distinct gaps is bounded by the square root of that span, regardless of post count.
    """
    timestamped = filter_not_null(posts, "sender_username", "send_time")
    timestamp_counts = count_posts(
        timestamped, "sender_username", F.unix_micros("send_time").alias("micros")
    )
    gap_since_previous = F.struct(
        (F.col("micros") - F.col("previous.micros")).alias("gap_micros"),
        F.lit(1).cast("bigint").alias("gaps"),
    )
    zero_gaps = F.struct(
        F.lit(0).cast("bigint").alias("gap_micros"), (F.col("posts") - 1).alias("gaps")
    )
    return (
        with_previous(timestamp_counts, ["sender_username"], ["micros"])
        .select("sender_username", F.inline(F.array(gap_since_previous, zero_gaps)))
        .filter(F.col("gap_micros").isNotNull() & (F.col("gaps") > 0))
        .groupBy("sender_username", "gap_micros")
        .agg(F.sum("gaps").alias("gaps"))
    )


def profile_senders(posts: DataFrame) -> DataFrame:
    """Compute each sender's post counts, active days, top tag and exact median posting gap."""
    post_stats = (
        filter_not_null(posts, "sender_username")
        .groupBy("sender_username")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(has_tags("hashtags")).alias("tagged_posts"),
            F.min("send_time").alias("first_post_at"),
            F.max("send_time").alias("last_post_at"),
            F.count_distinct(tehran_day("send_time")).alias("active_days"),
        )
    )
    tag_stats = (
        sender_tag_counts(posts)
        .groupBy("sender_username")
        .agg(
            F.count("*").alias("tags"),
            most_frequent("hashtag", "posts").alias("top_hashtag"),
        )
    )
    median = F.percentile("gap_micros", 0.5, F.col("gaps")) / MICROS_PER_SECOND
    gap_stats = (
        posting_gaps(posts)
        .groupBy("sender_username")
        .agg(median.alias("median_gap_seconds"))
    )
    return (
        post_stats.join(tag_stats, "sender_username", "left")
        .join(gap_stats, "sender_username", "left")
        .select(
            "sender_username",
            "posts",
            "tagged_posts",
            F.coalesce("tags", F.lit(0)).alias("distinct_hashtags"),
            "top_hashtag",
            "first_post_at",
            "last_post_at",
            "active_days",
            "median_gap_seconds",
        )
    )


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sender by post volume, posting frequency and hashtag usage.

    Returns one row per username. Time-based metrics exclude posts without a send time.
    """
    return profile_senders(read_table(spark, data_dir, "stored_posts"))


def display_name_periods(posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of display names; reusing an old name starts a new period."""
    required_columns = ("sender_username", "sender_name", "send_time")
    valid_posts = filter_not_null(posts, *required_columns).select(
        *required_columns, "post_id"
    )
    return runs(
        valid_posts, ["sender_username"], ["send_time", "post_id"], "sender_name"
    ).select(
        "sender_username",
        F.col("run_no").cast("int").alias("period_no"),
        "sender_name",
        "valid_from",
        "valid_to",
        F.col("run_rows").alias("posts"),
    )


def sender_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track display name changes, so that an old name can be traced to its account.

    Returns one row per sender and period; ``valid_to`` is null for the current period.
    """
    return display_name_periods(read_table(spark, data_dir, "stored_posts"))
