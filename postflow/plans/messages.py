"""Batch views of the topics: timestamps, leaderboards, deduplicated posts, edits and payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import to_tehran_event_time, to_utc_date
from postflow.functions.json_values import json_type
from postflow.operators.counts import (
    ACTIVITY_LEADERBOARD_SIZE,
    LEADERBOARD_YEAR,
    HASHTAG_LEADERBOARD_SIZE,
    MIN_USES,
    activity_leaderboard_order,
    count_hashtag_windows,
    count_user_activity,
    hashtag_leaderboard_order,
    sliding_window,
    timed_posts,
    with_post_times,
)
from postflow.operators.messages import parse_payloads, parse_tagged
from postflow.operators.posts import filter_not_null
from postflow.operators.ranking import first_per_key, top_rows
from postflow.operators.sequences import runs
from postflow.schemas import LOG_ORDER, LOG_POSITION
from postflow.session import materialize, work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table


def derive_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the send time, Tehran time and Persian date of each tagged message.

    Returns one row per message, with nulls for values that cannot be parsed.
    """
    messages = read_table(spark, data_dir, "tagged_messages")
    parsed = parse_tagged(messages, "post_id", "send_time", "send_time_persian")
    return with_post_times(parsed).select(
        *LOG_POSITION,
        F.make_valid_utf8(F.col("msg_key").cast("string")).alias("msg_key"),
        "post_id",
        F.col("sent_at").alias("send_time"),
        "tehran_time",
        "persian_year",
        "persian_month",
        "persian_day",
    )


def hashtag_window_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hashtag leaderboard in batch mode from a topic snapshot.

    Returns the top twenty rows, ranked by latest window and then by highest usage count.
    """
    posts = timed_posts(read_table(spark, data_dir, "tagged_messages"), "hashtags")
    return top_rows(
        count_hashtag_windows(posts),
        hashtag_leaderboard_order(),
        HASHTAG_LEADERBOARD_SIZE,
    )


def user_activity_top10(
    spark: SparkSession, data_dir: str, year: str = LEADERBOARD_YEAR
) -> DataFrame:
    """Compute the activity leaderboard in batch mode from a topic snapshot.

    Returns the top ten (sender, day) pairs of a Persian year, ranked by message count.
    """
    activity = count_user_activity(read_table(spark, data_dir, "tagged_messages"), year)
    return top_rows(activity, activity_leaderboard_order(), ACTIVITY_LEADERBOARD_SIZE)


def measure_duplicate_inflation(messages: DataFrame) -> DataFrame:
    """Count hashtag leaderboard rows per Tehran day, and those that qualify only via duplicates.

    ``uses`` sums the reported counts and ``posts`` sums the counts deduplicated by id. A message
    without an id cannot be deduplicated, so it counts as a distinct post.
    """
    parsed = filter_not_null(
        parse_tagged(messages, "post_id", "send_time", "hashtags"), "sent_at"
    )
    fallback_key = F.when(F.col("post_id").isNull(), F.struct(*LOG_POSITION))
    tag_occurrences = parsed.select(
        to_tehran_event_time("sent_at").alias("event_time"),
        F.struct("post_id", fallback_key).alias("post"),
        F.explode(F.array_compact("hashtags")).alias("hashtag"),
    )
    return (
        tag_occurrences.groupBy(sliding_window(), "hashtag")
        .agg(F.count("*").alias("uses"), F.count_distinct("post").alias("posts"))
        .filter(F.col("uses") >= MIN_USES)
        .groupBy(to_utc_date("window.start").alias("window_day"))
        .agg(
            F.count("*").alias("board_lines"),
            F.count_if(F.col("posts") < MIN_USES).alias("inflated_lines"),
            F.sum("uses").alias("uses"),
            F.sum("posts").alias("posts"),
        )
    )


def hashtag_board_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate posts inflate the hashtag leaderboard.

    Returns one row per Tehran day on which a leaderboard window starts.
    """
    return measure_duplicate_inflation(read_table(spark, data_dir, "tagged_messages"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Return each post's first delivery, with its delivery count and first and last log times."""
    columns = ("post_id", "content", "send_time", "sender_username", "hashtags")
    deliveries = (
        parse_tagged(messages, *columns)
        .filter(F.col("post_id") != "")
        .withColumn("send_time", F.col("sent_at"))
        .select(*columns, *LOG_ORDER)
    )
    return first_per_key(
        deliveries,
        ["post_id"],
        LOG_ORDER,
        F.count("*").alias("copies"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    ).drop(*LOG_ORDER)


def dedup_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts in the tagged topic and count how often polling delivered each one.

    Returns one row per post id, with the fields of its first message in log order.
    """
    return first_deliveries(read_table(spark, data_dir, "tagged_messages"))


def content_versions(messages: DataFrame) -> DataFrame:
    """Return each post's content versions. Reverting to earlier content creates a new version."""
    parsed = filter_not_null(parse_tagged(messages, "post_id", "content"), "content")
    deliveries = parsed.filter(F.col("post_id") != "").select(
        "post_id", "content", *LOG_ORDER
    )
    return runs(deliveries, ["post_id"], LOG_ORDER, "content").select(
        "post_id",
        F.col("run_no").cast("int").alias("version_no"),
        "content",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("run_rows").alias("copies"),
    )


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of post content.

    Writes and returns a table with one row per post version, including its validity interval.
    """
    versions = content_versions(read_table(spark, data_dir, "tagged_messages"))
    history = FolderTable(spark, work_folder(spark, "edit-history"), versions.schema)
    history.replace(versions)
    return history.read()


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count raw payloads by field name and JSON type, with first and last log times."""
    fields = parse_payloads(messages).select(
        "logged_at", F.posexplode_outer("payload").alias("place", "field_name", "value")
    )
    # Every payload, even an empty one, has exactly one first row, so one pass also gives the total.
    field_stats = materialize(
        fields.groupBy("field_name", json_type(F.col("value")).alias("json_type")).agg(
            F.count("*").alias("messages"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("payloads_begun"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    total_payloads = field_stats.agg(F.sum("payloads_begun")).scalar()
    return filter_not_null(field_stats, "field_name").select(
        "field_name",
        "json_type",
        "messages",
        (F.col("messages") / total_payloads).alias("share"),
        "first_logged_at",
        "last_logged_at",
    )


def raw_payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw payloads to detect schema drift in the feed: added, dropped or retyped fields.

    Returns one row per top-level field name and JSON type.
    """
    return profile_payload_fields(read_table(spark, data_dir, "raw_messages"))
