"""Data quality: rejected feed items, posts table validation and cross-stage reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import PERSIAN_DATETIME_PATTERN, persian_clock
from postflow.functions.json_values import member
from postflow.functions.text import distinct_tags, is_full_match, trim_controls
from postflow.operators.feed import REJECTED_ITEM_SCHEMA, parse_pages, screen_items
from postflow.operators.messages import (
    filter_accepted,
    mend_messages,
    parse_tagged,
    rejected,
)
from postflow.operators.parsing import with_pushdown_barrier
from postflow.operators.posts import filter_not_null
from postflow.schemas import LOG_POSITION, TAGGED_FIELDS
from postflow.session import work_folder
from postflow.sources.archive import data_files, records_in
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table
from postflow.sources.topics import FolderTopic


def quarantine_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed items and pages that ingestion rejects.

    Writes the rejected text to a table and returns one row per rejection. Page-level rejections
    have item index -1.
    """
    quarantine = FolderTable(
        spark, work_folder(spark, "feed-quarantine"), REJECTED_ITEM_SCHEMA
    )
    quarantine.append(rejected(screen_items(read_table(spark, data_dir, "feed_pages"))))
    return quarantine.read().drop("fetched_at", "refused_text")


def repair_tagged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid tagged messages that are recoverable from their own fields.

    Publishes the repaired messages and returns their log position, id, send time and tags.
    """
    topic = FolderTopic(spark, work_folder(spark, "mended"))
    topic.publish(mend_messages(read_table(spark, data_dir, "tagged_messages")))
    published = parse_tagged(topic.read(), "post_id", "send_time", "hashtags")
    return published.select(
        *LOG_POSITION, "post_id", F.col("sent_at").alias("send_time"), "hashtags"
    )


def post_checks() -> dict[str, Column]:
    """Return the failure condition for each stored post check. A null result counts as a pass."""
    content = F.col("content")
    hashtags = F.col("hashtags")
    nullable_fields = [name for name in TAGGED_FIELDS if name != "post_id"]
    return {
        **{f"null_{name}": F.col(name).isNull() for name in nullable_fields},
        "id_not_digits": ~is_full_match("post_id", r"\d+"),
        "blank_content": trim_controls(content) == "",
        "bad_clock_form": ~is_full_match("send_time_persian", PERSIAN_DATETIME_PATTERN),
        "empty_tag": (hashtags != "") & F.array_contains(F.split(hashtags, ","), ""),
        "tag_not_in_content": F.exists(
            distinct_tags(hashtags),
            lambda tag: ~content.contains(F.concat(F.lit("#"), tag)),
        ),
    }


def run_checks(posts: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Run all checks in one pass, returning each one's failure count and smallest failing id."""
    results = posts.select(
        "post_id", *[check.alias(name) for name, check in checks.items()]
    )
    summaries = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(name).alias("failed_rows"),
            F.count("*").alias("checked_rows"),
            F.min(F.when(F.col(name), F.col("post_id"))).alias("first_post_id"),
        )
        for name in checks
    ]
    return results.agg(F.array(*summaries).alias("checks")).select(F.inline("checks"))


def validate_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the posts table for missing values, record fragments and invalid tags.

    Returns one row per check in ``post_checks``, including those with no failures.
    """
    return run_checks(read_table(spark, data_dir, "stored_posts"), post_checks())


def find_clock_mismatches(posts: DataFrame) -> DataFrame:
    """Return posts whose Persian datetime does not match the send time, with the mismatch type."""
    actual = F.col("given_clock")
    expected = F.col("expected_clock")
    mismatch_type = (
        F.when(actual.isNull(), "missing")
        .when(~is_full_match(actual, PERSIAN_DATETIME_PATTERN), "malformed")
        .when(F.substring(actual, 1, 10) != F.substring(expected, 1, 10), "wrong_date")
        .otherwise("wrong_time")
    )
    timestamped = filter_not_null(posts, "send_time").withColumnRenamed(
        "send_time_persian", "given_clock"
    )
    return (
        with_pushdown_barrier(timestamped, expected_clock=persian_clock("send_time"))
        .filter(~actual.eqNullSafe(expected))
        .select("post_id", actual, expected, mismatch_type.alias("problem"))
    )


def persian_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the Persian datetime string, which activity counts rely on, against the send time.

    Returns the mismatched posts with their expected values.
    """
    return find_clock_mismatches(read_table(spark, data_dir, "stored_posts"))


def reconcile_ids(stages: dict[str, DataFrame]) -> DataFrame:
    """Count ids by the set of stages they occur in. Each stage has a ``post_id`` per occurrence."""
    occurrences = reduce(
        DataFrame.union,
        [
            df.select("post_id", F.lit(name).alias("stage"))
            for name, df in stages.items()
        ],
    )
    flags = {f"in_{name}": F.bool_or(F.col("stage") == name) for name in stages}
    return (
        occurrences.filter(F.col("post_id") != "")
        .groupBy("post_id")
        .agg(
            F.count("*").alias("occurrences"),
            *[expr.alias(flag) for flag, expr in flags.items()],
        )
        .groupBy(*flags)
        .agg(
            F.count("*").alias("posts"),
            F.sum("occurrences").alias("occurrences"),
            F.min("post_id").alias("first_post_id"),
        )
    )


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where posts are lost or duplicated between the feed and the posts table.

    Returns one row per combination of stages in which ids occur, with a sample id for debugging.
    """
    pages = parse_pages(read_table(spark, data_dir, "feed_pages"))
    files = data_files(read_table(spark, data_dir, "archive_files"))
    item_ids = F.transform("items", lambda item: member(item, "id").cast("string"))
    return reconcile_ids(
        {
            "feed": pages.select(F.explode(item_ids).alias("post_id")),
            "raw": parse_tagged(read_table(spark, data_dir, "raw_messages"), "post_id"),
            "tagged": parse_tagged(
                read_table(spark, data_dir, "tagged_messages"), "post_id"
            ),
            "archive": filter_accepted(records_in(files)),
            "stored": read_table(spark, data_dir, "stored_posts"),
        }
    )
