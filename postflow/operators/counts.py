"""Aggregations for the live leaderboards, shared by streaming and batch jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.clock import (
    extract_persian_date_parts,
    tehran_clock,
    to_tehran_event_time,
    to_utc_ntz,
)
from postflow.operators.messages import parse_tagged
from postflow.schemas import TAGGED_FIELDS

# Leaderboard defaults: one-hour windows sliding every 30 minutes, at least three uses of a tag
# per window, the Persian year to report activity for, and the row limits.
WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "30 minutes"
MIN_USES = 3
LEADERBOARD_YEAR = "1400"
HASHTAG_LEADERBOARD_SIZE = 20
ACTIVITY_LEADERBOARD_SIZE = 10

POSTS_VIEW = "tagged_posts"
ACTIVITY_KEYS = ("persian_month", "persian_day", "sender_username")

USER_ACTIVITY_SQL = f"""
    SELECT persian_month, persian_day, sender_username, count(*) AS activity_count
    FROM {POSTS_VIEW}
    WHERE persian_year = :year
    GROUP BY ALL
"""

POST_TYPE_COUNTS_SQL = f"""
    SELECT post_type, count(*) AS type_count
    FROM {POSTS_VIEW}
    WHERE persian_year = :year
    GROUP BY ALL
"""


@dataclass(frozen=True)
class LeaderboardConfig:
    """Window settings, minimum use count and row limit for the hashtag leaderboard."""

    length: str = WINDOW_LENGTH
    slide: str = WINDOW_SLIDE
    min_uses: int = MIN_USES
    lines: int = HASHTAG_LEADERBOARD_SIZE


def with_post_times(parsed: DataFrame) -> DataFrame:
    """Add the Persian year, month and day, and ``tehran_time`` if the send time was parsed."""
    local_time_cols = (
        {"tehran_time": tehran_clock("sent_at")} if "sent_at" in parsed.columns else {}
    )
    return parsed.withColumns(
        {**local_time_cols, **extract_persian_date_parts("send_time_persian")}
    )


def register_posts_view(
    messages: DataFrame, columns: Sequence[str] = tuple(TAGGED_FIELDS)
) -> None:
    """Parse ``columns`` from readable tagged messages and register the ``tagged_posts`` view."""
    posts = with_post_times(parse_tagged(messages, *columns).filter("readable"))
    posts.drop("readable").createOrReplaceTempView(POSTS_VIEW)


def count_user_activity(messages: DataFrame, year: str = LEADERBOARD_YEAR) -> DataFrame:
    """Count messages per day and sender in the given Persian year."""
    register_posts_view(messages, ["send_time_persian", "sender_username"])
    return messages.sparkSession.sql(USER_ACTIVITY_SQL, args={"year": year})


def count_post_types(messages: DataFrame, year: str = LEADERBOARD_YEAR) -> DataFrame:
    """Count messages per post type in the given Persian year."""
    register_posts_view(messages, ["send_time_persian", "post_type"])
    return messages.sparkSession.sql(POST_TYPE_COUNTS_SQL, args={"year": year})


def timed_posts(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the Tehran ``event_time`` and ``columns`` of messages with a valid send time."""
    parsed = parse_tagged(messages, "send_time", *columns).filter(
        F.col("sent_at").isNotNull()
    )
    return parsed.select(to_tehran_event_time("sent_at").alias("event_time"), *columns)


def sliding_window(length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> Column:
    """Assign each row to every sliding ``window`` that contains its ``event_time``."""
    return F.window("event_time", length, slide)


def window_bounds() -> list[Column]:
    """Return the start and end of ``window`` as wall-clock timestamps."""
    return [
        to_utc_ntz(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def count_hashtag_windows(
    posts: DataFrame,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    min_uses: int = MIN_USES,
) -> DataFrame:
    """Count uses per sliding window and tag in ``timed_posts``. Every non-null element counts."""
    # Exploding the column directly would filter out untagged posts before any watermark, where
    # they are still needed to advance event time.
    tag_uses = posts.select(
        "event_time", F.explode(F.array_compact("hashtags")).alias("hashtag")
    )
    return (
        tag_uses.groupBy(sliding_window(length, slide), "hashtag")
        .agg(F.count("*").alias("use_count"))
        .filter(F.col("use_count") >= min_uses)
        .select(*window_bounds(), "hashtag", "use_count")
    )


def hashtag_leaderboard_order() -> list[Column]:
    return [F.desc("window_start"), F.desc("use_count"), F.asc("hashtag")]


def activity_leaderboard_order() -> list[Column]:
    return [F.desc("activity_count"), *map(F.asc_nulls_last, ACTIVITY_KEYS)]


def post_type_leaderboard_order() -> list[Column]:
    return [F.desc("type_count"), F.asc_nulls_last("post_type")]
