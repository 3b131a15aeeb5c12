"""Common transformations and aggregations of stored posts."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.clock import tehran_day
from postflow.functions.text import distinct_tags


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    return df.filter(reduce(and_, [F.col(name).isNotNull() for name in columns]))


def with_send_day(posts: DataFrame) -> DataFrame:
    """Keep posts that have a send time and add its Tehran date as ``send_day``."""
    return filter_not_null(posts, "send_time").withColumn(
        "send_day", tehran_day("send_time")
    )


def explode_tags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and distinct ``hashtag``, with the post's ``columns``."""
    return posts.select(F.explode(distinct_tags("hashtags")).alias("hashtag"), *columns)


def count_posts(df: DataFrame, *keys: Column | str, name: str = "posts") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def daily_tag_counts(posts: DataFrame) -> DataFrame:
    """Count posts per Tehran ``send_day`` and ``hashtag``."""
    return count_posts(
        explode_tags(with_send_day(posts), "send_day"), "send_day", "hashtag"
    )


def sender_tag_counts(posts: DataFrame) -> DataFrame:
    """Count posts per non-null ``sender_username`` and ``hashtag``."""
    sender_tags = explode_tags(
        filter_not_null(posts, "sender_username"), "sender_username"
    )
    return count_posts(sender_tags, "sender_username", "hashtag")
