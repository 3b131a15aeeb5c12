"""Reply network between senders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import MICROS_PER_SECOND, parse_send_time
from postflow.functions.json_values import parse_json_string
from postflow.operators.joins import lookup, find_new_rows, prefilter_by_keys
from postflow.operators.messages import parse_payloads
from postflow.operators.posts import count_posts, filter_not_null
from postflow.operators.ranking import first_per_key
from postflow.schemas import LOG_ORDER
from postflow.session import materialize
from postflow.sources.snapshots import read_table

REPLY_PAIR_KEYS = ("sender_username", "parent_username")


def reply_network(messages: DataFrame, stored_posts: DataFrame) -> DataFrame:
    """Compute the reply count, reverse reply count and median delay per directed sender pair.

    A reply is a post in the raw ``messages`` whose payload has a parent id. Parents are looked up
    in ``messages`` first, then in ``stored_posts``. Self-replies are excluded.
    """
    parsed = parse_payloads(
        messages, "post_id", optional=["sender_username", "send_time"]
    ).select(
        "post_id",
        "sender_username",
        parse_send_time(F.col("send_time")).alias("send_time"),
        parse_json_string(F.col("payload")["parentId"]).alias("parent_id"),
        *LOG_ORDER,
    )
    posts = materialize(first_per_key(parsed, ["post_id"], LOG_ORDER).drop(*LOG_ORDER))
    replies = filter_not_null(posts, "parent_id", "sender_username")
    parents = _lookup_parent_posts(replies, posts.drop("parent_id"), stored_posts)

    delay = F.unix_micros("send_time") - F.unix_micros("parent_time")
    joined = lookup(replies, parents, ["parent_id"]).filter(
        "sender_username != parent_username"
    )
    pair_total = F.sum("answers").over(
        Window.partitionBy(F.least(*REPLY_PAIR_KEYS), F.greatest(*REPLY_PAIR_KEYS))
    )
    return (
        count_posts(joined, *REPLY_PAIR_KEYS, delay.alias("delay"))
        .groupBy(*REPLY_PAIR_KEYS)
        .agg(
            F.sum("posts").alias("answers"),
            F.percentile("delay", 0.5, F.col("posts")).alias("median"),
        )
        .select(
            *REPLY_PAIR_KEYS,
            "answers",
            (pair_total - F.col("answers")).alias("answers_back"),
            (F.col("median") / MICROS_PER_SECOND).alias("median_delay_seconds"),
        )
    )


def sender_reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network of replies and quotes, to distinguish mutual from one-way interaction.

    Returns one row per directed sender pair, with the exact median delay.
    """
    messages = read_table(spark, data_dir, "raw_messages")
    return reply_network(messages, read_table(spark, data_dir, "stored_posts"))


def _lookup_parent_posts(
    replies: DataFrame, recent_posts: DataFrame, stored_posts: DataFrame
) -> DataFrame:
    parent_ids = materialize(
        replies.select(F.col("parent_id").alias("post_id")).distinct()
    )
    missing_ids = materialize(find_new_rows(parent_ids, recent_posts, ["post_id"]))
    stored_parents = prefilter_by_keys(
        stored_posts.select(*recent_posts.columns), missing_ids
    ).join(missing_ids, "post_id", "left_semi")
    parents = prefilter_by_keys(recent_posts, parent_ids).union(stored_parents)
    return materialize(parents.toDF("parent_id", "parent_username", "parent_time"))
