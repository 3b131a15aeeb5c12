"""Detect coordinated posting: the same tagged text from several senders within a short time.

Texts are compared by SHA-256 digest, so shuffles move 32 bytes instead of the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import MICROS_PER_SECOND, SECONDS_PER_HOUR, time_bucket
from postflow.functions.text import digest, has_tags, squeeze_white_space
from postflow.operators.joins import lookup
from postflow.operators.posts import filter_not_null
from postflow.session import materialize
from postflow.sources.snapshots import read_table

MATCH_WINDOW_SECONDS = 600

# Target number of occurrences of one text and time bucket per salt value in the self-join.
OCCURRENCES_PER_SALT = 500


def find_campaigns(
    posts: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR, min_senders: int = 3
) -> DataFrame:
    """Find bursts where at least ``min_senders`` senders post the same text, whitespace normalized.

    Posts in the same ``max_gap_seconds`` time bucket always belong to the same burst, so
    sessionization sorts only a text's buckets, never its individual posts.
    """
    texts = _tagged_posts(posts).withColumn(
        "shared_text", squeeze_white_space("content")
    )
    texts = texts.withColumn("text", digest("shared_text"))
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("posts").alias("posts"),
    ]
    bucket = time_bucket("send_time", max_gap_seconds).alias("slot")
    sender_buckets = materialize(
        texts.groupBy("text", bucket, "sender_username").agg(
            F.min("send_time").alias("started_at"),
            F.max("send_time").alias("ended_at"),
            F.count("*").alias("posts"),
        )
    )
    by_bucket = Window.partitionBy("text").orderBy("slot")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(by_bucket)
    )
    burst_buckets = materialize(
        sender_buckets.groupBy("text", "slot")
        .agg(*agg_exprs)
        .withColumn("is_new", gap_micros > max_gap_seconds * MICROS_PER_SECOND)
        .withColumn("wave", F.count_if("is_new").over(by_bucket))
        .withColumn(
            "wave_posts", F.sum("posts").over(Window.partitionBy("text", "wave"))
        )
        .filter(F.col("wave_posts") >= min_senders)
        .select("text", "slot", "wave")
    )
    bursts = materialize(
        lookup(sender_buckets, burst_buckets, ["text", "slot"])
        .groupBy("text", "wave")
        .agg(*agg_exprs, F.count_distinct("sender_username").alias("senders"))
        .filter(F.col("senders") >= min_senders)
    )
    post_texts = texts.select("text", "shared_text", "post_id")
    burst_texts = lookup(post_texts, bursts.select("text"), ["text"], "left_semi").drop(
        "post_id"
    )
    return lookup(bursts, materialize(burst_texts.distinct()), ["text"]).select(
        "shared_text", "started_at", "ended_at", "posts", "senders"
    )


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which three or more accounts post the same tagged text.

    Returns a row per text and burst. A burst ends after a gap of more than an hour.
    """
    return find_campaigns(read_table(spark, data_dir, "stored_posts"))


def find_co_posters(posts: DataFrame) -> DataFrame:
    """Find sender pairs who posted at least two identical texts within ten minutes of each other.

    Uses prefix filtering: of two texts that a pair shares, the less popular cannot be either
    sender's most popular text. Candidate pairs can therefore be generated without each sender's
    most popular text, which is then checked only for those candidates. This avoids a full
    self-join on a widely copied text without missing any pair.

    Until the final aggregation, side ``a`` is the sender with fewer occurrences. Verification is
    driven from that side, so a high-volume sender does not make each of their pairs expensive.
    """
    occurrences = _candidate_occurrences(posts)
    sender_stats = (
        occurrences.groupBy("sender")
        .agg(
            F.max_by("text", F.struct("crowd", "text")).alias("top_text"),
            F.count("*").alias("busy"),
            (F.min("text") != F.max("text")).alias("has_two_texts"),
        )
        .filter("has_two_texts")
        .drop("has_two_texts")
    )
    occurrences = materialize(
        lookup(occurrences, materialize(sender_stats), ["sender"])
    )
    pairs = materialize(
        _match_all(occurrences.filter(F.col("text") != F.col("top_text")))
    )
    to_check = pairs.select(
        "sender_a", "sender_b", F.explode("top_texts").alias("text")
    ).distinct()
    min_gap_seconds = F.floor(F.min("apart") / MICROS_PER_SECOND)
    return (
        pairs.drop("top_texts")
        .unionByName(_match_candidates(materialize(to_check), occurrences))
        .groupBy(
            F.least("sender_a", "sender_b").alias("sender_a"),
            F.greatest("sender_a", "sender_b").alias("sender_b"),
        )
        .agg(
            F.count("*").alias("shared_texts"), min_gap_seconds.alias("closest_seconds")
        )
        .filter(F.col("shared_texts") >= 2)
    )


def co_posting_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coordinated accounts that post the same tagged texts at nearly the same time.

    Returns a row per pair, with its number of shared texts and its smallest time gap.
    """
    return find_co_posters(read_table(spark, data_dir, "stored_posts"))


def _tagged_posts(posts: DataFrame) -> DataFrame:
    return filter_not_null(posts, "content", "send_time", "sender_username").filter(
        has_tags("hashtags")
    )


def _candidate_occurrences(posts: DataFrame) -> DataFrame:
    """Return a row per text, sender and time bucket that could match, with its send ``times``.

    A match requires another sender of the text in the same or an adjacent bucket.
    Only the first and last post in a second can be the closest to another sender's, so ``times``
    holds at most two values per second. ``crowd`` is the text's peak sender count in any bucket.
    """
    micros = F.unix_micros("send_time")
    keys = ("text", "sender", "slot")
    occurrences = materialize(
        _tagged_posts(posts)
        .groupBy(
            digest("content").alias("text"),
            F.col("sender_username").alias("sender"),
            time_bucket("send_time", MATCH_WINDOW_SECONDS).alias("slot"),
            F.unix_seconds("send_time"),
        )
        .agg(F.array(F.min(micros), F.max(micros)).alias("times"))
        .groupBy(*keys)
        .agg(F.array_distinct(F.flatten(F.collect_list("times"))).alias("times"))
    )
    by_text = Window.partitionBy("text")
    adjacent = by_text.orderBy("slot").rangeBetween(-1, 1)
    shared_buckets = (
        occurrences.groupBy("text", "slot")
        .agg(
            F.count("*").alias("senders"),
            F.min("sender").alias("one"),
            F.max("sender").alias("other"),
        )
        .withColumn(
            "is_shared", F.min("one").over(adjacent) != F.max("other").over(adjacent)
        )
        .withColumn("crowd", F.max("senders").over(by_text))
        .filter("is_shared")
        .select("text", "slot", "crowd")
    )
    return materialize(
        lookup(occurrences, materialize(shared_buckets), ["text", "slot"])
    )


def _match_all(sightings: DataFrame) -> DataFrame:
    """Return the smallest time gap per text and matching sender pair, using a salted self-join."""
    num_salts = F.ceil(F.col("crowd") / OCCURRENCES_PER_SALT)
    left = _rename_for_join_side(
        sightings.withColumn("lane", F.pmod(F.xxhash64("sender"), num_salts)), "a"
    )
    right = _rename_for_join_side(
        sightings.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        "b",
    )
    return _closest_matches(
        _explode_adjacent_slots(left)
        .join(right, ["text", "slot", "lane"])
        .filter(F.struct("busy_a", "sender_a") < F.struct("busy_b", "sender_b"))
        .withColumn("top_texts", F.array("top_text_a", "top_text_b")),
        "top_texts",
    )


def _match_candidates(candidates: DataFrame, sightings: DataFrame) -> DataFrame:
    """Like ``_match_all``, but only for the text and sender pair combinations in ``candidates``."""
    left = _explode_adjacent_slots(
        candidates.join(_rename_for_join_side(sightings, "a"), ["text", "sender_a"])
    )
    return _closest_matches(
        lookup(
            left, _rename_for_join_side(sightings, "b"), ["text", "sender_b", "slot"]
        )
    )


def _rename_for_join_side(sightings: DataFrame, side: str) -> DataFrame:
    renames = {
        name: f"{name}_{side}" for name in ("sender", "times", "top_text", "busy")
    }
    return sightings.drop("crowd").withColumnsRenamed(renames)


def _explode_adjacent_slots(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )


def _closest_matches(joined: DataFrame, *columns: str) -> DataFrame:
    def get_min_gap(time_a: Column) -> Column:
        return F.array_min(
            F.transform("times_b", lambda time_b: F.abs(time_a - time_b))
        )

    return (
        joined.groupBy("sender_a", "sender_b", "text", *columns)
        .agg(F.min(F.array_min(F.transform("times_a", get_min_gap))).alias("apart"))
        .filter(F.col("apart") <= MATCH_WINDOW_SECONDS * MICROS_PER_SECOND)
    )
