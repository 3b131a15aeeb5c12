"""Detect automated senders from the timing and content of their posts.

Each automation signal is a proportion of the sender's posts, taken at the lower bound of its Wilson
confidence interval so that a few unusual posts carry little weight. The signals are combined as
independent probabilities that the sender is a bot (noisy-OR).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import MICROS_PER_SECOND, tehran_hour
from postflow.functions.text import WORD_CHARACTER, digest, squeeze_white_space
from postflow.operators.counts import (
    ACTIVITY_LEADERBOARD_SIZE,
    LEADERBOARD_YEAR,
    activity_leaderboard_order,
    count_user_activity,
)
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, filter_not_null
from postflow.operators.ranking import top_rows
from postflow.plans.senders import posting_gaps
from postflow.session import materialize
from postflow.sources.snapshots import read_table

SLEEP_HOURS = 6
BURST_SECONDS = 30

# Gaps within this factor of a posting interval count as that same interval.
INTERVAL_TOLERANCE = 1.02

MIN_DUPLICATE_SENDERS = 3

CONFIDENCE_Z = 1.96
AUTOMATION_THRESHOLD = 0.5


def score_automation(posts: DataFrame) -> DataFrame:
    """Return five signals in [0, 1], their combined ``score`` and ``is_automated`` per sender.

    ``sleepless`` is 1 if the sender's quietest six hours are as active as the rest of the day,
    ``clockwork`` if all gaps between posts are similar, and ``bursty`` if all are under 30 seconds.
    ``repetitive`` is the share of texts that duplicate the sender's own, ignoring numbers, and
    ``copying`` is the share also posted by at least two other senders. Widely used texts, such as
    greetings, can match by chance and are down-weighted in ``copying``.
    """
    posts = filter_not_null(posts, "sender_username")
    quiet_share = _wilson_lower_bound("quiet_posts", "timed_posts")
    signals = {
        "sleepless": F.least(quiet_share * 24 / SLEEP_HOURS, F.lit(1.0)),
        "clockwork": _wilson_lower_bound("repeated_beats", "all_gaps"),
        "bursty": _wilson_lower_bound("short_gaps", "all_gaps"),
        "repetitive": _wilson_lower_bound("repeated_texts", "texts"),
        "copying": _wilson_lower_bound("copied_texts", "texts"),
    }
    sender_stats = count_posts(posts, "sender_username")
    for stats in (
        _compute_quiet_hour_stats(posts),
        _compute_interval_stats(posts),
        _compute_duplicate_text_stats(posts),
    ):
        sender_stats = sender_stats.join(stats, "sender_username", "left")
    return (
        sender_stats.withColumns(signals)
        .select("sender_username", "posts", *signals)
        .withColumn("score", 1 - math.prod(1 - F.col(name) for name in signals))
        .withColumn("is_automated", F.col("score") >= AUTOMATION_THRESHOLD)
    )


def automated_sender_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each sender is to be a bot, since bot posts distort the rankings.

    Returns one row per sender, including the signals that make up the score.
    """
    return score_automation(read_table(spark, data_dir, "stored_posts"))


def human_activity_top10(
    spark: SparkSession, data_dir: str, year: str = LEADERBOARD_YEAR
) -> DataFrame:
    """Build the activity leaderboard, excluding senders whose stored posts look automated.

    Returns the top ten rows with their ranks.
    """
    bots = automated_sender_scores(spark, data_dir).filter("is_automated")
    activity = count_user_activity(read_table(spark, data_dir, "tagged_messages"), year)
    human_activity = activity.join(bots, "sender_username", "left_anti").select(
        *activity.columns
    )
    return top_rows(
        human_activity, activity_leaderboard_order(), ACTIVITY_LEADERBOARD_SIZE
    )


def _wilson_lower_bound(successes_col: str, trials_col: str) -> Column:
    """Return the Wilson lower bound of the success rate, or 0 if there are no successes."""
    k = F.col(successes_col).cast("double")
    n = F.col(trials_col)
    z = CONFIDENCE_Z
    bound = (k + z**2 / 2 - z * F.sqrt(k * (n - k) / n + z**2 / 4)) / (n + z**2)
    return F.when(k > 0, bound).otherwise(0.0)


def _compute_quiet_hour_stats(posts: DataFrame) -> DataFrame:
    hourly_counts = count_posts(
        filter_not_null(posts, "send_time"),
        "sender_username",
        tehran_hour("send_time").alias("hour"),
    )
    window_filters = [
        F.pmod(F.col("hour") - start, F.lit(24)) < SLEEP_HOURS for start in range(24)
    ]
    window_totals = [
        F.sum(F.when(in_window, F.col("posts")).otherwise(0))
        for in_window in window_filters
    ]
    return hourly_counts.groupBy("sender_username").agg(
        F.sum("posts").alias("timed_posts"),
        F.least(*window_totals).alias("quiet_posts"),
    )


def _compute_interval_stats(posts: DataFrame) -> DataFrame:
    gap = F.col("gap_micros")
    gap_bucket = F.floor(F.log1p(gap) / math.log(INTERVAL_TOLERANCE))
    bucket_window = (
        Window.partitionBy("sender_username").orderBy(gap_bucket).rangeBetween(-1, 1)
    )
    is_short = gap < BURST_SECONDS * MICROS_PER_SECOND
    return (
        posting_gaps(posts)
        .withColumn("beats", F.sum("gaps").over(bucket_window))
        .groupBy("sender_username")
        .agg(
            F.sum("gaps").alias("all_gaps"),
            F.sum(F.when(is_short, F.col("gaps"))).alias("short_gaps"),
            F.max(F.when(~is_short, F.col("beats") - 1)).alias("repeated_beats"),
        )
    )


def _compute_duplicate_text_stats(posts: DataFrame) -> DataFrame:
    number_pattern = rf"(?<!{WORD_CHARACTER})\p{{N}}++(?!{WORD_CHARACTER})"
    template_hash = digest(
        F.regexp_replace(squeeze_white_space("content"), number_pattern, "0")
    )
    text_posts = filter_not_null(posts, "content")
    text_counts = materialize(
        count_posts(text_posts, "sender_username", template_hash.alias("text"))
    )
    shared_texts = count_posts(text_counts, "text", name="senders").filter(
        F.col("senders") >= MIN_DUPLICATE_SENDERS
    )
    num_senders = text_counts.agg(F.count_distinct("sender_username")).scalar()
    rarity = 1 - F.log(F.col("senders") - 1) / F.log(num_senders + 1)
    return (
        lookup(text_counts, materialize(shared_texts), ["text"], "left")
        .groupBy("sender_username")
        .agg(
            F.sum("posts").alias("texts"),
            F.sum(F.col("posts") - 1).alias("repeated_texts"),
            F.sum(F.col("posts") * rarity).alias("copied_texts"),
        )
    )
