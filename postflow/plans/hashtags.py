"""Hashtag reports.

Hashtags are heavily skewed: one may appear in a third of all posts. Each report pre-aggregates by
tag and day, sender or word, so windows and joins keyed by tag only process the aggregated counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.json_values import parse_json_count
from postflow.functions.text import distinct_tags, extract_hashtags, fold_spelling
from postflow.operators.cooccurrence import tag_word_counts
from postflow.operators.joins import lookup
from postflow.operators.messages import parse_payloads
from postflow.operators.posts import (
    count_posts,
    daily_tag_counts,
    with_send_day,
    filter_not_null,
    explode_tags,
    sender_tag_counts,
)
from postflow.operators.ranking import last_per_key, most_frequent, top_per_key
from postflow.schemas import LOG_ORDER
from postflow.session import materialize
from postflow.sources.snapshots import read_table

# Minimum number of posts for a tag's statistics to be meaningful.
MIN_POSTS = 3


def rank_tags_by_day(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags per Tehran day, with sender counts and share of the day's posts."""
    posts = with_send_day(posts)
    counts = (
        explode_tags(posts, "send_day", "sender_username")
        .groupBy("send_day", "hashtag")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("sender_username").alias("senders"),
        )
    )
    ranked = top_per_key(
        counts, ["send_day"], [F.desc("posts"), "hashtag"], limit, "day_rank"
    )
    share = F.col("posts") / F.col("day_posts")
    return ranked.join(
        count_posts(posts, "send_day", name="day_posts"), "send_day"
    ).select(
        "send_day", "day_rank", "hashtag", "posts", "senders", share.alias("share")
    )


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most discussed stocks: the top ten tags by post count for each Tehran day.

    Ties are broken by tag name. Shares are relative to all of the day's posts, tagged or not.
    """
    return rank_tags_by_day(read_table(spark, data_dir, "stored_posts"))


def find_trends(posts: DataFrame, lookback_days: int = 7, factor: int = 3) -> DataFrame:
    """Find days on which a tag's post count is at least ``factor`` times its trailing mean.

    The table's first ``lookback_days`` days are excluded because their history is incomplete.
    """
    day = F.col("send_day")
    count = F.col("posts")
    prior_count = F.col("prior_posts")
    window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date(day))
        .rangeBetween(-lookback_days, -1)
    )
    first_day = with_send_day(posts).agg(F.min(day)).scalar()
    return (
        daily_tag_counts(posts)
        .withColumn("prior_posts", F.coalesce(F.sum(count).over(window), F.lit(0)))
        .filter((count >= MIN_POSTS) & (lookback_days * count >= factor * prior_count))
        .filter(F.datediff(day, first_day) >= lookback_days)
        .withColumn("trend_ratio", F.try_divide(count, prior_count / lookback_days))
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes where a tag's daily post count is at least triple its trailing 7-day mean.

    Returns one row per trending tag and day. The ratio is null if the prior week had no posts.
    """
    return find_trends(read_table(spark, data_dir, "stored_posts"))


def summarise_lifecycles(posts: DataFrame) -> DataFrame:
    """Return each tag's first and last use, peak day and longest run of consecutive days."""
    first_post = F.struct("send_time", "post_id", "sender_username")
    daily_stats = (
        explode_tags(
            with_send_day(posts), "send_day", "send_time", first_post.alias("post")
        )
        .groupBy("hashtag", "send_day")
        .agg(
            F.count("*").alias("day_posts"),
            F.min("post").alias("first_post"),
            F.max("send_time").alias("last_used_at"),
        )
    )
    day = F.col("send_day")
    window = Window.partitionBy("hashtag").orderBy(day)
    continues_run = F.lag(day).over(window).eqNullSafe(F.date_sub(day, 1))
    return (
        daily_stats.withColumn("run_start", F.when(~continues_run, day))
        .withColumn("run_days", F.datediff(day, F.max("run_start").over(window)) + 1)
        .groupBy("hashtag")
        .agg(
            F.sum("day_posts").alias("posts"),
            F.min("first_post")["send_time"].alias("first_used_at"),
            F.max("last_used_at").alias("last_used_at"),
            F.min("first_post")["sender_username"].alias("first_sender"),
            F.count("*").alias("active_days"),
            most_frequent("send_day", "day_posts").alias("peak_day"),
            F.max("day_posts").alias("peak_posts"),
            F.max("run_days").cast("bigint").alias("longest_run_days"),
        )
    )


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how consistently each tag was used.

    Returns one row per tag. Posts without a send time are excluded.
    """
    return summarise_lifecycles(read_table(spark, data_dir, "stored_posts"))


def group_spellings(posts: DataFrame) -> DataFrame:
    """Return tags that share a normalised form, with the most frequent spelling of that form."""
    spellings = count_posts(explode_tags(posts), "hashtag").withColumn(
        "folded", fold_spelling("hashtag")
    )
    canonical_spellings = (
        spellings.groupBy("folded")
        .agg(
            most_frequent("hashtag", "posts").alias("usual_spelling"),
            F.count("*").alias("forms"),
        )
        .filter(F.col("forms") > 1)
    )
    normalised_tags = F.array_distinct(
        F.transform(distinct_tags("hashtags"), fold_spelling)
    )
    group_counts = count_posts(
        posts.select(F.explode(normalised_tags).alias("folded")),
        "folded",
        name="group_posts",
    )
    groups = materialize(canonical_spellings.join(group_counts, "folded"))
    return lookup(spellings, groups, ["folded"]).select(
        "hashtag", "folded", "usual_spelling", "posts", "group_posts"
    )


def hashtag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that are undercounted because they have several spelling variants.

    Returns one row per variant, with the combined post count across all variants of the tag.
    """
    return group_spellings(read_table(spark, data_dir, "stored_posts"))


def measure_concentration(posts: DataFrame) -> DataFrame:
    """Return each tag's top sender and Herfindahl index (sum of squared sender shares)."""
    sender_posts = F.col("sender_posts").cast("double")
    total_posts = F.sum("sender_posts")
    return (
        sender_tag_counts(posts)
        .withColumnRenamed("posts", "sender_posts")
        .groupBy("hashtag")
        .agg(
            total_posts.alias("posts"),
            F.count("*").alias("senders"),
            most_frequent("sender_username", "sender_posts").alias("top_sender"),
            (F.max(sender_posts) / total_posts).alias("top_share"),
            (F.sum(sender_posts * sender_posts) / total_posts / total_posts).alias(
                "concentration"
            ),
        )
        .filter(F.col("posts") >= MIN_POSTS)
    )


def hashtag_sender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each tag is widely used or dominated by a few senders.

    Returns one row per tag with at least three posts by known senders.
    """
    return measure_concentration(read_table(spark, data_dir, "stored_posts"))


def newest_posts_by_tag(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` posts for each tag."""
    columns = ("post_id", "send_time", "sender_username", "content")
    post_tags = explode_tags(filter_not_null(posts, "send_time"), *columns)
    newest_first = [F.desc("send_time"), F.desc("post_id")]
    latest_posts = top_per_key(post_tags, ["hashtag"], newest_first, limit, "line_no")
    return latest_posts.select("hashtag", "line_no", *columns)


def hashtag_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most recent posts to display for each tag.

    Returns ranked rows per tag. Posts without a send time are excluded.
    """
    return newest_posts_by_tag(read_table(spark, data_dir, "stored_posts"))


def top_associated_words(
    posts: DataFrame, limit: int = 5, min_joint_posts: int = 5
) -> DataFrame:
    """Return the co-occurring words with the highest lift for each tag."""
    texts = filter_not_null(posts, "content")
    # Within a tag, lift is proportional to this ratio. Its 26 decimal places distinguish any two
    # ratios of counts below 10^12; doubles lack the precision.
    ratio = F.col("joint_posts").cast("decimal(12, 0)") / F.col("word_posts").cast(
        "decimal(25, 0)"
    )
    order = [ratio.desc(), F.desc("joint_posts"), "word"]
    joint_counts = tag_word_counts(texts, min_joint_posts)
    ranked = top_per_key(joint_counts, ["hashtag"], order, limit, "word_rank")
    total_posts = texts.agg(F.count("*").cast("double")).scalar()
    marginal_product = F.col("tag_posts").cast("double") * F.col("word_posts")
    lift = F.col("joint_posts") * total_posts / marginal_product
    return ranked.join(
        count_posts(explode_tags(texts), "hashtag", name="tag_posts"), "hashtag"
    ).select("hashtag", "word_rank", "word", "joint_posts", lift.alias("lift"))


def hashtag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords for each tag.

    A word must co-occur with the tag in at least five posts. Hashtags do not count as words.
    """
    return top_associated_words(read_table(spark, data_dir, "stored_posts"))


def total_likes(messages: DataFrame) -> DataFrame:
    """Aggregate likes per tag, using the payload of each post's latest raw message."""
    parsed = parse_payloads(messages, "post_id", "content").select(
        "post_id",
        F.array_distinct(extract_hashtags("content")).alias("tags"),
        parse_json_count(F.col("payload")["likeCount"]).alias("likes"),
        *LOG_ORDER,
    )
    return (
        last_per_key(parsed, ["post_id"], LOG_ORDER)
        .select(F.explode("tags").alias("hashtag"), "likes")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("posts"),
            F.count("likes").alias("rated_posts"),
            F.coalesce(F.sum("likes"), F.lit(0)).alias("total_likes"),
            F.max("likes").alias("max_likes"),
        )
    )


def hashtag_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likes per tag from raw messages, the only source that retains like counts.

    Returns one row per tag. A count that is not a whole number of up to nine digits is null.
    """
    return total_likes(read_table(spark, data_dir, "raw_messages"))
