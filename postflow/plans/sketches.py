"""Sketch-based approximations of queries whose exact results need memory per distinct value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import to_utc_date, week_start
from postflow.functions.text import filter_non_empty_tags
from postflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from postflow.operators.messages import parse_tagged
from postflow.operators.posts import (
    count_posts,
    with_send_day,
    filter_not_null,
    explode_tags,
    sender_tag_counts,
)
from postflow.operators.similarity import nearest_sets
from postflow.session import work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table

# With 2^13 entries, HyperLogLog and theta sketches have a standard error of about 1.1%.
SKETCH_LG_K = 13

# A frequent-items sketch of this size has an error of at most 0.03% of all tag occurrences. A
# 0.45% threshold therefore reports every tag at or above 0.5% and none below 0.4%.
MAX_TRACKED_TAGS = 10_000
HEAVY_HITTER_SHARE = 0.0045

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}


def daily_reach_sketches(posts: DataFrame) -> DataFrame:
    """Count posts and build a HyperLogLog sketch of senders (max 8 KB) per tag and Tehran day."""
    return (
        explode_tags(
            with_send_day(filter_not_null(posts, "sender_username")),
            "send_day",
            _sender_hash(),
        )
        .groupBy("hashtag", "send_day")
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("sender", SKETCH_LG_K).alias("senders"),
        )
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up post counts and distinct sender estimates per tag, weekly and overall (null week)."""
    weekly = sketches.withColumn("week_start", week_start("send_day"))
    keys = ["hashtag", "week_start"]
    return weekly.groupingSets([keys, ["hashtag"]], *keys).agg(
        F.sum("posts").alias("posts"),
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders_estimate"),
    )


def hashtag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's distinct senders per week and overall from persisted daily sketches.

    Returns one row per tag and week, plus an all-time row with a null week. Post counts are exact.
    """
    sketches = daily_reach_sketches(read_table(spark, data_dir, "stored_posts"))
    return merge_reach_sketches(_write_and_reload(sketches, "reach-sketches"))


def find_heavy_hitter_tags(messages: DataFrame) -> DataFrame:
    """Find tags with about 0.5% or more of all occurrences, in a single pass with fixed memory."""
    occurrences = parse_tagged(messages, "hashtags").select(
        F.explode(filter_non_empty_tags("hashtags")).alias("tag")
    )
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    summary = occurrences.agg(
        F.expr(f"approx_top_k(tag, {max_heavy_hitters}, {MAX_TRACKED_TAGS})").alias(
            "top"
        ),
        F.count("*").alias("total_uses"),
    )
    return summary.select(
        F.inline("top").alias("hashtag", "uses_estimate"), "total_uses"
    ).filter(F.col("uses_estimate") >= HEAVY_HITTER_SHARE * F.col("total_uses"))


def heavy_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tags in the tagged topic using fixed memory.

    Returns each tag's estimated count alongside the exact total across all tags.
    """
    return find_heavy_hitter_tags(read_table(spark, data_dir, "tagged_messages"))


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of send-to-log delay per UTC day."""
    delay = F.unix_micros("logged_at") - F.unix_micros("sent_at")
    quantiles = F.percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_not_null(parse_tagged(messages, "send_time"), "sent_at")
        .groupBy(to_utc_date("logged_at").alias("log_day"))
        .agg(
            F.count("*").alias("messages"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max(delay).alias("max_micros"),
        )
    )


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message arrival delay, which determines the lateness a watermark must allow.

    Returns one row per UTC log date, with delays in microseconds.
    """
    return delay_quantiles(read_table(spark, data_dir, "tagged_messages"))


def estimate_audience_overlap(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate sender union and intersection sizes for each pair of the ``top_n`` tags."""
    tag_senders = explode_tags(
        filter_not_null(posts, "sender_username"), _sender_hash()
    )
    top_tags = (
        count_posts(tag_senders, "hashtag")
        .orderBy(F.desc("posts"), "hashtag")
        .limit(top_n)
    )
    audiences = (
        tag_senders.join(F.broadcast(top_tags), "hashtag", "left_semi")
        .groupBy("hashtag")
        .agg(F.theta_sketch_agg("sender", SKETCH_LG_K).alias("senders"))
        .agg(F.collect_list(F.struct("hashtag", "senders")).alias("audiences"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.senders", "b.senders", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.senders", "b.senders")
    )
    return (
        audiences.withColumn("a", F.explode("audiences"))
        .withColumn("b", F.explode("audiences"))
        .filter(F.col("a.hashtag") < F.col("b.hashtag"))
        .select(
            F.col("a.hashtag").alias("hashtag_a"),
            F.col("b.hashtag").alias("hashtag_b"),
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("both_estimate"),
        )
    )


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sender overlap between the 20 most used tags.

    Returns one row per tag pair, including pairs with no senders in common.
    """
    return estimate_audience_overlap(read_table(spark, data_dir, "stored_posts"))


def similar_senders(
    posts: DataFrame,
    max_neighbours: int = 3,
    min_similarity: float = 0.3,
    min_tags: int = 5,
) -> DataFrame:
    """Find each sender's nearest neighbours by the Jaccard similarity of their tag sets."""
    sender_tags = sender_tag_counts(posts).drop("posts").toDF("owner", "member")
    neighbours = nearest_sets(sender_tags, max_neighbours, min_similarity, min_tags)
    return neighbours.toDF("sender_username", "neighbour_username", "similarity")


def similar_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sender with up to three others who post about the same stocks.

    Senders need at least five tags. Matches and similarities are exact; ties break by username.
    """
    return similar_senders(read_table(spark, data_dir, "stored_posts"))


def probe_post_ids(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count ``messages`` per post id and flag the ids that may be in ``bloom_filter``."""
    ids = parse_tagged(messages, "post_id").filter(F.col("post_id") != "")
    id_counts = count_posts(ids, "post_id", name="copies")
    return probe_bloom_filter(id_counts, "post_id", bloom_filter, "maybe_stored")


def stored_id_filter_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a persisted Bloom filter of stored ids to avoid most lookups in the posts table.

    Returns one row per id in the tagged topic. There are no false negatives.
    """
    bloom_filter = build_bloom_filter(
        read_table(spark, data_dir, "stored_posts"), "post_id"
    )
    messages = read_table(spark, data_dir, "tagged_messages")
    return probe_post_ids(messages, _write_and_reload(bloom_filter, "stored-id-filter"))


def _sender_hash() -> Column:
    """Hash the username, because sketches ignore the empty string, which is a valid username."""
    return F.xxhash64("sender_username").alias("sender")


def _write_and_reload(df: DataFrame, label: str) -> DataFrame:
    spark = df.sparkSession
    table = FolderTable(spark, work_folder(spark, label), df.schema)
    table.replace(df)
    return table.read()
