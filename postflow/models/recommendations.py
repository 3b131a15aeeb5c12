"""Recommend hashtags using collaborative filtering over similar senders.

Senders are similar if they share an anchor: a tag that they use significantly more than others do.
Tag usage is aggregated once per anchor, which avoids generating sender pairs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.models.training import TRAINING_CUTOFF, to_fixed_point, sent_before
from postflow.operators.cooccurrence import poisson_log_likelihood_ratio, tiled_pairs
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, sender_tag_counts
from postflow.operators.sequences import with_row_number
from postflow.operators.votes import top_choices
from postflow.session import materialize, shuffle_partitions
from postflow.sources.snapshots import read_table

# Minimum shared senders and log-likelihood ratio needed to associate a tag with an anchor.
MIN_COOCCURRENCES = 2
MIN_EVIDENCE = 2

# Pseudo-count added to an anchor's sender count to shrink estimates based on few senders.
SHRINKAGE_SENDERS = 10

RANKS_PER_ROW = 10_000
SENDER_TAG_KEYS = ("sender_username", "hashtag")


def recommend_tags(posts: DataFrame, limit: int = 5) -> DataFrame:
    """For each sender with a tagged post, return the top ``limit`` tags they have not used.

    A tag's score is its share of all senders plus a personalized term: the sum of its excess shares
    across the sender's anchors, divided by (number of anchors + 1).
    """
    sender_tags = materialize(sender_tag_counts(posts))
    sender_stats = materialize(
        sender_tags.groupBy("sender_username").agg(
            F.count("*").alias("tags"), F.sum("posts").alias("uses")
        )
    )
    num_senders = max(sender_stats.count(), 1)
    tag_popularity = _compute_tag_popularity(sender_tags, num_senders)
    anchors = _get_anchor_tags(sender_tags, sender_stats)

    anchors_by_sender = anchors.groupBy(F.col("sender_username").alias("owner")).agg(
        F.collect_list("anchor").alias("voters"), (F.count("*") + 1).alias("divisor")
    )
    excess_shares = _compute_excess_share_by_anchor(
        sender_tags, anchors, tag_popularity
    )
    scores = excess_shares.select(
        "anchor", "hashtag", "surplus", to_fixed_point(F.col("share"))
    )
    popular_tags = lookup(
        _generate_candidate_ranks(sender_stats, limit), tag_popularity, ["place"]
    )
    candidates = (
        popular_tags.select(
            *SENDER_TAG_KEYS, to_fixed_point(F.col("share")), F.lit(False)
        )
        .union(sender_tags.select(*SENDER_TAG_KEYS, F.lit(0), F.lit(True)))
        .toDF("owner", "choice", "base", "barred")
    )
    top_tags = top_choices(
        anchors_by_sender,
        scores.toDF("voter", "choice", "vote", "base"),
        limit,
        candidates,
    )
    return top_tags.select("owner", "rank", "choice").toDF(
        "sender_username", "line_no", "hashtag"
    )


def recommend_hashtags(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five tags per sender that are new to them and popular with similar senders.

    Trains on posts sent before ``training_cutoff``. Returns ranked rows per sender, with a flag for
    whether the sender used the tag later.
    """
    posts = read_table(spark, data_dir, "stored_posts")
    recommendations = recommend_tags(posts.filter(sent_before(training_cutoff)))
    holdout_counts = sender_tag_counts(posts.filter(~sent_before(training_cutoff)))
    return recommendations.join(holdout_counts, list(SENDER_TAG_KEYS), "left").select(
        *recommendations.columns, F.col("posts").isNotNull().alias("used_later")
    )


def _compute_tag_popularity(sender_tags: DataFrame, num_senders: int) -> DataFrame:
    """Return each tag's ``senders`` count, ``share`` of all senders and rank (``place``)."""
    tag_counts = count_posts(sender_tags, "hashtag", name="senders").withColumn(
        "fewer", -F.col("senders")
    )
    ranked = with_row_number(tag_counts, ["fewer", "hashtag"], "place").drop("fewer")
    return materialize(ranked.withColumn("share", F.col("senders") / num_senders))


def _generate_candidate_ranks(sender_stats: DataFrame, limit: int) -> DataFrame:
    """Generate enough popularity ranks per sender to cover ``limit`` unused tags."""
    max_rank = F.col("tags") + limit
    chunk_size = F.lit(RANKS_PER_ROW)
    chunk_ranks = F.sequence(
        "first", F.least(max_rank, F.col("first") + chunk_size - 1)
    )
    return (
        sender_stats.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, chunk_size))
        )
        .repartition(
            shuffle_partitions(sender_stats.sparkSession), "sender_username", "first"
        )
        .select("sender_username", F.explode(chunk_ranks).alias("place"))
    )


def _get_anchor_tags(sender_tags: DataFrame, sender_stats: DataFrame) -> DataFrame:
    """Return each sender's ``anchor`` tags.

    The significance threshold increases with the number of distinct tags the sender has used.
    """
    rate = F.sum("posts") / sender_stats.agg(F.sum("uses")).scalar()
    tag_rates = materialize(sender_tags.groupBy("hashtag").agg(rate.alias("rate")))
    llr = poisson_log_likelihood_ratio(F.col("posts"), F.col("uses") * F.col("rate"))
    return materialize(
        lookup(
            lookup(sender_tags, tag_rates, ["hashtag"]),
            sender_stats,
            ["sender_username"],
        )
        .filter(llr > F.log("tags"))
        .select("sender_username", F.col("hashtag").alias("anchor"))
    )


def _compute_excess_share_by_anchor(
    sender_tags: DataFrame, anchors: DataFrame, tag_popularity: DataFrame
) -> DataFrame:
    """Return the excess share of tags significantly overrepresented among an anchor's senders."""
    join_inputs = anchors, sender_tags.select(*SENDER_TAG_KEYS)
    pairs = tiled_pairs(*join_inputs, "sender_username").filter(
        F.col("anchor") != F.col("hashtag")
    )
    observed = F.col("together")
    pair_counts = count_posts(pairs, "anchor", "hashtag", name="together")
    pair_counts = materialize(pair_counts.filter(observed >= MIN_COOCCURRENCES))
    pair_counts = lookup(
        pair_counts, count_posts(anchors, "anchor", name="anchored"), ["anchor"]
    )
    expected = F.col("anchored") * F.col("share")
    excess_share = to_fixed_point(
        (observed - expected) / (F.col("anchored") + SHRINKAGE_SENDERS)
    )
    return (
        lookup(pair_counts, tag_popularity, ["hashtag"])
        .filter(poisson_log_likelihood_ratio(observed, expected) >= MIN_EVIDENCE)
        .select("anchor", "hashtag", "share", excess_share.alias("surplus"))
    )
