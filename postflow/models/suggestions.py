"""Hashtag suggestions based on the words in a post.

There are too many tags for a classifier with a weight per word-tag pair. The model is a sparse
table instead: each word votes only for the tags it is significantly positively associated with.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import distinct_tags, extract_words, has_tags
from postflow.models.training import TRAINING_CUTOFF, to_fixed_point, sent_before
from postflow.operators.cooccurrence import (
    poisson_log_likelihood_ratio,
    tag_word_counts,
)
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, filter_not_null, explode_tags
from postflow.operators.votes import top_choices
from postflow.session import materialize, work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table

MIN_COOCCURRENCES = 2

# Minimum log-likelihood ratio for a word-tag association to count as significant.
MIN_EVIDENCE = 4

# Added to each word's post count to down-weight rare words.
SMOOTHING_POSTS = 2

# The row with a null word holds the fallback tag for posts with no known words.
WORD_WEIGHT_SCHEMA = "word string, hashtag string, vote bigint, usual_share bigint"


def train_tag_model(posts: DataFrame) -> DataFrame:
    """Learn word-tag weights from the tagged ``posts``. Inline hashtags do not count as words."""
    tagged_posts = filter_not_null(posts, "content").filter(has_tags("hashtags"))
    share = F.col("posts") / tagged_posts.agg(F.count("*")).scalar()
    tag_counts = count_posts(explode_tags(tagged_posts), "hashtag")
    tag_priors = materialize(tag_counts.select("hashtag", share.alias("share")))
    expected = F.col("word_posts") * F.col("share")
    residual = F.col("joint_posts") - expected
    weights = (
        lookup(
            tag_word_counts(tagged_posts, MIN_COOCCURRENCES), tag_priors, ["hashtag"]
        )
        .withColumn(
            "vote", to_fixed_point(residual / (F.col("word_posts") + SMOOTHING_POSTS))
        )
        .filter(
            poisson_log_likelihood_ratio(F.col("joint_posts"), expected) >= MIN_EVIDENCE
        )
    )
    fallback = tag_priors.orderBy(F.desc("share"), "hashtag").limit(1)
    return weights.unionByName(fallback, allowMissingColumns=True).select(
        "word", "hashtag", "vote", to_fixed_point(F.col("share")).alias("usual_share")
    )


def suggest_tags(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_hashtag``, the tag with the highest prior plus summed word weights."""
    post_words = posts.select(
        "post_id", F.array_distinct(extract_words("content")), F.lit(1)
    )
    weights = filter_not_null(model, "word").select(
        "word", "hashtag", "vote", "usual_share"
    )
    top_tags = top_choices(
        post_words.toDF("owner", "voters", "divisor"),
        weights.toDF("voter", "choice", "vote", "base"),
        1,
    )
    predictions = top_tags.select("owner", "choice").toDF("post_id", "winner")
    fallback = model.filter(F.col("word").isNull()).select("hashtag").scalar()
    return posts.join(predictions, "post_id", "left").select(
        *posts.columns, F.coalesce("winner", fallback).alias("suggested_hashtag")
    )


def suggest_hashtags(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which stock a post is about, so that untagged posts can be assigned a tag.

    Trains on posts before the cutoff, then saves and reloads the model. Returns a suggestion for
    each newer post and, if the post has tags, whether the suggestion matches one of them.
    """
    posts = filter_not_null(read_table(spark, data_dir, "stored_posts"), "content")
    model_table = FolderTable(
        spark, work_folder(spark, "tag-model"), WORD_WEIGHT_SCHEMA
    )
    model_table.replace(train_tag_model(posts.filter(sent_before(training_cutoff))))
    is_hit = F.array_contains(distinct_tags("hashtags"), F.col("suggested_hashtag"))
    return suggest_tags(
        posts.filter(~sent_before(training_cutoff)), model_table.read()
    ).select(
        "post_id",
        has_tags("hashtags").alias("has_tags"),
        "suggested_hashtag",
        F.when(has_tags("hashtags"), is_hit.eqNullSafe(True)).alias("is_hit"),
    )
