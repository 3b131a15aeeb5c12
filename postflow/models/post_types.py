"""Classify a post's type from its text, using naive Bayes over informative words.

Misaligned columns can produce any number of spurious types, so the model is a sparse table rather
than a dense type-by-word matrix. There is no limit on the number of types or the vocabulary size.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import WORD_CHARACTER
from postflow.models.training import TRAINING_CUTOFF, to_fixed_point, sent_before
from postflow.operators.cooccurrence import poisson_log_likelihood_ratio
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, filter_not_null
from postflow.operators.ranking import most_frequent
from postflow.session import materialize, work_folder
from postflow.sources.commits import FolderTable
from postflow.sources.snapshots import read_table

# Pseudo-count that smooths each word's type distribution toward the class priors.
SHRINKAGE_POSTS = 2

# Appended to every text's words so that the most frequent type is always a candidate.
BIAS_TOKEN = ""

WEIGHT_SCHEMA = "word string, type string, weight bigint, log_share bigint"


@dataclass(frozen=True)
class PostTypeModel:
    """Sparse ``weights`` that each ``word`` adds to the log prior (``log_share``) of a ``type``."""

    weights: DataFrame

    def transform(self, posts: DataFrame) -> DataFrame:
        """Add the ``predicted_type`` of each post's content; null if no type was learned."""
        words = posts.select(
            "post_id", F.explode(F.array_append(_words(), BIAS_TOKEN)).alias("word")
        )
        predictions = (
            lookup(words, self.weights, ["word"])
            .groupBy("post_id", "type")
            .agg((F.sum("weight") + F.max("log_share")).alias("score"))
            .groupBy("post_id")
            .agg(most_frequent("type", "score").alias("predicted_type"))
        )
        return posts.join(predictions, "post_id", "left")


def train_type_model(posts: DataFrame) -> PostTypeModel:
    """Train on all ``posts`` with non-null content and type.

    Most words are uninformative, and their combined noise would outweigh the few informative ones.
    A word is selected if its overrepresentation in some type passes the Bayesian information
    criterion. It gets a weight for that type and for any type with an expected count of at least 1.
    """
    labeled = filter_not_null(posts, "content", "post_type").withColumnRenamed(
        "post_type", "type"
    )
    type_counts = materialize(count_posts(labeled, "type"))
    num_posts = type_counts.agg(F.sum("posts")).first()[0] or 1
    priors = type_counts.select("type", (F.col("posts") / num_posts).alias("share"))
    joint_counts = materialize(
        count_posts(
            labeled.select("type", F.explode(_words()).alias("word")), "word", "type"
        )
    )
    word_counts = materialize(
        joint_counts.groupBy("word").agg(F.sum("posts").alias("word_posts"))
    )
    stats = lookup(lookup(joint_counts, word_counts, ["word"]), priors, ["type"])

    expected = F.col("word_posts") * F.col("share")
    is_informative = (
        poisson_log_likelihood_ratio(F.col("posts"), expected)
        > F.log(F.lit(num_posts)) / 2
    )
    vocabulary = materialize(stats.filter(is_informative).select("word").distinct())
    weight = F.log1p(F.col("posts") / (SHRINKAGE_POSTS * F.col("share")))
    selected = lookup(
        stats.filter(is_informative | (expected >= 1)),
        vocabulary,
        ["word"],
        "left_semi",
    )
    fallback = priors.orderBy(F.desc("share"), "type").limit(1)
    return PostTypeModel(
        selected.select("word", "type", "posts", "share")
        .union(fallback.select(F.lit(BIAS_TOKEN), "type", F.lit(0), "share"))
        .select(
            "word",
            "type",
            to_fixed_point(weight).alias("weight"),
            to_fixed_point(F.log("share")).alias("log_share"),
        )
    )


def classify_post_type(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict post types from text, to label posts with a missing type.

    Trains on labeled posts sent before ``training_cutoff``, then saves and reloads the model.
    Returns the stored and predicted type of every other post with content.
    """
    posts = filter_not_null(read_table(spark, data_dir, "stored_posts"), "content")
    is_training = (
        sent_before(training_cutoff) & F.col("post_type").isNotNull()
    ).eqNullSafe(True)
    model_table = FolderTable(spark, work_folder(spark, "type-model"), WEIGHT_SCHEMA)
    model_table.replace(train_type_model(posts.filter(is_training)).weights)
    predictions = PostTypeModel(model_table.read()).transform(
        posts.filter(~is_training)
    )
    return predictions.select("post_id", "post_type", "predicted_type")


def _words() -> Column:
    words = F.regexp_extract_all(F.lower("content"), F.lit(f"{WORD_CHARACTER}+"), 0)
    return F.array_distinct(words)
