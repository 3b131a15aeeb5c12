"""Embed hashtags by their context words and find related tags by vector similarity.

A tag's vector is a projection of its positive pointwise mutual information (PPMI) with all of its
context words (Levy and Goldberg, 2014). Other tags are not context words, so two tags can be
related without ever co-occurring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.cooccurrence import tag_word_counts
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, filter_not_null, explode_tags
from postflow.operators.vectors import nearest_vectors, sparse_random_projection
from postflow.session import materialize
from postflow.sources.snapshots import read_table

DIMENSIONS = 256

# PMI floor: even weakly associated words get a small weight, so no tag is left without a vector.
MIN_INFORMATION = 0.01


def build_context_vectors(posts: DataFrame) -> DataFrame:
    """Return a unit ``vector`` for each ``hashtag`` that co-occurs with at least one word."""
    text_posts = filter_not_null(posts, "content")
    tag_counts = materialize(
        count_posts(explode_tags(text_posts), "hashtag", name="tag_posts")
    )
    expected = F.col("word_posts") * (F.col("tag_posts") / max(text_posts.count(), 1))
    # Add-one smoothing keeps a single chance co-occurrence from looking significant.
    pmi = F.log((F.col("joint_posts") + 1) / (expected + 1))
    weight = F.greatest(pmi, F.lit(MIN_INFORMATION)) * F.log1p("joint_posts")
    pair_counts = lookup(
        tag_word_counts(text_posts, min_joint_posts=1), tag_counts, ["hashtag"]
    )
    return sparse_random_projection(
        pair_counts.withColumn("weight", weight), "hashtag", DIMENSIONS
    )


def find_similar_tags(posts: DataFrame, limit: int = 5) -> DataFrame:
    """Return up to ``limit`` nearest neighbors of each tag with a vector, breaking ties by name.

    ``similarity`` is the cosine similarity of the two vectors. ``posts_together`` can be 0.
    """
    neighbors = nearest_vectors(
        materialize(build_context_vectors(posts)), "hashtag", limit
    )
    related = materialize(
        neighbors.toDF("hashtag", "related_hashtag", "similarity", "line_no")
    )
    return (
        related.join(
            _count_cooccurrences(posts, related), ["hashtag", "related_hashtag"], "left"
        )
        .fillna(0, ["posts_together"])
        .select("hashtag", "line_no", "related_hashtag", "similarity", "posts_together")
    )


def related_hashtags_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks discussed in similar terms, even if they never appear in the same post.

    Returns up to five ranked rows for each tag that co-occurs with at least one word.
    """
    return find_similar_tags(read_table(spark, data_dir, "stored_posts"))


def _count_cooccurrences(posts: DataFrame, related: DataFrame) -> DataFrame:
    post_tags = explode_tags(posts.filter(F.col("hashtags").contains(",")), "post_id")
    pairs = related.select("hashtag", "related_hashtag")
    other_tags = post_tags.withColumnRenamed("hashtag", "related_hashtag").hint("merge")
    cooccurrences = lookup(post_tags, pairs, ["hashtag"]).join(
        other_tags, other_tags.columns, "left_semi"
    )
    return count_posts(cooccurrences, *pairs.columns, name="posts_together")
