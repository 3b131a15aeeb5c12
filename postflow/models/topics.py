"""Topic modelling over all posts, tagged or not.

Posts are too short to compare by word overlap. Reflective random indexing (Cohen, Schvaneveldt and
Widdows, 2010) therefore embeds each word using the words it co-occurs with, and each post as the
sum of its word vectors. Topics are clusters of the post vectors. The vocabulary stays in a
DataFrame, so its size does not need to be capped.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.clock import tehran_day
from postflow.functions.text import extract_words
from postflow.models.training import repartition_deterministically
from postflow.operators.cooccurrence import poisson_log_likelihood_ratio
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, filter_not_null
from postflow.operators.ranking import top_per_key
from postflow.operators.vectors import with_unit_vector
from postflow.session import materialize
from postflow.sources.snapshots import read_table

NUM_TOPICS = 12
NUM_TOP_WORDS = 8
DIMENSIONS = 48
ITERATIONS = 15
POSTS_PER_TASK = 20_000

# Clusters whose centroids have at least this cosine similarity are merged into one topic.
TOPIC_MERGE_SIMILARITY = 0.8


def assign_topics(posts: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Return ``post_id``, ``send_day``, distinct ``words`` and ``topic`` for each post with words.

    There are at most ``num_topics`` topics, numbered from 0.
    """
    tokenized = posts.select(
        "post_id",
        tehran_day("send_time").alias("send_day"),
        F.array_distinct(extract_words("content")).alias("words"),
    )
    tokenized = materialize(tokenized).filter(F.size("words") > 0)
    vectors = repartition_deterministically(
        _post_vectors(tokenized), "post_id", POSTS_PER_TASK
    )
    if vectors.isEmpty():
        return tokenized.withColumn("topic", F.lit(0))
    vectors = vectors.withColumn("vector", array_to_vector("vector"))
    model = KMeans(featuresCol="vector", k=num_topics, seed=1, maxIter=ITERATIONS).fit(
        vectors
    )
    topic = F.lit(_merge_similar_clusters(np.array(model.clusterCenters())))[
        F.col("prediction")
    ]
    return tokenized.join(
        model.transform(vectors).select("post_id", topic.alias("topic")), "post_id"
    )


def daily_topics(posts: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Return each topic's top words, post count and share of assigned posts per Tehran day."""
    assignments = materialize(assign_topics(posts, num_topics))
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("send_day"))
    return (
        count_posts(filter_not_null(assignments, "send_day"), "topic", "send_day")
        .join(_top_topic_words(assignments), "topic")
        .select("topic", "leading_words", "send_day", "posts", share.alias("share"))
    )


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover discussion topics beyond individual tags and track them from day to day.

    Returns one row per topic and Tehran day, with the topic's top words.
    """
    return daily_topics(read_table(spark, data_dir, "stored_posts"))


def _post_vectors(tokenized: DataFrame) -> DataFrame:
    """Embed each post as the normalized sum of its words' mean-centred context vectors.

    Words are weighted by IDF, while smoothing shrinks the context vectors of rare words.
    """
    num_posts = tokenized.count()
    post_words = tokenized.select("post_id", F.explode("words").alias("word"))
    vocabulary = count_posts(post_words, "word").withColumns(
        {"rarity": F.log((num_posts + 1) / F.col("posts")), "signs": F.xxhash64("word")}
    )
    contexts = materialize(
        _context_vectors(tokenized, post_words, materialize(vocabulary))
    )
    mean_context = F.lit(
        contexts.agg(_per_dimension_sums("nvl(sum(sums[{0}]) / sum(posts), 0)"))
        .first()
        .sums
    )
    embedding_sql = (
        f"rarity * (sums[{{0}}] - posts * usual[{{0}}]) / (posts + sqrt({num_posts}))"
    )
    embeddings = contexts.withColumn("usual", mean_context).select(
        "word", _per_dimension_sums(embedding_sql)
    )
    by_post = lookup(post_words, materialize(embeddings), ["word"]).groupBy("post_id")
    return with_unit_vector(
        by_post.agg(_per_dimension_sums("sum(sums[{0}])")), F.col("sums")
    ).drop("sums")


def _context_vectors(
    tokenized: DataFrame, post_words: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Sum the mean random index vectors of each word's posts, excluding its own contribution."""
    index_sql = "rarity * (2 * getbit(signs, {0}) - 1)"
    post_means = (
        lookup(post_words, vocabulary, ["word"])
        .groupBy("post_id")
        .agg(_per_dimension_sums(f"avg({index_sql})"))
    )
    return (
        tokenized.join(post_means.hint("merge"), "post_id")
        .select(
            F.explode("words").alias("word"),
            "sums",
            (1 / F.size("words")).alias("share"),
        )
        .groupBy("word")
        .agg(_per_dimension_sums("sum(sums[{0}])"), F.sum("share").alias("own_share"))
        .join(vocabulary.hint("merge"), "word")
        .withColumn(
            "sums", _per_dimension_sums(f"sums[{{0}}] - own_share * {index_sql}")
        )
    )


def _per_dimension_sums(sql_template: str) -> Column:
    """Build the ``sums`` array by substituting each dimension for ``{0}`` in ``sql_template``."""
    return F.expr(
        f"array({', '.join(map(sql_template.format, range(DIMENSIONS)))})"
    ).alias("sums")


def _merge_similar_clusters(centroids: np.ndarray) -> list[int]:
    """Map each cluster to a topic ID, transitively merging clusters with similar centroids."""
    unit_vectors = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )
    is_similar = (unit_vectors @ unit_vectors.T >= TOPIC_MERGE_SIMILARITY) | np.eye(
        len(centroids), dtype=bool
    )
    component_ids = np.linalg.matrix_power(is_similar, len(centroids)).argmax(axis=1)
    return np.unique(component_ids, return_inverse=True)[1].tolist()


def _top_topic_words(assignments: DataFrame) -> DataFrame:
    """Return the most overrepresented words per ``topic``, ranked by log-likelihood ratio."""
    share = F.col("posts") / assignments.agg(F.count("*")).scalar()
    topic_shares = count_posts(assignments, "topic").select(
        "topic", share.alias("share")
    )
    word_posts = F.sum("posts").over(Window.partitionBy("word"))
    counts = (
        count_posts(
            assignments.select("topic", F.explode("words").alias("word")),
            "topic",
            "word",
        )
        .join(F.broadcast(topic_shares), "topic")
        .withColumn("expected", word_posts * F.col("share"))
    )
    order = [
        poisson_log_likelihood_ratio(F.col("posts"), F.col("expected")).desc(),
        F.desc("posts"),
        "word",
    ]
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    top_words = top_per_key(counts, ["topic"], order, NUM_TOP_WORDS, "rank")
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, ",").alias("leading_words")
    )
