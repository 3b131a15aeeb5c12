"""Segment regular senders by posting behavior using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.clock import tehran_hour
from postflow.functions.text import has_tags
from postflow.models.training import repartition_deterministically
from postflow.operators.posts import filter_not_null
from postflow.sources.snapshots import read_table

FEATURE_COLUMNS = ("tagged_share", "twit_share", "morning_share", "log_length")
MIN_POSTS = 3
PLAIN_POST_TYPE = "twit"
MORNING_HOURS = (9, 12)

# k-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
SENDERS_PER_TASK = 100_000


def compute_sender_features(posts: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each sender with at least ``MIN_POSTS`` timestamped posts."""
    post_count = F.count("*")
    avg_length = F.sum(F.coalesce(F.length("content"), F.lit(0))) / post_count
    is_morning = tehran_hour("send_time").between(*MORNING_HOURS)
    return (
        filter_not_null(posts, "send_time", "sender_username")
        .groupBy("sender_username")
        .agg(
            (F.count_if(has_tags("hashtags")) / post_count).alias("tagged_share"),
            (F.count_if(F.col("post_type") == PLAIN_POST_TYPE) / post_count).alias(
                "twit_share"
            ),
            (F.count_if(is_morning) / post_count).alias("morning_share"),
            F.log1p(avg_length).alias("log_length"),
            post_count.alias("posts"),
        )
        .filter(F.col("posts") >= MIN_POSTS)
        .drop("posts")
    )


def segment_senders(posts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each regular sender's features and ``segment``, numbered by ascending tagged share."""
    features = repartition_deterministically(
        compute_sender_features(posts), "sender_username", SENDERS_PER_TASK
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(F.array(*_standardize_features(features)))
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_segments, maxIter=MAX_ITERATIONS, tol=1e-3, solver="row")
    models = [kmeans.setSeed(seed).fit(vectors) for seed in SEEDS]
    best_model = min(
        models,
        key=lambda model: _round_to_significant_digits(model.summary.trainingCost),
    )
    centroids = [
        tuple(map(_round_to_significant_digits, centroid))
        for centroid in best_model.clusterCenters()
    ]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = F.lit(segment_ids)[F.col("prediction")]
    return best_model.transform(vectors).select(
        *features.columns, segment.alias("segment")
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular senders into four segments by posting behavior.

    Returns one row per sender with at least three timestamped posts.
    """
    return segment_senders(read_table(spark, data_dir, "stored_posts"))


def _standardize_features(features: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance; constant features become 0."""
    stats = features.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) == F.max(name))
            for name in FEATURE_COLUMNS
        ]
    ).first()
    return [
        (
            F.lit(0.0)
            if is_constant
            else (F.col(name) - _round_to_significant_digits(mean))
            / _round_to_significant_digits(stddev)
        )
        for name, (mean, stddev, is_constant) in zip(FEATURE_COLUMNS, stats)
    ]


def _round_to_significant_digits(value: float) -> float:
    """Round to nine significant digits, as a sum's last digits depend on task completion order."""
    return float(f"{value:.9g}")
