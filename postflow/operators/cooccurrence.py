"""Tag-tag and tag-word co-occurrence counts within posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import distinct_tags, extract_words
from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts, filter_not_null
from postflow.session import materialize, shuffle_partitions

# Posts with more tags ("wide" posts) are split into blocks of this size and paired across tasks.
TAGS_PER_BLOCK = 64
TILE_SIDE = 512


def tag_sets(posts: DataFrame) -> DataFrame:
    """Return each distinct, non-empty, sorted ``tags`` set with a ``set_id`` and post count."""
    tags = posts.select(F.sort_array(distinct_tags("hashtags")).alias("tags"))
    set_counts = count_posts(tags, "tags").withColumn(
        "set_id", F.monotonically_increasing_id()
    )
    return materialize(set_counts).filter(F.size("tags") > 0)


def tag_totals(set_counts: DataFrame) -> DataFrame:
    """Count ``posts`` per ``hashtag`` from the output of ``tag_sets``."""
    exploded = set_counts.select(F.explode("tags").alias("hashtag"), "posts")
    return exploded.groupBy("hashtag").agg(F.sum("posts").alias("posts"))


def frequent_pairs(set_counts: DataFrame, min_posts: int) -> DataFrame:
    """Return exact counts for pairs ``hashtag_a`` < ``hashtag_b`` in at least ``min_posts`` posts.

    Pairs are generated once per distinct tag set, not per post, and summed before the shuffle.
    """
    is_wide = F.size("tags") > TAGS_PER_BLOCK
    block_pairs = set_counts.filter(~is_wide).select(
        F.col("tags").alias("left"), F.col("tags").alias("right"), "posts"
    )
    if not set_counts.filter(is_wide).isEmpty():
        frequent_tags = materialize(
            tag_totals(set_counts).filter(F.col("posts") >= min_posts).drop("posts")
        )
        block_pairs = block_pairs.union(
            _build_block_pairs(set_counts.filter(is_wide), frequent_tags)
        )
    return (
        block_pairs.select(F.explode("left").alias("hashtag_a"), "right", "posts")
        .select("hashtag_a", F.explode("right").alias("hashtag_b"), "posts")
        .filter(F.col("hashtag_a") < F.col("hashtag_b"))
        .groupBy("hashtag_a", "hashtag_b")
        .agg(F.sum("posts").alias("pair_posts"))
        .filter(F.col("pair_posts") >= min_posts)
    )


def tag_word_counts(posts: DataFrame, min_joint_posts: int) -> DataFrame:
    """Count ``joint_posts`` per ``hashtag`` and ``word``, with the word's total in ``word_posts``.

    For wide posts, tags and words too rare to reach ``min_joint_posts`` are pruned first, and the
    remaining pairs are generated in tiles.
    """
    tags = F.col("tags")
    is_wide = F.size("tags") > TAGS_PER_BLOCK
    posts = posts.withColumn("tags", distinct_tags("hashtags"))
    word = F.explode(F.array_distinct(extract_words("content"))).alias("word")
    # Add a null sentinel tag to every post, so that the same pass also computes per-word totals.
    narrow_tags = F.when(is_wide, F.array()).otherwise(tags)
    tags_with_sentinel = F.array_append(narrow_tags, F.lit(None).cast("string"))
    words = posts.withColumn("tags", tags_with_sentinel).select("tags", word)
    pairs = words.select(F.explode("tags").alias("hashtag"), "word")
    if not (wide_posts := posts.filter(is_wide)).isEmpty():
        tag = F.explode("tags").alias("hashtag")
        join_sides = [
            _filter_frequent_members(wide_posts, posts, member, min_joint_posts)
            for member in (tag, word)
        ]
        pairs = pairs.union(tiled_pairs(*join_sides, "post_id"))
    counts = count_posts(pairs, "hashtag", "word")
    counts = materialize(counts.filter(F.col("posts") >= min_joint_posts))
    word_counts = (
        counts.filter(F.col("hashtag").isNull())
        .drop("hashtag")
        .toDF("word", "word_posts")
    )
    joint_counts = filter_not_null(counts, "hashtag").withColumnRenamed(
        "posts", "joint_posts"
    )
    return lookup(joint_counts, word_counts, ["word"])


def tiled_pairs(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the Cartesian product of ``left`` and ``right`` values within each ``join_key``.

    Each side is read twice and must have exactly one non-key column. Skewed keys with many values
    on both sides are split into tiles, which are distributed across tasks.
    """
    [left_col], [right_col] = (side.drop(join_key).columns for side in (left, right))
    return (
        _split_into_blocks(left, join_key, left_col)
        .join(_split_into_blocks(right, join_key, right_col).hint("merge"), join_key)
        .repartition(shuffle_partitions(left.sparkSession))
        .select(F.explode(left_col).alias(left_col), right_col)
        .withColumn(right_col, F.explode(right_col))
    )


def poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``observed`` exceeds ``expected``, otherwise 0."""
    ratio = observed * F.log(observed / expected) - (observed - expected)
    return F.when(observed > expected, ratio).otherwise(0.0)


def _split_into_blocks(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Hash each key's values into blocks, sorted so that task retries produce the same tiles."""
    skewed_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > TILE_SIDE)
    )
    block = F.pmod(F.xxhash64(value_col), F.ceil(F.col("count") / TILE_SIDE))
    grouped = lookup(df, skewed_keys, [key], "left").groupBy(key, block.alias("block"))
    return grouped.agg(F.sort_array(F.collect_list(value_col)).alias(value_col)).drop(
        "block"
    )


def _filter_frequent_members(
    wide_posts: DataFrame, all_posts: DataFrame, member: Column, min_posts: int
) -> DataFrame:
    """Return ``post_id`` and each wide post ``member`` found in at least ``min_posts`` overall."""
    members = all_posts.select(member)
    frequent_members = count_posts(members, *members.columns).filter(
        F.col("posts") >= min_posts
    )
    wide_members = wide_posts.select("post_id", member)
    return materialize(
        lookup(
            wide_members, materialize(frequent_members), members.columns, "left_semi"
        )
    )


def _build_block_pairs(wide_sets: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Pair the blocks of each wide tag set, after pruning tags too rare for a frequent pair."""
    members = wide_sets.select("set_id", "posts", F.explode("tags").alias("hashtag"))
    pruned = (
        lookup(members, frequent_tags, ["hashtag"], "left_semi")
        .groupBy("set_id", "posts")
        .agg(F.sort_array(F.collect_list("hashtag")).alias("tags"))
    )
    num_tags = F.size("tags")
    block_size = F.lit(TAGS_PER_BLOCK)
    return (
        pruned.withColumn(
            "left_from", F.explode(F.sequence(F.lit(1), num_tags, block_size))
        )
        .withColumn(
            "right_from", F.explode(F.sequence("left_from", num_tags, block_size))
        )
        .select(
            F.slice("tags", F.col("left_from"), block_size).alias("left"),
            F.slice("tags", F.col("right_from"), block_size).alias("right"),
            "posts",
        )
        .repartition(shuffle_partitions(wide_sets.sparkSession))
    )
