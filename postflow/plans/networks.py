"""Graph analysis of posts: tag co-occurrence, sender-tag relationships and quote threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.json_values import parse_json_string
from postflow.operators.communities import find_communities
from postflow.operators.cooccurrence import frequent_pairs, tag_sets, tag_totals
from postflow.operators.graphs import (
    connected_components,
    find_roots,
    hubs_and_authorities,
    choose_node_join,
    node_strengths,
    pagerank,
    build_undirected_graph,
)
from postflow.operators.joins import lookup
from postflow.operators.messages import parse_payloads
from postflow.operators.posts import count_posts, sender_tag_counts
from postflow.operators.ranking import first_per_key
from postflow.schemas import LOG_ORDER
from postflow.session import materialize
from postflow.sources.snapshots import read_table

# Two tags share an edge if they co-occur in at least this many posts.
MIN_EDGE_POSTS = 3
HITS_ITERATIONS = 10


def tag_network(itemsets: DataFrame) -> DataFrame:
    """Build the undirected tag graph from ``tag_sets`` output, weighted by co-occurrence count."""
    return build_undirected_graph(
        frequent_pairs(itemsets, MIN_EDGE_POSTS), "hashtag_a", "hashtag_b", "pair_posts"
    )


def pairs_with_lift(posts: DataFrame) -> DataFrame:
    """Return frequently co-occurring tag pairs with their lift."""
    itemsets = tag_sets(posts)
    totals = materialize(tag_totals(itemsets).filter(F.col("posts") >= MIN_EDGE_POSTS))
    pairs = materialize(frequent_pairs(itemsets, MIN_EDGE_POSTS))
    for side in "ab":
        pairs = lookup(
            pairs, totals.toDF(f"hashtag_{side}", f"posts_{side}"), [f"hashtag_{side}"]
        )
    total_tagged = itemsets.agg(F.sum("posts").cast("double")).scalar()
    lift = (
        F.col("pair_posts")
        * total_tagged
        / (F.col("posts_a").cast("double") * F.col("posts_b"))
    )
    return pairs.select(
        "hashtag_a", "hashtag_b", "pair_posts", "posts_a", "posts_b", lift.alias("lift")
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks that are frequently mentioned in the same post.

    Returns one row per pair of tags that co-occur in at least three posts.
    """
    return pairs_with_lift(read_table(spark, data_dir, "stored_posts"))


def tag_components(posts: DataFrame) -> DataFrame:
    """Return each tag's connected component, labelled by its lexicographically smallest tag.

    An isolated tag forms its own component.
    """
    itemsets = tag_sets(posts)
    graph = tag_network(itemsets)
    tags = (
        itemsets.select(F.explode("tags").alias("node"))
        .distinct()
        .join(connected_components(graph, choose_node_join(graph)), "node", "left")
        .join(count_posts(graph, "node", name="links"), "node", "left")
        .select(
            F.col("node").alias("hashtag"),
            F.coalesce("label", "node").alias("component"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    tags_with_size = _with_group_size(tags, "component", "component_size")
    return tags_with_size.select("hashtag", "component", "component_size", "links")


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tag graph's connected components, separating niche topics from the main cluster.

    Returns one row per tag, with the label and size of its component.
    """
    return tag_components(read_table(spark, data_dir, "stored_posts"))


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tag centrality using weighted PageRank.

    Returns one row per tag with at least one edge. Scores sum to 1.
    """
    graph = tag_network(tag_sets(read_table(spark, data_dir, "stored_posts")))
    return pagerank(graph).withColumnRenamed("node", "hashtag")


def tag_communities(posts: DataFrame) -> DataFrame:
    """Return each connected tag's community, labelled by its lexicographically smallest tag."""
    graph = tag_network(tag_sets(posts))
    tags = node_strengths(graph).join(find_communities(graph), "node")
    columns = ("hashtag", "strength", "community")
    tags_with_size = _with_group_size(
        tags.toDF(*columns), "community", "community_size"
    )
    return tags_with_size.select(*columns, "community_size")


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer market sectors by running community detection on the tag co-occurrence graph.

    Returns one row per tag with at least one edge, with the label and size of its community.
    """
    return tag_communities(read_table(spark, data_dir, "stored_posts"))


def score_hubs(posts: DataFrame, iterations: int = HITS_ITERATIONS) -> DataFrame:
    """Compute HITS scores, with senders as hubs and tags as authorities."""
    edges = materialize(sender_tag_counts(posts).drop("posts").toDF("hub", "authority"))
    senders, tags = hubs_and_authorities(edges, iterations)

    def format_nodes(scores: DataFrame, node_col: str, kind: str) -> DataFrame:
        return scores.join(count_posts(edges, node_col, name="links"), node_col).select(
            F.lit(kind).alias("node_kind"),
            F.col(node_col).alias("node_name"),
            "links",
            "score",
        )

    return format_nodes(senders, "hub", "sender").union(
        format_nodes(tags, "authority", "hashtag")
    )


def sender_hashtag_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find influential senders and tags by running HITS on the sender-tag graph.

    Returns one row per sender and per tag. Scores sum to 1 within each node kind.
    """
    return score_hubs(read_table(spark, data_dir, "stored_posts"))


def trace_threads(messages: DataFrame) -> DataFrame:
    """Resolve each post's thread root, depth and thread size.

    All three are null for posts in a cycle and their descendants. A post whose parent is unknown
    (possibly deleted) is treated as a root.
    """
    parsed = parse_payloads(messages, "post_id").select(
        "post_id",
        parse_json_string(F.col("payload")["parentId"]).alias("parent_id"),
        *LOG_ORDER,
    )
    posts = materialize(first_per_key(parsed, ["post_id"], LOG_ORDER).drop(*LOG_ORDER))
    known_ids = posts.select(
        F.col("post_id").alias("parent_id"), F.col("post_id").alias("parent")
    )
    joined = lookup(posts, known_ids, ["parent_id"], "left")
    parents = materialize(joined.select(F.col("post_id").alias("node"), "parent"))
    roots = find_roots(parents, choose_node_join(parents))
    threads = _with_group_size(
        roots.toDF("post_id", "root_id", "depth"), "root_id", "thread_size"
    )
    return posts.join(threads, "post_id", "left").select(
        "post_id", "parent_id", "root_id", "depth", "thread_size"
    )


def quote_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quotes and replies into threads of arbitrary depth.

    Returns one row per post in the raw topic, using the parent id from its first message.
    """
    return trace_threads(read_table(spark, data_dir, "raw_messages"))


def _with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add each group's row count as ``output_col``, using an aggregation and a join to avoid skew.

    A window count would send the largest group, often most of the rows, to a single task.
    """
    df = materialize(df)
    return lookup(df, count_posts(df, group_col, name=output_col), [group_col])
