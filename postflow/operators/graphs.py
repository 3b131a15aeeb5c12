"""Graph algorithms implemented as iterative joins and aggregations.

An undirected graph is a DataFrame of ``node``, ``neighbour`` and ``weight`` that stores each edge
in both directions. Joins use ``lookup`` so that high-degree nodes do not cause straggler tasks,
and lineage is truncated every few iterations by checkpointing to the shared directory.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.joins import (
    Lookup,
    lookup,
    choose_lookup_for_size,
    prepare_lookup,
)
from postflow.session import materialize, materialize_step

STEPS_PER_CHECKPOINT = 5


def build_undirected_graph(
    edges: DataFrame, src_col: str, dst_col: str, weight_col: str
) -> DataFrame:
    """Build a materialized undirected graph from ``edges`` listed in one direction only."""
    directions = [
        F.struct(F.col(source).alias("node"), F.col(target).alias("neighbour"))
        for source, target in ((src_col, dst_col), (dst_col, src_col))
    ]
    return materialize(
        edges.select(F.inline(F.array(*directions)), F.col(weight_col).alias("weight"))
    )


def node_strengths(graph: DataFrame) -> DataFrame:
    """Return the ``strength`` (weighted degree) of each ``node``."""
    return graph.groupBy("node").agg(F.sum("weight").alias("strength"))


def choose_node_join(graph: DataFrame) -> Lookup:
    """Choose a join strategy for tables mapping each ``node`` to a node and up to two numbers."""
    longest_id = graph.agg(F.max_by("node", F.octet_length("node"))).scalar()
    nodes = graph.select("node").distinct()
    return choose_lookup_for_size(
        nodes.withColumns({"label": longest_id, "one": F.lit(0), "other": F.lit(0)})
    )


def relabel(df: DataFrame, node_col: str, labels: DataFrame, join: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its ``label``, leaving unlabelled nodes unchanged."""
    labels = labels.select(F.col("node").alias(node_col), F.col("label").alias("_new"))
    labelled = join(df, labels, [node_col], "left")
    return labelled.withColumn(node_col, F.coalesce("_new", node_col)).select(
        *df.columns
    )


def merge_nodes(graph: DataFrame, labels: DataFrame, join: Lookup) -> DataFrame:
    """Contract nodes with the same ``label`` into one; their internal edges become a self-loop."""
    merged = relabel(relabel(graph, "node", labels, join), "neighbour", labels, join)
    return materialize(
        merged.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )


def find_roots(parents: DataFrame, join: Lookup = lookup) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given its ``parent`` (null for roots).

    Uses pointer jumping, so a chain of length n takes log n iterations. Nodes whose chain leads to
    a cycle are dropped; they are the only ones left once an iteration resolves no new nodes.
    """
    is_root = F.col("parent").isNull()
    frontier = parents.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
    )
    resolved: list[DataFrame] = []
    while True:
        num_resolved, frontier_size = frontier.agg(
            F.count_if("arrived"), F.count("*")
        ).first()
        all_nodes = reduce(DataFrame.union, resolved, frontier)
        resolved.append(frontier.filter("arrived"))
        if num_resolved in (0, frontier_size):
            return reduce(DataFrame.union, resolved).drop("arrived")
        ancestors = all_nodes.toDF("root", "next", "further", "arrived")
        jumped = join(
            frontier.filter(~F.col("arrived")).drop("arrived"), ancestors, ["root"]
        )
        depth = F.col("depth") + F.col("further")
        frontier = materialize_step(
            jumped.select(
                "node", F.col("next").alias("root"), depth.alias("depth"), "arrived"
            )
        )


def connected_components(graph: DataFrame, join: Lookup = lookup) -> DataFrame:
    """Label each ``node`` that has an edge with the smallest node ID in its connected component.

    Each node takes its smallest neighbour as its parent if that is smaller than itself, and each
    tree is contracted into its root. Two iterations at least halve the number of nodes with edges.
    """
    labels = None
    while True:
        min_neighbour = F.min("neighbour")
        parents = graph.groupBy("node").agg(
            F.when(min_neighbour < F.col("node"), min_neighbour).alias("parent")
        )
        roots = (
            find_roots(materialize_step(parents), join)
            .drop("depth")
            .toDF("node", "label")
        )
        labels = (
            roots
            if labels is None
            else materialize(relabel(labels, "label", roots, join))
        )
        graph = merge_nodes(graph, roots, join).filter(
            F.col("node") != F.col("neighbour")
        )
        if graph.isEmpty():
            return labels


def pagerank(
    graph: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the ``strength`` and weighted PageRank ``score`` of each ``node``.

    Iterates until every node's relative residual is within ``tolerance``. The transition
    matrix of an undirected graph has real eigenvalues, so the second-order Richardson iteration
    applies (Golub and Varga, 1961); it needs about a third of the steps of plain power iteration.
    """
    nodes = materialize(node_strengths(graph))
    uniform_score = F.lit(1 / max(nodes.count(), 1))
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    transition_prob = (F.col("weight") / F.col("strength")).alias("share")
    # A self-loop with a null share carries a node's last two scores into the next aggregation.
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), F.lit(None).alias("share")
    )
    transitions = lookup(graph, nodes, ["node"]).select(
        "node", "neighbour", transition_prob
    )
    edges = materialize(transitions.union(self_loops))

    scores = nodes.select(
        "node", uniform_score.alias("score"), uniform_score.alias("before")
    )
    join_scores = prepare_lookup(edges, scores, ["node"])
    is_self_loop = F.col("share").isNull()
    current, previous = (
        F.max(F.when(is_self_loop, F.col(name))) for name in ("score", "before")
    )
    power_update = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = (
                join_scores(scores.select("node", "score", "before"))
                .groupBy(F.col("neighbour").alias("node"))
                .agg(
                    (previous + relaxation * (power_update - previous)).alias("score"),
                    current.alias("before"),
                    (F.abs(power_update - current) > tolerance * F.abs(current)).alias(
                        "is_off"
                    ),
                )
            )
        scores = materialize(scores)
        if scores.filter("is_off").isEmpty():
            return nodes.join(
                scores.select("node", F.col("before").alias("score")), "node"
            )


def hubs_and_authorities(
    edges: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Compute HITS ``hub`` and ``authority`` scores from distinct, materialized ``edges``.

    Every hub starts at 1. The updates are linear, so normalizing each side to a sum of 1 at the end
    is equivalent to normalizing after every step. A step multiplies scores by at most the number
    of edges, so doubles do not overflow within 24 iterations over 10^12 edges.
    """

    def init_scores(node_col: str) -> DataFrame:
        return materialize(
            edges.select(node_col).distinct().withColumn("score", F.lit(1.0))
        )

    def sum_scores(contributions: DataFrame, node_col: str) -> DataFrame:
        return contributions.groupBy(node_col).agg(F.sum("score").alias("score"))

    def normalize_scores(scores: DataFrame) -> DataFrame:
        return scores.withColumn(
            "score", F.col("score") / scores.agg(F.sum("score")).scalar()
        )

    hubs = init_scores("hub")
    authorities = init_scores("authority")
    join_hub_scores = prepare_lookup(edges, hubs, ["hub"])
    join_authority_scores = prepare_lookup(edges, authorities, ["authority"])
    for _ in range(iterations):
        authorities = materialize(sum_scores(join_hub_scores(hubs), "authority"))
        hubs = sum_scores(join_authority_scores(authorities), "hub")
    return normalize_scores(materialize(hubs)), normalize_scores(authorities)
