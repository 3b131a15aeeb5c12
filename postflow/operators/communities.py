"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.graphs import (
    connected_components,
    merge_nodes,
    choose_node_join,
    node_strengths,
    relabel,
)
from postflow.operators.joins import Lookup
from postflow.session import materialize, materialize_step

# All nodes move at once, so two could swap communities indefinitely. Each sweep therefore allows
# moves in one direction only: to a community with higher (True) or lower (False) total strength.
SWEEP_DIRECTIONS = (True, False, True)


def find_communities(graph: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` with a ``label``, the smallest node ID in its community.

    Nodes move to the neighbouring community with the highest modularity gain, then communities are
    contracted into single nodes. This repeats until a level gains less than ``min_gain``. All moves
    are based on integer sums, so the result is deterministic. Every community is connected.
    """
    total_weight = graph.agg(F.sum("weight")).first()[0]
    labels = graph.select("node", F.col("node").alias("label")).distinct()
    if total_weight is None:
        return labels
    join = choose_node_join(graph)
    level_graph = graph
    modularity = _modularity(graph, total_weight)
    while True:
        level_labels = _move_nodes(level_graph, total_weight, join)
        level_graph = merge_nodes(level_graph, level_labels, join)
        gain = _modularity(level_graph, total_weight) - modularity
        if gain > 0:
            labels = materialize(relabel(labels, "label", level_labels, join))
            modularity = modularity + gain
        if gain < min_gain:
            return _split_disconnected_communities(graph, labels, join)


def _modularity(graph: DataFrame, total_weight: int) -> float:
    """Compute modularity, treating each node of ``graph`` as its own community."""
    self_loop_weight = F.when(
        F.col("node") == F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    nodes = graph.groupBy("node").agg(
        F.sum(self_loop_weight).alias("inner"),
        F.sum("weight").cast("decimal(18, 0)").alias("strength"),
    )
    internal_weight, sum_of_squares = nodes.agg(
        F.sum("inner"), F.sum(F.col("strength") * F.col("strength"))
    ).first()
    return internal_weight / total_weight - int(sum_of_squares) / total_weight**2


def _move_nodes(graph: DataFrame, total_weight: int, join: Lookup) -> DataFrame:
    """Run the local moving phase from singleton communities and return each node's ``label``."""
    nodes = materialize(node_strengths(graph))
    edges = join(graph.filter(F.col("node") != F.col("neighbour")), nodes, ["node"])
    # A zero-weight self-loop makes a node's current community one of its candidates.
    self_loops = nodes.withColumns({"neighbour": F.col("node"), "weight": F.lit(0)})
    edges = materialize(edges.unionByName(self_loops))
    labels = nodes.withColumn("label", F.col("node"))
    for to_heavier in SWEEP_DIRECTIONS:
        community_strengths = labels.groupBy("label").agg(
            F.sum("strength").alias("mass")
        )
        neighbours = join(labels, community_strengths, ["label"]).select(
            F.col("node").alias("neighbour"), "label", "mass"
        )
        labelled_edges = join(edges, neighbours, ["neighbour"])
        labels = materialize_step(_sweep(labelled_edges, total_weight, to_heavier))
    return labels


def _sweep(edges: DataFrame, total_weight: int, to_heavier: bool) -> DataFrame:
    """Compute new labels from edges with the neighbouring community's ``label`` and ``mass``."""
    candidates = edges.groupBy("node", "strength", "label", "mass").agg(
        F.sum("weight").alias("weight"),
        F.bool_or(F.col("node") == F.col("neighbour")).alias("is_own"),
    )
    strength = F.col("strength")
    is_current = F.col("is_own")
    mass_excluding_node = F.col("mass") - F.when(is_current, strength).otherwise(0)
    gain = F.col("weight") - strength * (mass_excluding_node / total_weight)
    community = F.struct("mass", "label")
    best_moves = candidates.groupBy("node", "strength").agg(
        F.max_by(community, F.struct(gain, is_current, "label")).alias("best"),
        F.max(F.when(is_current, community)).alias("own"),
    )
    can_move = (F.col("best") > F.col("own")) == to_heavier
    label = F.when(can_move, F.col("best.label")).otherwise(F.col("own.label"))
    return best_moves.select("node", "strength", label.alias("label"))


def _split_disconnected_communities(
    graph: DataFrame, labels: DataFrame, join: Lookup
) -> DataFrame:
    """Split communities disconnected by the move of a bridge node. This never lowers modularity."""
    neighbour_labels = labels.select(
        F.col("node").alias("neighbour"), F.col("label").alias("other_label")
    )
    labelled_edges = join(
        join(graph, labels, ["node"]), neighbour_labels, ["neighbour"]
    )
    # Turn inter-community edges into self-loops so nodes without internal edges are not dropped.
    internal_neighbour = F.when(
        F.col("label") == F.col("other_label"), F.col("neighbour")
    )
    internal_edges = labelled_edges.select(
        "node", F.coalesce(internal_neighbour, "node").alias("neighbour"), "weight"
    )
    return connected_components(materialize(internal_edges), join)
