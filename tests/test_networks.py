"""Test graph jobs against small reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from postflow.operators.communities import find_communities
from postflow.operators.graphs import (
    connected_components,
    find_roots,
    build_undirected_graph,
)
from tests.builders import create_df
from tests.results import read_table_rows, tags_by_sender, get_distinct_tags, values
from tests.running import parametrize_snapshots


def build_tag_adjacency(data_dir):
    """Return the sorted tags of the co-occurrence graph and its weighted adjacency matrix."""
    posts = read_table_rows(data_dir, "stored_posts")
    counts = Counter(
        pair
        for post in posts
        for pair in combinations(sorted(get_distinct_tags(post)), 2)
    )
    edges = {pair: count for pair, count in counts.items() if count > 2}
    tags = sorted({tag for pair in edges for tag in pair})
    weights = np.array([[edges.get((src, dst), 0) for dst in tags] for src in tags])
    return tags, weights + weights.T


def build_graph(spark, edges):
    return build_undirected_graph(
        create_df(spark, [(*edge, 1) for edge in edges], *"abw"), *"abw"
    )


@parametrize_snapshots("hashtag_pagerank", "odd", "sample")
def test_pagerank_matches_linear_system_solution(rows, data_dir):
    tags, weights = build_tag_adjacency(data_dir)
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(tags)) - 0.85 * weights / weighted_degrees
    scores = np.linalg.solve(coefficients, np.full(len(tags), 0.15 / len(tags)))
    assert [row[:2] for row in sorted(rows)] == list(zip(tags, weighted_degrees))
    assert [row.score for row in sorted(rows)] == pytest.approx(scores, rel=1e-8)


@parametrize_snapshots("sender_hashtag_hubs", "odd", "sample")
def test_hub_scores_match_ten_normalized_hits_iterations(rows, data_dir):
    sender_tags = tags_by_sender(read_table_rows(data_dir, "stored_posts"))
    senders = sorted(sender_tags)
    tags = sorted(set().union(*sender_tags.values()))
    adjacency = np.array(
        [[tag in sender_tags[sender] for tag in tags] for sender in senders],
        dtype=float,
    )
    sender_scores = np.ones(len(senders))
    for _ in range(10):
        tag_scores = sender_scores @ adjacency / (sender_scores @ adjacency).sum()
        sender_scores = adjacency @ tag_scores / (adjacency @ tag_scores).sum()
    nodes = [
        *(("hashtag", tag) for tag in tags),
        *(("sender", sender) for sender in senders),
    ]
    assert [row[:2] for row in sorted(rows)] == nodes
    assert [row.links for row in sorted(rows)] == [
        *adjacency.sum(axis=0),
        *adjacency.sum(axis=1),
    ]
    assert [row.score for row in sorted(rows)] == pytest.approx(
        [*tag_scores, *sender_scores]
    )


@parametrize_snapshots("hashtag_communities", "odd", "sample")
def test_communities_are_connected_and_labelled_by_min_hashtag(rows, data_dir):
    tags, weights = build_tag_adjacency(data_dir)
    assert [row[:2] for row in sorted(rows)] == list(zip(tags, weights.sum(axis=0)))
    for community in {row.community for row in rows}:
        members = [row for row in rows if row.community == community]
        assert community == min(row.hashtag for row in members)
        assert {row.community_size for row in members} == {len(members)}
        indices = [tags.index(row.hashtag) for row in members]
        adjacency = weights[np.ix_(indices, indices)] + np.eye(len(indices)) > 0
        assert np.linalg.matrix_power(adjacency, len(indices)).all()


@parametrize_snapshots("hashtag_communities", "sample")
def test_communities_have_high_modularity(rows, data_dir):
    _, weights = build_tag_adjacency(data_dir)
    normalized_weights = weights / weights.sum()
    null_model = np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )
    labels = np.array([row.community for row in sorted(rows)])
    assert (normalized_weights - null_model)[labels[:, None] == labels].sum() >= 0.6


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [[f"{letter}{number}" for number in range(5)] for letter in "abcd"]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    ring_edges = [
        (left[4], right[3]) for left, right in pairwise([*cliques, cliques[0]])
    ]
    labels = find_communities(build_graph(spark, clique_edges + ring_edges))
    expected = [(node, clique[0]) for clique in cliques for node in clique]
    assert values(labels, "node", "label") == expected


def test_long_path_with_random_node_order_is_one_component(spark):
    path = Random(3).sample(range(60), 60)
    labels = connected_components(build_graph(spark, [*pairwise(path), (100, 101)]))
    expected = [*((node, 0) for node in range(60)), (100, 100), (101, 100)]
    assert values(labels, "node", "label") == expected


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    roots = find_roots(create_df(spark, chain + cycles, "node", "parent"))
    assert values(roots, "node", "root", "depth") == [
        (node, 0, node) for node in range(70)
    ]
