"""Test that approximate results stay within their error bounds."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from postflow.operators.similarity import nearest_sets
from postflow.plans.sketches import (
    merge_reach_sketches,
    daily_reach_sketches,
    find_heavy_hitter_tags,
    estimate_audience_overlap,
)
from postflow.sources.storage import Folder
from tests.builders import DAY, START, create_table_df, create_df, tagged
from tests.results import (
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    tags_by_sender,
    get_distinct_tags,
    values,
)
from tests.running import parametrize_snapshots, spark_run


def assert_close_estimates(rows, exact_rows):
    """Assert that rows match, allowing the last column to differ by 5% or 2."""
    exact = {row[:-1]: row[-1] for row in exact_rows}
    assert Counter(row[:-1] for row in rows) == Counter(list(exact))
    for row in rows:
        assert row[-1] == pytest.approx(exact[row[:-1]], rel=0.05, abs=2)


@pytest.fixture
def crowd(spark):
    """Return posts from more senders than a sketch can count exactly.

    All 60,000 senders use tag "a" on two days, and a third of them also use "b".
    """
    sender = F.col("id") % 60_000
    day = F.floor(F.col("id") / 60_000)
    return spark.range(120_000).select(
        sender.cast("string").alias("sender_username"),
        F.timestamp_seconds(START.timestamp() + day * DAY).alias("send_time"),
        F.when(sender % 3 == 0, "a,b").otherwise("a").alias("hashtags"),
    )


@parametrize_snapshots("hashtag_reach_approx", "odd", "large")
def test_reach_approximates_distinct_sender_count(rows, data_dir):
    assert_close_estimates(rows, run_duckdb_query("exact_hashtag_reach", data_dir))


@parametrize_snapshots("window_senders_stream_approx", "odd", "sample")
def test_window_senders_approximate_distinct_sender_count(rows, data_dir):
    assert_close_estimates(rows, run_duckdb_query("exact_window_senders", data_dir))


def test_high_cardinality_daily_sketches_stay_small_and_count_senders_once(crowd):
    sketches = daily_reach_sketches(crowd)
    assert max(map(len, values(sketches, "senders"))) < 8_300
    overall = merge_reach_sketches(sketches).filter(F.col("week_start").isNull())
    reach = dict(values(overall, "hashtag", "senders_estimate"))
    assert reach == pytest.approx({"a": 60_000, "b": 20_000}, rel=0.05)


def test_overlap_is_accurate_at_high_cardinality(crowd):
    [pair] = collect_rows(estimate_audience_overlap(crowd))
    assert pair[2:] == pytest.approx((60_000, 20_000), abs=3_000)


@parametrize_snapshots("audience_overlap_approx", "odd", "large")
def test_overlap_covers_all_pairs_of_top_tags(rows, data_dir):
    senders_by_tag = defaultdict(list)
    for post in read_table_rows(data_dir, "stored_posts"):
        for tag in get_distinct_tags(post) if post.sender_username is not None else ():
            senders_by_tag[tag].append(post.sender_username)
    top_tags = sorted(
        sorted(senders_by_tag, key=lambda tag: (-len(senders_by_tag[tag]), tag))[:20]
    )
    assert sorted(row[:2] for row in rows) == list(combinations(top_tags, 2))
    for row in rows:
        senders_a = set(senders_by_tag[row.hashtag_a])
        senders_b = set(senders_by_tag[row.hashtag_b])
        exact = (len(senders_a | senders_b), len(senders_a & senders_b))
        assert row[2:] == pytest.approx(exact, abs=max(2, 0.08 * exact[0]))


@parametrize_snapshots("heavy_hashtags_approx", "odd", "large")
def test_heavy_hitters_include_all_frequent_tags_and_no_rare_tags(rows, data_dir):
    exact = dict(run_duckdb_query("exact_hashtag_uses", data_dir))
    total = sum(exact.values())
    assert {row.total_uses for row in rows} == {total}
    assert {row.hashtag for row in rows} >= {
        tag for tag in exact if exact[tag] >= 0.005 * total
    }
    for row in rows:
        assert exact[row.hashtag] >= 0.004 * total
        assert row.uses_estimate == pytest.approx(exact[row.hashtag], abs=0.001 * total)


def test_heavy_hitter_is_found_when_tags_exceed_sketch_capacity(spark):
    messages = [
        tagged(
            tags=[
                "heavy",
                *(f"rare{post_index}_{tag_index}" for tag_index in range(199)),
            ]
        )
        for post_index in range(400)
    ]
    [heavy_hitter] = collect_rows(
        find_heavy_hitter_tags(create_table_df(spark, "tagged_messages", messages))
    )
    assert tuple(heavy_hitter) == ("heavy", pytest.approx(400, abs=80), 80_000)


@parametrize_snapshots("arrival_delay_quantiles_approx", "odd", "large")
def test_quantile_rank_error_is_within_half_a_percent(rows, data_dir):
    exact = dict(run_duckdb_query("sorted_arrival_delays", data_dir))
    assert sorted(row.log_day for row in rows) == sorted(exact)
    for row in rows:
        delays = exact[row.log_day]
        assert (row.messages, row.max_micros) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:5]):
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(delays)) + 1, len(delays))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


@parametrize_snapshots("stored_id_filter_approx", "odd", "large")
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows, data_dir):
    exact = run_duckdb_query("exact_stored_ids", data_dir)
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in exact)
    stored_ids = {row.post_id for row in exact if row.is_stored}
    flagged_ids = {row.post_id for row in rows if row.maybe_stored}
    assert flagged_ids >= stored_ids
    assert len(flagged_ids - stored_ids) <= 0.01 * (len(exact) - len(stored_ids)) + 5


def test_bloom_filter_uses_under_three_bytes_per_key(spark, folder):
    build_bloom_filter(spark.range(200_000), "id").write.parquet(folder)
    assert Folder(spark, folder).size_bytes() < 3 * 200_000
    probed = probe_bloom_filter(
        spark.range(150_000, 250_000), "id", spark.read.parquet(folder), "known"
    )
    assert 50_000 <= probed.filter("known").count() <= 50_250


@parametrize_snapshots("similar_senders_approx", "planted", "large")
def test_similar_senders_have_exact_scores_and_are_near_optimal(rows, data_dir):
    sender_tags = tags_by_sender(read_table_rows(data_dir, "stored_posts"))
    tag_sets = {sender: tags for sender, tags in sender_tags.items() if len(tags) >= 5}

    def jaccard(left, right):
        intersection_size = len(tag_sets[left] & tag_sets[right])
        return intersection_size / (
            len(tag_sets[left]) + len(tag_sets[right]) - intersection_size
        )

    for sender, neighbour, similarity in rows:
        assert sender != neighbour and similarity == jaccard(sender, neighbour) >= 0.3
    assert len({row[:2] for row in rows}) == len(rows)
    assert max(Counter(row.sender_username for row in rows).values()) <= 3
    top_similarities = [
        similarity
        for left in tag_sets
        for similarity in heapq.nlargest(
            3, (jaccard(left, right) for right in tag_sets if right != left)
        )
        if similarity >= 0.3
    ]
    assert sum(row.similarity for row in rows) >= 0.95 * sum(top_similarities)


@spark_run
def neighbours_in_a_crowd(spark):
    rng = np.random.default_rng(1)
    membership = rng.random((24_000, 14)).argsort(axis=1) < rng.integers(
        5, 13, (24_000, 1)
    )
    members = create_df(spark, np.argwhere(membership).tolist(), "owner", "member")
    neighbours = nearest_sets(members, 3, 0.3, 5).filter("owner < 300")
    return membership.astype(int), sum(values(neighbours, "similarity"))


def test_neighbours_are_near_optimal_with_low_tag_cardinality(neighbours_in_a_crowd):
    membership, actual_total = neighbours_in_a_crowd
    intersections = membership[:300] @ membership.T
    sizes = membership.sum(axis=1)
    optimal_total = np.sort(
        intersections / (sizes[:300, None] + sizes - intersections)
    )[:, -4:-1].sum()
    assert 0.98 * optimal_total <= actual_total <= optimal_total + 1e-6


def generate_zipf_sets(num_sets, num_tags, sizes):
    """Return a boolean set-by-tag membership matrix with Zipf-distributed tags."""
    sort_keys = np.random.default_rng(2).exponential(
        size=(num_sets, num_tags)
    ) * np.arange(1, num_tags + 1)
    return sort_keys.argsort(axis=1).argsort(axis=1) < sizes


def brute_force_neighbours(membership, num_queries):
    vectors = membership.astype(np.float32)
    sizes = membership.sum(axis=1)
    intersections = (vectors[:num_queries] @ vectors.T).astype(int)
    similarities = intersections / (sizes[:num_queries, None] + sizes - intersections)
    np.fill_diagonal(similarities, 0)
    return sorted(
        (query_id, neighbour_id, row[neighbour_id])
        for query_id, row in enumerate(similarities)
        for neighbour_id in np.argsort(-row, kind="stable")[:3]
        if row[neighbour_id] >= 0.3
    )


def test_neighbours_match_brute_force_with_skewed_tags(spark):
    membership = generate_zipf_sets(4_000, 2_000, 20)
    members = create_df(spark, np.argwhere(membership).tolist(), "owner", "member")
    neighbours = nearest_sets(members, 3, 0.3, 5).filter("owner < 300")
    assert values(neighbours, *neighbours.columns) == brute_force_neighbours(
        membership, 300
    )


def test_neighbours_are_independent_of_partitioning(spark, monkeypatch, as_if_large):
    monkeypatch.setattr("postflow.operators.tiles.BLOCK_ENTRIES", 10)
    monkeypatch.setattr("postflow.operators.similarity.MAX_ARRAY_MEMBERS", 20)
    membership = generate_zipf_sets(100, 40, 5 + np.arange(100)[:, None] % 20)
    membership = np.vstack([membership, *[membership[:3]] * 5, membership[15:20]])
    members = create_df(spark, np.argwhere(membership).tolist(), "owner", "member")
    neighbours = nearest_sets(members, 3, 0.3, 5)
    assert values(neighbours, *neighbours.columns) == brute_force_neighbours(
        membership, len(membership)
    )


def test_sets_exceeding_array_limit_fall_back_to_join(spark, monkeypatch):
    monkeypatch.setattr("postflow.operators.similarity.MAX_ARRAY_MEMBERS", 45)
    sets = {
        "large": range(60),
        "larger": range(80),
        "small": range(40),
        "apart": range(99, 199),
    }
    members = [(owner, member) for owner in sets for member in sets[owner]]
    neighbours = nearest_sets(create_df(spark, members, "owner", "member"), 1, 0.3, 5)
    assert values(neighbours, *neighbours.columns) == [
        ("large", "larger", 60 / 80),
        ("larger", "large", 60 / 80),
        ("small", "large", 40 / 60),
    ]
