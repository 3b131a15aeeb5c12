"""Tests that skew-handling operators return the same rows as their naive equivalents."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from postflow.catalog import discover_snapshot_jobs
from postflow.operators.cooccurrence import (
    frequent_pairs,
    tag_sets,
    tag_word_counts,
    tiled_pairs,
)
from postflow.operators.joins import fits_broadcast, lookup, find_new_rows
from postflow.operators.sequences import runs, with_preceding_max, with_row_number
from postflow.plans import campaigns
from tests.builders import (
    DAY,
    MINUTE,
    create_table_df,
    create_df,
    stored,
    write_snapshot,
)
from tests.results import assert_same_rows, collect_rows, run_duckdb_query, values

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(1)

# (key, step, value) rows. The hot key holds most of the rows, so it spans several chunks.
SEQUENCES = sorted(
    (_rng.choice(["hot"] * 8 + ["a", "z"]), step, _rng.choice([1] * 9 + [step]))
    for step in range(400)
)


@pytest.fixture
def sequences(spark):
    return create_df(
        spark, _rng.sample(SEQUENCES, len(SEQUENCES)), "key", "step", "value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    fact_df = create_df(
        spark, enumerate(["hot"] * 40 + [None] * 9 + ["a", "b"]), "number", "key"
    )
    dimension_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key", "detail"
    )
    expected_df = fact_df.join(dimension_df, "key", how)
    assert_same_rows(
        collect_rows(lookup(fact_df, dimension_df, ["key"], how)),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("columns", [("key", "id"), ("key",)])
def test_lookup_distributes_hot_key_across_partitions_even_with_duplicate_rows(
    spark, columns
):
    fact_df = spark.range(1_000, numPartitions=40).withColumn("key", F.col("id") * 0)
    joined_df = lookup(fact_df.select(*columns), spark.range(5).toDF("key"), ["key"])
    partition_sizes = Counter(
        values(joined_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) < 600


def test_lookup_handles_skew_with_unhashable_columns(spark):
    fact_df = spark.range(9).select(
        (F.col("id") * 0).alias("key"), F.create_map("id", "id")
    )
    assert lookup(fact_df, spark.range(1).toDF("key"), ["key"]).count() == 9


def test_fits_broadcast_measures_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr("postflow.operators.joins.BROADCAST_BYTES", 1_000)
    assert fits_broadcast(create_df(spark, [("short",)] * 10, "text"))
    assert not fits_broadcast(create_df(spark, [("long" * 500,)], "text"))
    assert not fits_broadcast(create_df(spark, [([1] * 500,)], "numbers"))


def test_lookup_avoids_auto_broadcast_when_measured_size_exceeds_threshold(
    spark, capsys
):
    session = spark.newSession()
    lookup(session.range(2), session.range(2), ["id"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_find_new_rows_without_broadcast(spark):
    assert values(find_new_rows(spark.range(8), spark.range(2, 100), ["id"]), "id") == [
        0,
        1,
    ]


def test_preceding_max_propagates_across_chunks(sequences):
    expected = []
    for key, rows in groupby(SEQUENCES, lambda row: row[0]):
        _, steps, step_values = zip(*rows)
        expected += [
            (key, *pair) for pair in zip(steps, [None, *accumulate(step_values, max)])
        ]
    result_df = with_preceding_max(
        sequences, ["key"], ["step"], F.col("value"), "greatest"
    )
    assert values(result_df, "key", "step", "greatest") == expected


def test_row_numbers_are_consecutive_across_chunks(sequences):
    numbered_df = with_row_number(sequences, ["step"], "place")
    assert values(numbered_df, "step", "place") == [
        (step, step + 1) for step in range(len(SEQUENCES))
    ]


def test_runs_are_merged_across_chunks(sequences):
    expected = []
    for key, rows in groupby(SEQUENCES, lambda row: row[0]):
        key_runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        run_starts = [*(run[0][1] for run in key_runs), None]
        expected += [
            (
                key,
                index + 1,
                run[0][2],
                run_starts[index],
                run_starts[index + 1],
                len(run),
            )
            for index, run in enumerate(key_runs)
        ]
    result_df = runs(sequences, ["key"], ["step"], "value")
    assert values(result_df, *result_df.columns) == expected


def test_single_run_can_span_entire_chunks(spark):
    constant_df = create_df(
        spark, [("hot", step, "x") for step in range(100)], "key", "step", "value"
    )
    result_df = runs(constant_df, ["key"], ["step"], "value")
    assert values(result_df, *result_df.columns) == [("hot", 1, "x", 0, None, 100)]


def test_frequent_pair_counts_are_exact_for_posts_with_many_tags(spark):
    tags = [f"t{i}" for i in range(170)]
    tag_lists = [
        sorted(_rng.sample(tags, size))
        for size in (150, 140, 129, 128, 65, 64, 30, 2, 1)
    ]
    posts_df = create_table_df(
        spark, "stored_posts", [stored(hashtags=",".join(tags)) for tags in tag_lists]
    )
    counts = Counter(pair for tags in tag_lists for pair in combinations(tags, 2))
    pairs_df = frequent_pairs(tag_sets(posts_df), 3)
    assert values(pairs_df, *pairs_df.columns) == sorted(
        (*p, n) for p, n in counts.items() if n >= 3
    )


def test_tag_word_counts_are_exact_for_posts_with_many_tags(spark):
    tags_and_words = [
        (_rng.sample(range(90), n), _rng.sample(range(40), 25)) for n in (80, 70, 65, 9)
    ]
    posts = [
        stored(hashtags=",".join(map(str, tags)), content=" ".join(map(str, words)))
        for tags, words in tags_and_words
    ]
    counts = Counter(
        (str(tag), str(word))
        for tags, words in tags_and_words
        for tag in tags
        for word in words
    )
    cooccurrence_df = tag_word_counts(create_table_df(spark, "stored_posts", posts), 2)
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 2)
    assert values(cooccurrence_df, "hashtag", "word", "joint_posts") == expected


def test_tiled_pairs_distributes_large_post_across_partitions(spark):
    input_dfs = [
        spark.range(1_500).select(F.lit(1), "id").toDF("post", name) for name in "ab"
    ]
    partition_sizes = values(
        tiled_pairs(*input_dfs, "post").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 1_500**2 > 2 * max(partition_sizes)


def test_senders_matching_on_only_one_text_are_pruned_before_pairing(
    spark, monkeypatch
):
    posts = [
        stored(f"u{i}", send_time, "a", content=text)
        for i in range(200)
        for text, send_time in (("together", 0), ("days apart", i * DAY))
    ]
    original_match_all = campaigns._match_all
    captured_dfs = []
    monkeypatch.setattr(
        campaigns,
        "_match_all",
        lambda df: captured_dfs.append(df) or original_match_all(df),
    )
    assert campaigns.find_co_posters(
        create_table_df(spark, "stored_posts", posts)
    ).isEmpty()
    assert captured_dfs[0].isEmpty()


@pytest.mark.parametrize("job", ["co_posting_senders", "copied_text_campaigns"])
def test_job_matches_reference_sql_with_skewed_texts_and_senders(spark, tmp_path, job):
    senders = ["busy"] * 12 + [f"u{i}" for i in range(24)]
    texts = ["crowded"] * 6 + [f"text {i}" for i in range(12)]
    posts = [
        stored(_rng.choice(senders), _rng.uniform(0, 600 * MINUTE), "a", content=text)
        for text in _rng.choices(texts, k=600)
    ]
    data_dir = write_snapshot(tmp_path, stored_posts=posts)
    assert_same_rows(
        collect_rows(discover_snapshot_jobs()[job](spark, data_dir)),
        run_duckdb_query(job, data_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        "consumer_lag",
        "hashtag_keywords",
        "late_message_audit",
        "offset_gap_audit",
        "quote_thread_roots",
        "sender_profiles",
        "upsert_latest_posts",
    ],
)
def test_job_matches_reference_sql_on_large_input_code_paths(spark, odd_snapshot, job):
    assert_same_rows(
        collect_rows(discover_snapshot_jobs()[job](spark, odd_snapshot)),
        run_duckdb_query(job, odd_snapshot),
    )
