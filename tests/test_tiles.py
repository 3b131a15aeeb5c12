"""Test that tiling compares all pairs in large groups with limited shuffle replication."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.operators import tiles
from postflow.operators.vectors import nearest_vectors
from tests.builders import create_df
from tests.results import values


def get_tiling_stats(spark, num_entries):
    """Return the maximum tiles per entry and the largest block size for a single group."""
    assignments = tiles.assign_blocks(
        spark.range(num_entries).withColumn("group", F.lit("all"))
    )
    block_sizes = assignments.groupBy("block", F.size("blocks").alias("tiles")).count()
    return block_sizes.agg(
        F.max("tiles").alias("tiles"), F.max("count").alias("entries")
    ).first()


def test_replication_factor_is_unchanged_for_10x_input(spark):
    assert (
        get_tiling_stats(spark, 300_000).tiles == get_tiling_stats(spark, 30_000).tiles
    )


def test_block_size_is_capped_to_fit_one_task(spark):
    assert get_tiling_stats(spark, 3_000_000).entries < 105_000


@pytest.mark.parametrize("count", [3, 400])
def test_multi_chunk_blocks_preserve_all_matches_and_ties(spark, monkeypatch, count):
    monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 4)
    vectors = np.random.default_rng(1).choice([-0.25, 0.25], (count, 16))
    similarities = vectors @ vectors.T
    expected = [
        (query_id, rank, match_id, similarities[query_id, match_id])
        for query_id, ranked_ids in enumerate(np.argsort(-similarities, stable=True))
        for rank, match_id in enumerate(ranked_ids[ranked_ids != query_id][:5], 1)
    ]
    df = create_df(spark, enumerate(vectors.tolist()), "key", "vector")
    assert (
        values(nearest_vectors(df, "key", 5), "id", "rank", "match", "similarity")
        == expected
    )
