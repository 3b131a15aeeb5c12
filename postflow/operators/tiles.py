"""Top-k similarity search within groups of any size, using tiles of bounded size.

Each group is hash-partitioned into blocks. Every pair of blocks, including a block with itself,
forms a tile. This spreads a large group over many tasks, and each tile emits only the top matches
per entry. An entry is shuffled once per block, so large groups increase block size before block
count.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.joins import lookup
from postflow.session import materialize, distribute_package, shuffle_partitions

# Block size for small groups, and batch size for comparing larger blocks.
BLOCK_ENTRIES = 1_000

# A group exceeds this block count only to keep any two blocks within a task's memory.
TARGET_BLOCKS = 16
MAX_BLOCK_ENTRIES = 100_000

# Computes the pairwise similarity matrix between one batch (rows) and another (columns).
type Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def assign_blocks(entries: DataFrame) -> DataFrame:
    """Add each ``id``'s ``block`` and all ``blocks`` of its ``group``; drop single-entry groups."""
    group_sizes = materialize(
        entries.groupBy("group").count().filter(F.col("count") > 1)
    )
    max_blocks, min_blocks = (
        F.ceil(F.col("count") / size) for size in (BLOCK_ENTRIES, MAX_BLOCK_ENTRIES)
    )
    num_blocks = F.greatest(min_blocks, F.least(max_blocks, F.lit(TARGET_BLOCKS)))
    return lookup(entries, group_sizes, ["group"]).select(
        *entries.columns,
        F.pmod(F.xxhash64("id"), num_blocks).alias("block"),
        F.sequence(F.lit(0), num_blocks - 1).alias("blocks"),
    )


def top_matches_per_tile(
    entries: DataFrame, compare: Comparison, limit: int, min_similarity: float
) -> DataFrame:
    """Return the top ``limit`` rows of ``match`` and ``similarity`` per ``id`` and tile.

    All pairs within a ``group`` are compared and ties are broken by the smallest ``match``, so the
    result includes each ID's top matches across its whole group. ``entries`` is read more than
    once.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
        low_count = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
        is_diagonal = tile["low"][0] == tile["high"][0]
        top_matches = _TopMatches(len(tile), limit, min_similarity)
        for left in _batch_slices(0, low_count, BLOCK_ENTRIES):
            for right in _batch_slices(
                left.start if is_diagonal else low_count, len(tile), BLOCK_ENTRIES
            ):
                scores = compare(tile[left], tile[right])
                if left == right:
                    np.fill_diagonal(scores, -np.inf)
                else:
                    top_matches.offer(right, left, scores.T)
                top_matches.offer(left, right, scores)
        return top_matches.table(tile["id"])

    spark = entries.sparkSession
    tile_keys = ["group", "low", "high"]
    distribute_package(spark)
    id_type = entries.schema["id"].dataType.simpleString()
    return (
        assign_blocks(entries)
        .select(*entries.columns, "block", F.explode("blocks").alias("met"))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .repartition(shuffle_partitions(spark), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, f"id {id_type}, match {id_type}, similarity double")
    )


class _TopMatches:
    """Running top-k matches for each tile entry, stored as row indices by descending score."""

    def __init__(self, num_entries: int, limit: int, min_similarity: float):
        self.scores = np.full((num_entries, limit), -np.inf)
        self.places = np.zeros((num_entries, limit), int)
        self.limit, self.least = limit, min_similarity

    def offer(self, left: slice, right: slice, scores: np.ndarray) -> None:
        """Merge in the ``scores`` of ``left`` against ``right``; ties keep the earlier match."""
        best_new = scores.max(axis=1)
        worst_current = self.scores[left].min(axis=1, initial=np.inf)
        improved = np.flatnonzero((best_new > worst_current) & (best_new >= self.least))
        entries = improved + left.start
        rows = np.arange(len(improved))
        candidates = np.hstack([self.scores[entries], scores[improved]])
        prev_indices = self.places[entries]
        for rank in range(self.limit):
            columns = candidates.argmax(axis=1)
            old = prev_indices[rows, columns % self.limit]
            new = columns - self.limit + right.start
            self.places[entries, rank] = np.where(columns < self.limit, old, new)
            self.scores[entries, rank] = candidates[rows, columns]
            candidates[rows, columns] = -np.inf

    def table(self, ids: pa.ChunkedArray) -> pa.Table:
        is_match = self.scores >= self.least
        entry_ids = ids.take(is_match.nonzero()[0])
        match_ids = ids.take(self.places[is_match])
        return pa.table(
            {"id": entry_ids, "match": match_ids, "similarity": self.scores[is_match]}
        )


def _batch_slices(start: int, stop: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]
