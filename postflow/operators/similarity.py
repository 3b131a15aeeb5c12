"""Exact nearest-neighbour search over sets by Jaccard similarity.

Identical sets are deduplicated before the search. Distinct sets go through a prefix filter
(Bayardo, Ma and Srikant, 2007): with members sorted rarest first, two sets can only reach the
threshold if their prefixes overlap. All sets sharing a prefix member are compared in tiles, so the
work is quadratic in their number while tile size stays bounded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.joins import lookup
from postflow.operators.posts import count_posts
from postflow.operators.ranking import top_per_key
from postflow.operators.tiles import top_matches_per_tile, assign_blocks
from postflow.session import materialize

# Sets up to this size are intersected as arrays, larger ones by joining on their members.
MAX_ARRAY_MEMBERS = 2_000

MEMBER_BATCH_SIZE = 2_048


def nearest_sets(
    members: DataFrame, limit: int, min_similarity: float, min_size: int
) -> DataFrame:
    """Find the ``limit`` nearest neighbours of each ``owner`` with at least ``min_size`` members.

    ``members`` holds distinct rows of ``owner`` and ``member``. The result has ``owner``,
    ``neighbour`` and ``similarity``. Neighbours share at least one member, and ties are broken by
    the smallest ``neighbour``.
    """
    members = materialize(members)
    sets = materialize(_fingerprints(members).filter(F.col("size") >= min_size))
    # Owners of identical sets are interchangeable, so keep only the limit plus one self-match.
    max_owners = limit + 1
    ranked_owners = materialize(
        top_per_key(sets, ["contents"], ["owner"], max_owners, "twin")
    )
    set_matches = _match_distinct_sets(
        ranked_owners.filter(F.col("twin") == 1), members, limit, min_similarity
    )

    order = [F.desc("similarity"), "neighbour"]
    owners = ranked_owners.select("contents", "owner").toDF("similar", "neighbour")
    candidates = lookup(set_matches, owners, ["similar"])
    top_candidates = materialize(
        top_per_key(candidates, ["contents"], order, max_owners, "rank")
    )
    owner_pairs = lookup(sets.select("owner", "contents"), top_candidates, ["contents"])
    nearest = top_per_key(
        owner_pairs.filter("owner != neighbour"), ["owner"], order, limit, "rank"
    )
    return nearest.select("owner", "neighbour", "similarity")


def _fingerprints(members: DataFrame) -> DataFrame:
    """Compute each set's ``size`` and an order-independent fingerprint, ``contents``."""
    hashed = members.select("owner", F.xxhash64("member").alias("hash"))
    fingerprint = F.struct(F.bit_xor("hash"), F.bit_xor(F.xxhash64("hash")))
    return hashed.groupBy("owner").agg(
        F.count("*").alias("size"), fingerprint.alias("contents")
    )


def _match_distinct_sets(
    sets: DataFrame, members: DataFrame, limit: int, min_similarity: float
) -> DataFrame:
    """Pair each fingerprint (``contents``) with itself and its top ``limit`` ``similar`` ones."""
    entries = lookup(members, sets.select("owner", "size"), ["owner"])
    entries = materialize(
        entries.select("owner", "size", "member").toDF("id", "size", "member")
    )
    matches = _match_small_sets(entries, limit, min_similarity)
    if not sets.filter(F.col("size") > MAX_ARRAY_MEMBERS).isEmpty():
        matches = matches.unionByName(_match_large_sets(entries, min_similarity))
    pairs = matches.groupBy("id", "match").agg(F.max("similarity").alias("similarity"))
    ranked = materialize(
        top_per_key(pairs, ["id"], [F.desc("similarity"), "match"], limit, "rank")
    )
    for id_col, fingerprint_col in (("id", "contents"), ("match", "similar")):
        ranked = lookup(
            ranked,
            sets.select("owner", "contents").toDF(id_col, fingerprint_col),
            [id_col],
        )
    self_matches = sets.select("contents", "contents", F.lit(1.0))
    return ranked.select("contents", "similar", "similarity").union(self_matches)


def _match_small_sets(
    members: DataFrame, limit: int, min_similarity: float
) -> DataFrame:
    """Match sets that fit in an array; callers must take the maximum ``similarity`` per pair.

    A set is added to the group of each prefix member with only its suffix (``rest``) starting at
    that member. The similarity is exact in the group of a pair's first common member, and
    underestimated in any other.
    """
    small_sets = members.filter(F.col("size") <= MAX_ARRAY_MEMBERS)
    member_counts = materialize(count_posts(small_sets, "member", name="uses"))
    sorted_members = F.sort_array(F.collect_list(F.struct("uses", "member")))["member"]
    member_arrays = materialize(
        lookup(small_sets, member_counts, ["member"])
        .groupBy("id", "size")
        .agg(sorted_members.alias("members"))
    )
    suffix_size = F.col("size") - F.col("place")
    suffix = F.slice("members", F.col("place") + 1, F.size("members"))
    entries = (
        member_arrays.select("*", F.posexplode("members").alias("place", "group"))
        .filter(suffix_size / F.col("size") >= min_similarity)
        .select("group", "id", "size", suffix.alias("rest"))
    )
    return top_matches_per_tile(entries, _jaccard, limit, min_similarity)


def _jaccard(ones: pa.Table, others: pa.Table) -> np.ndarray:
    suffixes = [block["rest"].combine_chunks() for block in (ones, others)]
    left_members = pc.unique(suffixes[0].flatten())
    common = left_members.filter(pc.is_in(left_members, suffixes[1].flatten()))
    overlap = np.zeros((len(ones), len(others)))
    for start in range(0, len(common), MEMBER_BATCH_SIZE):
        left, right = (
            _incidence_matrix(sets, common.slice(start, MEMBER_BATCH_SIZE))
            for sets in suffixes
        )
        overlap += left @ right.T
    return overlap / (
        ones["size"].to_numpy()[:, None] + others["size"].to_numpy() - overlap
    )


def _incidence_matrix(sets: pa.ListArray, members: pa.Array) -> np.ndarray:
    """Build a binary matrix of ``sets`` by ``members``, with 1 where a set contains a member."""
    rows = pc.list_parent_indices(sets).to_numpy()
    columns = pc.index_in(sets.flatten(), members).fill_null(-1).to_numpy()
    matrix = np.zeros((len(sets), len(members)), np.float32)
    matrix[rows[columns >= 0], columns[columns >= 0]] = 1
    return matrix


def _match_large_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return both directions of every similar pair in which a set is too large for an array."""
    candidates = members.filter(F.col("size") / MAX_ARRAY_MEMBERS >= min_similarity)
    entries = assign_blocks(candidates.withColumnRenamed("member", "group"))
    large_entries = entries.filter(F.col("size") > MAX_ARRAY_MEMBERS)
    match_entries = entries.selectExpr(
        "group", "block", "id AS match", "size AS match_size"
    )
    shared_members = (
        large_entries.select("group", F.explode("blocks").alias("block"), "id", "size")
        .join(match_entries.hint("merge"), ["group", "block"])
        .filter("size > match_size OR (size = match_size AND id > match)")
        .filter(F.col("match_size") / F.col("size") >= min_similarity)
    )
    similarity = F.col("shared") / (
        F.col("size") + F.col("match_size") - F.col("shared")
    )
    directed_pairs = [
        F.struct(F.col(left).alias("id"), F.col(right).alias("match"))
        for left, right in (("id", "match"), ("match", "id"))
    ]
    return (
        count_posts(shared_members, "id", "size", "match", "match_size", name="shared")
        .filter(similarity >= min_similarity)
        .select(F.inline(F.array(*directed_pairs)), similarity.alias("similarity"))
    )
