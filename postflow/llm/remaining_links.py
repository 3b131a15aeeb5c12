"""Exact similarity search for links between documents that were compared in different blocks.

Documents that share a pivot are split into two groups (``party``): those connected to the pivot,
and the rest. Prefix filtering (Xiao et al., 2008) finds the candidate groups a document could link
to; documents that merely share a passage have none. Each candidate group pair (``meeting``) is then
compared in tiles of bounded size. Two connected groups need only one link, so their first tile
usually resolves the pair. The cost is quadratic only for documents that all fall just below the
similarity threshold, and that work is distributed across the tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.corpus import skew_join, coalesce_and_materialize
from postflow.llm.shingles import cluster_similar_sets

# When sizing blocks, a document takes one slot, plus one more per this many shingles.
SHINGLES_PER_SLOT = 2_000


def salt_count(block_documents: int) -> Column:
    """Return the aggregate ``lanes``: a group's salt count, from its row count and ``n_shingles``."""
    slots = F.count("*") + F.sum("n_shingles") / SHINGLES_PER_SLOT
    return F.least(F.ceil(slots / block_documents), F.count("*")).alias("lanes")


def document_salt() -> Column:
    """Return a document's salt: the hash of its id modulo its group's salt count (``lanes``)."""
    return F.pmod(F.xxhash64("doc_id"), "lanes")


def find_remaining_links(
    documents: DataFrame, threshold_percent: int, tile_documents: int
) -> DataFrame:
    """Return enough (``label``, ``other_label``) edges to connect all labels with similar documents.

    ``documents`` must be materialized and have a ``doc_id``, ``shingles``, a ``label`` that only
    connected documents share, and the ``pivot`` of their candidate cluster.
    """
    group_key = F.struct(
        "pivot", (F.col("label") == F.col("pivot")).alias("is_connected")
    )
    members = documents.withColumns(
        {"party": group_key, "n_shingles": F.size("shingles").cast("long")}
    )
    salted = coalesce_and_materialize(
        _assign_pair_salts(
            _find_candidate_groups(members, threshold_percent), tile_documents
        )
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        shingle_sets = documents.select("doc_id", "label", "shingles")
        return (
            tiles.select("doc_id", "meeting", "row", "column")
            .hint("shuffle_hash")
            .join(shingle_sets, "doc_id")
            .groupBy("meeting", "row", "column")
            .applyInArrow(
                lambda tile: _find_tile_links(tile, threshold_percent),
                "meeting long, label long, other_label long",
            )
        )

    salt = F.col("lane")
    first_tiles = salted.filter(salt == 0).withColumns({"row": salt, "column": salt})
    first_links = coalesce_and_materialize(compare_tiles(first_tiles))
    linked_pairs = first_links.select(
        "meeting", F.lit(True).alias("needs_one_link")
    ).distinct()
    unresolved = skew_join(
        salted, linked_pairs, ["meeting", "needs_one_link"], "left_anti"
    )
    return first_links.union(
        compare_tiles(_replicate_to_remaining_tiles(unresolved))
    ).drop("meeting")


def _select_prefix_shingles(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest it shares with a match.

    ``room`` is the largest size a match can have, given the shingles remaining from that
    ``shingle`` on. Shingles that occur under a single label cannot produce a new link and are skipped.
    """
    occurrences = members.select(
        "doc_id", "label", F.explode("shingles").alias("shingle")
    )
    cross_label_shingles = (
        occurrences.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            (F.min("label") < F.max("label")).alias("crosses"),
        )
        .filter("crosses")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "shingle")))["shingle"]
    shared_shingles = (
        skew_join(occurrences.drop("label"), cross_label_shingles, "shingle")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shareable"))
    )
    size = F.col("n_shingles")
    n_shared = F.size("shareable").cast("long")
    prefix_length = F.greatest(
        n_shared - F.ceil(size * threshold_percent / 100) + 1, F.lit(0)
    ).cast("int")
    max_match_size = (
        F.floor(
            (F.col("available") - F.col("at"))
            * (100 + threshold_percent)
            / threshold_percent
        )
        - size
    )
    document_columns = ("doc_id", "label", "party", "n_shingles")
    return (
        shared_shingles.join(members.select(*document_columns).hint("merge"), "doc_id")
        .select(
            *document_columns,
            n_shared.alias("available"),
            F.posexplode(F.slice("shareable", 1, prefix_length)).alias("at", "shingle"),
        )
        .select(*document_columns, "shingle", max_match_size.alias("room"))
    )


def _find_candidate_groups(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Pair each document with every group (``other``) that may hold a new match, its own included."""
    prefixes = coalesce_and_materialize(
        _select_prefix_shingles(members, threshold_percent)
    )
    prefix_index = prefixes.groupBy("shingle", F.col("party").alias("other")).agg(
        F.min("n_shingles").alias("least_size"),
        F.max("room").alias("most_room"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    return (
        skew_join(prefixes, prefix_index, "shingle")
        .filter(
            "least_size <= room AND n_shingles <= most_room AND NOT label <=> only_label"
        )
        .select("doc_id", "n_shingles", "party", "other")
        .distinct()
    )


def _assign_pair_salts(candidates: DataFrame, tile_documents: int) -> DataFrame:
    """Add the group pair id (``meeting``), the salt (``lane``) and the other side's salt count."""
    candidates = coalesce_and_materialize(candidates)
    salt_counts = candidates.groupBy("party", "other").agg(salt_count(tile_documents))
    pair_salt_counts = salt_counts.join(
        salt_counts.toDF("other", "party", "other_lanes").hint("merge"),
        ["party", "other"],
    )
    return skew_join(candidates, pair_salt_counts, ["party", "other"]).withColumns(
        {
            "meeting": F.xxhash64(
                F.least("party", "other"), F.greatest("party", "other")
            ),
            "needs_one_link": F.col("party.is_connected") & F.col("other.is_connected"),
            "lane": document_salt(),
        }
    )


def _replicate_to_remaining_tiles(salted: DataFrame) -> DataFrame:
    """Replicate each row to its salt's tiles except (0, 0); self-pairs use the upper triangle."""
    salt, other_salt = F.col("lane"), F.col("facing")
    is_row = F.expr("party < other OR party = other AND lane <= facing")
    return (
        salted.withColumn(
            "facing", F.explode(F.sequence(F.lit(0), F.col("other_lanes") - 1))
        )
        .filter(salt + other_salt > 0)
        .withColumn("row", F.when(is_row, salt).otherwise(other_salt))
        .withColumn("column", F.when(is_row, other_salt).otherwise(salt))
    )


def _find_tile_links(tile: pa.Table, threshold_percent: int) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    sets = [shingle_set.values.to_numpy() for shingle_set in shingles]
    labels = tile["label"].to_numpy()
    pairs = np.unique(
        [labels, labels[cluster_similar_sets(sets, threshold_percent)]], axis=1
    )
    src_labels, dst_labels = pairs[:, pairs[0] != pairs[1]]
    pair_ids = np.full(len(src_labels), tile["meeting"][0].as_py())
    return pa.table(
        {
            "meeting": pair_ids,
            "label": src_labels.copy(),
            "other_label": dst_labels.copy(),
        }
    )
