"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

No step enumerates all pairs in a bucket, so duplicate clusters can be arbitrarily large.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Documents that share an LSH bucket are grouped by *anchor*, the smallest id in any of their
   buckets. Each group is salted into bounded blocks, and its most representative document, the
   *pivot*, is replicated to each. Exact comparison within blocks resolves nearly all links.
3. Buckets that still contain documents that were neither compared nor connected are passed to
   ``find_remaining_links``, which is also exact.
"""

from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from postflow.llm.corpus import (
    read_corpus_table,
    coalesce_partitions,
    skew_join,
    coalesce_and_materialize,
    select_texts,
    exclude_documents,
)
from postflow.llm.remaining_links import salt_count, document_salt, find_remaining_links
from postflow.llm.shingles import (
    compute_lsh_buckets,
    band_count,
    cluster_similar_sets,
    build_shingle_sets,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
STRICT_SIMILARITY_PERCENT = 85
BLOCK_DOCUMENTS = 256


def find_near_duplicates(
    documents: DataFrame,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``kept`` per ``doc_id``.

    Each document becomes a set of shingles of ``shingle_words`` words, or a single shingle if it is
    shorter. Words are split on ASCII whitespace and A-Z is lowercased. Two documents are linked if
    their Jaccard similarity is at least ``threshold_percent``. At the threshold, LSH banding has a
    false-negative rate of one in a million. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``.

    Null and empty texts have no shingles and no links. Rows with a null id are dropped, and rows
    sharing an id are deduplicated to the one with the smallest text hash. Texts are never
    truncated, and other columns are ignored.
    """
    texts = select_texts(documents).filter(F.col("doc_id").isNotNull())
    texts = texts.withColumn("version", F.xxhash64("text"))
    sketches = _compute_sketches(
        texts, shingle_words, band_count(threshold_percent / 100)
    )
    representatives = coalesce_and_materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min(F.struct("doc_id", "n_shingles", "buckets")).alias("first"))
        .select("fingerprint", "first.*")
    )
    bucket_entries = _find_candidate_buckets(representatives)
    block_results = coalesce_and_materialize(
        _build_comparison_blocks(bucket_entries, texts, block_documents)
        .groupBy("pivot", "lane")
        .applyInArrow(
            lambda block: _compare_block(block, shingle_words, threshold_percent),
            "doc_id long, pivot long, lane long, label long, shingles array<long>",
        )
    )
    links = find_remaining_links(
        _find_unresolved_candidates(block_results, bucket_entries),
        threshold_percent,
        4 * block_documents,
    )

    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    components = _assign_components(block_results, links).hint("merge")
    fingerprint_components = representatives.join(components, "doc_id", "left").select(
        "fingerprint", component_id
    )
    return (
        skew_join(sketches, fingerprint_components, "fingerprint", "left")
        .select("doc_id", "n_shingles", component_id)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, threshold_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return one row, with all columns, for each id that ``find_near_duplicates`` keeps."""
    retained = exclude_documents(
        documents, find_near_duplicates(documents, threshold_percent).filter("NOT kept")
    )
    if documents.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return retained
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    versioned = retained.select(
        "doc_id", text_hash.alias("version"), F.struct("*").alias("row")
    )
    return _keep_first_version(versioned).select("row.*")


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents in the corpus and mark one to keep per cluster."""
    documents = read_corpus_table(spark, data_dir)
    return coalesce_partitions(
        find_near_duplicates(documents, STRICT_SIMILARITY_PERCENT)
    )


def _keep_first_version(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def _compute_sketches(texts: DataFrame, shingle_words: int, bands: int) -> DataFrame:
    schema = "doc_id long, version long, n_shingles long, fingerprint binary, buckets array<long>"
    sketch_fn = partial(_sketch_batches, shingle_words=shingle_words, bands=bands)
    return coalesce_and_materialize(
        _keep_first_version(map_batches(texts, sketch_fn, schema))
    )


def _sketch_batches(batches: Batches, shingle_words: int, bands: int) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "buckets": _to_list_array(
                    list(compute_lsh_buckets(shingle_sets, bands))
                ),
            }
        )


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its ``size`` and ``first`` id."""
    bucket_entries = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return coalesce_and_materialize(
        skew_join(bucket_entries, bucket_stats.filter("size > 1"), "bucket")
    )


def _build_comparison_blocks(
    bucket_entries: DataFrame, texts: DataFrame, block_documents: int
) -> DataFrame:
    """Assign each candidate's ``text`` to its ``home`` salt and replicate the ``pivot`` to all salts."""
    candidates = bucket_entries.groupBy("doc_id", "n_shingles").agg(
        F.min("first").alias("anchor"),
        F.sum(F.ceil(8 * F.log2("size"))).alias("typicality"),
    )
    anchor_groups = candidates.groupBy("anchor").agg(
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot"),
        salt_count(block_documents),
    )
    salted = skew_join(candidates, anchor_groups, "anchor").select(
        "doc_id", "pivot", "lanes", document_salt().alias("home")
    )
    all_salts = F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)
    salts = F.when(F.col("doc_id") == F.col("pivot"), all_salts).otherwise(
        F.array("home")
    )
    return _keep_first_version(
        texts.join(salted.hint("shuffle_hash"), "doc_id")
    ).select("doc_id", "pivot", "home", F.explode(salts).alias("lane"), "text")


def _compare_block(
    block: pa.Table, shingle_words: int, threshold_percent: int
) -> pa.Table:
    """Label each document with the pivot if connected to it, else with its cluster's smallest id."""
    block = block.sort_by("doc_id")
    doc_ids = block["doc_id"].to_numpy()
    pivot = block["pivot"][0].as_py()
    shingle_sets = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
    clusters = cluster_similar_sets(shingle_sets, threshold_percent)
    labels = np.where(clusters == clusters[doc_ids == pivot], pivot, doc_ids[clusters])
    return (
        block.select(["doc_id", "pivot", "lane"])
        .append_column("label", pa.array(labels))
        .append_column("shingles", _to_list_array(shingle_sets))
        .filter(block["lane"].to_numpy() == block["home"].to_numpy())
    )


def _find_unresolved_candidates(
    block_results: DataFrame, bucket_entries: DataFrame
) -> DataFrame:
    """Return the documents in buckets that span both multiple blocks and multiple labels."""
    blocks = block_results.select(
        "doc_id", "label", F.xxhash64("pivot", "lane").alias("block")
    )
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("block") < F.max("block")
    )
    members = bucket_entries.select("doc_id", "bucket")
    member_blocks = members.join(blocks.hint("merge"), "doc_id")
    buckets = member_blocks.groupBy("bucket").agg(is_unresolved.alias("open"))
    unresolved_ids = skew_join(members, buckets.filter("open"), "bucket").select(
        "doc_id"
    )
    return coalesce_and_materialize(
        block_results.join(
            unresolved_ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi"
        )
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``label`` to its ``root``, the smallest label in its connected component.

    Alternates large-star and small-star steps, which attach each node's larger or smaller
    neighbours to its neighbourhood minimum, until only stars remain (Kiveris et al., 2014).
    """
    label = F.col("label")
    root = F.col("root")
    min_label = F.col("least")
    edges = links.select(F.greatest(*links.columns), F.least(*links.columns))
    for is_large_star in cycle((True, False)):
        edges = coalesce_and_materialize(edges.toDF("label", "root").distinct())
        symmetric_edges = edges.union(edges.select(root, label))
        nodes = coalesce_and_materialize(
            symmetric_edges.groupBy(label).agg(
                F.least(F.min(root), label).alias("least"), F.count("*").alias("degree")
            )
        )
        if nodes.filter("least < label AND degree > 1").isEmpty():
            return edges
        edges_to_rewire = (
            symmetric_edges.filter(root > label) if is_large_star else edges
        )
        edges_with_min = edges_to_rewire.join(nodes.hint("merge"), "label")
        edges = edges_with_min.select(
            F.when(root == min_label, label).otherwise(root), min_label
        )


def _assign_components(block_results: DataFrame, links: DataFrame) -> DataFrame:
    with_roots = block_results.join(
        _find_component_roots(links).hint("merge"), "label", "left"
    )
    labelled = coalesce_and_materialize(
        with_roots.select("doc_id", F.coalesce("root", "label").alias("label"))
    )
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return skew_join(labelled, component_ids, "label").drop("label")


def _to_list_array(hash_arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(hashes) for hashes in hash_arrays]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))
