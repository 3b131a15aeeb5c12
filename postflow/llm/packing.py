"""Best-fit packing of tokenized documents by minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so bins are planned from a length histogram, whose row
count is bounded by the sequence capacity. Each chunk is then assigned a slot by its rank among
chunks of the same length. The plan is global, but each task processes only part of the corpus.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from postflow.llm.byte_bpe import DEFAULT_TOKENIZER, encoder_for, broadcast_tokenizer
from postflow.llm.corpus import read_corpus_table, coalesce_partitions, select_texts
from postflow.session import materialize, shuffle_partitions

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

_SLOT_COLUMNS = ("slot_length", "first_rank", "copies", "first_sequence", "offset")


def tokenize_into_chunks(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Each row has the ``doc_id``, the zero-based chunk index ``piece``, the ``start`` and ``length``
    in tokens, and the token ``ids`` as little-endian 32-bit integers. Only a document's first chunk
    can be shorter than ``capacity``.

    Every row is tokenized, including duplicates and rows with a null id. A null or empty text
    yields only the EOS token, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES // 2):
            token_ids, offsets = encoder_for(tokenizer.value).encode(batch["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            yield _build_chunk_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(documents), tokenize_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Existing columns with those names are replaced, and all others are preserved. Chunks of equal
    length are ordered by content hash. Empty input produces no sequences.
    """
    spark = chunks.sparkSession
    row = F.struct(
        *(f"`{name}`" for name in chunks.drop("sequence_id", "offset").columns)
    )
    hashed_chunks = materialize(
        chunks.select("length", row.alias("row"), F.xxhash64(row).alias("order"))
    )
    length_counts = dict(hashed_chunks.groupBy("length").count().collect())
    slots = np.array(
        list(_slots(plan_bins(length_counts, capacity))), np.int64
    ).reshape(-1, 5)
    slots_df = spark.createDataFrame(pa.table(list(slots.T), names=_SLOT_COLUMNS))

    copy_index = F.col("rank") - F.col("first_rank")
    matches_slot = (
        (F.col("length") == F.col("slot_length"))
        & (copy_index >= 0)
        & (copy_index < F.col("copies"))
    )
    return (
        _rank_within_length(hashed_chunks)
        .join(F.broadcast(slots_df), matches_slot)
        .select(
            "row.*",
            (F.col("first_sequence") + copy_index).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, listing its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, with an ``ids_crc32`` checksum of its token ids."""
    chunks = tokenize_into_chunks(documents)
    return coalesce_partitions(
        pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences, keeping document splits and padding low."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each bin pattern's chunk lengths and repeat count, given a length histogram.

    A pattern takes the longest remaining chunk, which would be the hardest to place later, plus the
    combination of others that minimizes slack. It is repeated while enough chunks remain, which
    consumes most chunks of one length, so the number of patterns depends only on ``capacity``.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    remaining = Counter(length_counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = [longest, *_solve_subset_sum(lengths, remaining, capacity - longest)]
        remaining[longest] += 1
        pattern_counts = Counter(pattern)
        copies = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= copies * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, copies


def _solve_subset_sum(
    lengths: Sequence[int], remaining: Counter, capacity: int
) -> list[int]:
    """Solve subset sum with a bitset in which bit s is set if some chunk lengths sum to s.

    Long chunks are tried first, saving the short ones to fill the final gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(remaining[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    target, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected.append(length)
            target -= length
    return selected


def _slots(bins: Iterator[tuple[list[int], int]]) -> Iterator[tuple[int, ...]]:
    assigned_counts, first_sequence = Counter(), 0
    for pattern, copies in bins:
        offset = 0
        for length in pattern:
            yield length, assigned_counts[length], copies, first_sequence, offset
            assigned_counts[length] += copies
            offset += length
        first_sequence += copies


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based rank per length: the rank within a salt plus the row count of earlier salts."""
    partition_keys = ["length", "lane"]
    num_salts = F.lit(shuffle_partitions(chunks.sparkSession))
    salted = chunks.withColumn("lane", F.pmod("order", num_salts))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    counts = salted.groupBy(*partition_keys).count()
    rank_offsets = counts.select(
        *partition_keys, (running_total - F.col("count")).alias("before")
    )
    return (
        salted.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy("order")),
        )
        .join(rank_offsets.hint("merge"), partition_keys)
        .withColumn("rank", F.col("before") + F.col("rank") - 1)
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
