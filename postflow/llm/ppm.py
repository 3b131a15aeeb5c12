"""Prediction by partial matching (Cleary and Witten, 1984) on a trie partitioned across tasks.

Each n-gram packs its context bytes and the next symbol into one integer, with the symbol in the
most significant byte. Dropping the lowest byte shortens the context, moving one level up the trie.
Each two-byte context roots a subtrie that is processed by one task and bounded by the alphabet
size. The top two levels hold 256 × 256 counts and are broadcast to all tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import strings_to_buffers

ORDERS = range(2, 7)

# Sentinel bytes that never occur in valid UTF-8.
BEGIN, END = 0xFE, 0xFF


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-grams, one per byte and end marker, and the per-text offsets."""
    data, offsets = strings_to_buffers(texts)
    symbols = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.zeros(order, np.uint8), symbols, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(symbols), "<i8", padded, strides=1) & (
        256 ** (order + 1) - 1
    )
    for position in range(order):
        pad_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        pad_length = order - position
        ngrams[pad_indices] = ngrams[pad_indices] & -(
            256**pad_length
        ) | int.from_bytes([BEGIN] * pad_length)
    return ngrams, offsets


def compute_ngram_log_probs(counts: DataFrame, order: int) -> DataFrame:
    """Compute the conditional log10 probability ``value`` of each n-gram ``key`` from the counts.

    N-grams with a ``count`` of 0 were not seen in training and are scored via escape probabilities.
    """
    bigram_counts = np.zeros(256 * 256)
    trigram = F.shiftright("key", 8 * (order - 2))
    by_bigram = counts.filter("count > 0").groupBy(F.shiftright(trigram, 8))
    for bigram, count in by_bigram.agg(F.count_distinct(trigram)).collect():
        bigram_counts[bigram] = count
    broadcast_counts = counts.sparkSession.sparkContext.broadcast(
        bigram_counts.reshape(256, 256)
    )

    def score_subtrie(subtrie: pa.Table) -> pa.Table:
        ngrams = subtrie["key"].to_numpy()
        ngram_counts = subtrie["count"].to_numpy()
        log_probs = _compute_subtrie_log_probs(
            ngrams, ngram_counts, broadcast_counts.value, order
        )
        return pa.table({"key": ngrams, "value": log_probs})

    subtries = counts.withColumn("root", trigram.bitwiseAND(0xFFFF)).groupBy("root")
    return subtries.applyInArrow(score_subtrie, "key long, value double")


def _compute_subtrie_log_probs(
    ngrams: np.ndarray, counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> np.ndarray:
    """Score the n-grams of one subtrie using escape method D (Howard, 1993) with exclusions.

    Each distinct symbol in a context contributes half a count to the escape. Symbols already
    predicted by a longer context are excluded. A shorter context is used only after an escape, so
    it uses continuation counts: one per longer context in which the symbol occurs.
    ``bigram_counts`` holds those counts, indexed by symbol and previous byte.
    """
    symbols = ngrams >> 8 * order
    previous_byte = ngrams[0] >> 8 * (order - 1) & 0xFF
    log_probs = np.zeros(len(ngrams))
    is_pending = np.ones(len(ngrams), bool)
    child_nodes = np.zeros(len(ngrams), int)
    is_child_representative = np.zeros(len(ngrams), bool)
    is_excluded = np.bincount(symbols, counts, 256) > 0
    for depth in range(order, -1, -1):
        if depth >= 2:
            updates = counts if depth == order else is_child_representative
            nodes, count, is_representative = _build_trie_level(
                ngrams >> 8 * (order - depth), updates, depth
            )
            total_count = _sum_by_node(nodes, count * is_representative)
            num_distinct = _sum_by_node(nodes, is_representative)
            total_count = total_count - _sum_by_node(
                child_nodes, count * is_child_representative
            )
            num_distinct = num_distinct - _sum_by_node(
                child_nodes, is_child_representative
            )
            child_nodes = nodes
            is_child_representative = is_representative
        else:
            symbol_counts = (
                bigram_counts[:, previous_byte]
                if depth
                else (bigram_counts > 0).sum(axis=1)
            ) * ~is_excluded
            count = symbol_counts[symbols]
            total_count = symbol_counts.sum()
            num_distinct = np.count_nonzero(symbol_counts)
            is_excluded |= symbol_counts > 0
        probs = np.maximum(
            np.where(count > 0, 2 * count - 1, num_distinct), 1
        ) / np.maximum(2 * total_count, 1)
        log_probs += np.log10(probs) * is_pending
        is_pending &= count == 0
    return log_probs - np.log10(max(256 - is_excluded.sum(), 1)) * is_pending


def _build_trie_level(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's node at ``depth``, its symbol's count there, and a representative mask.

    The mask selects one n-gram per observed (node, symbol) pair to avoid double counting in sums.
    """
    _, first_indices, edges = np.unique(ngrams, return_index=True, return_inverse=True)
    _, nodes = np.unique(ngrams & (256**depth - 1), return_inverse=True)
    edge_counts = _sum_by_node(edges, counts)
    return (
        nodes,
        edge_counts,
        (first_indices[edges] == np.arange(len(ngrams))) & (edge_counts > 0),
    )


def _sum_by_node(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(nodes, values)[nodes]
