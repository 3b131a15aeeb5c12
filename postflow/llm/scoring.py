"""Language-model scoring of documents with a PPM model and a unigram baseline.

Both models grow with the corpus, so neither is broadcast, and one row per byte or word of the
corpus would be too much to shuffle. Instead, each *block* of documents emits its distinct n-grams
and words once, as *keys* with their training counts. These key lists are aggregated to train the
models, and then each key is looked up in the result. Only the values are shuffled back to the
block, which can recompute its keys in the same order.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    hash_words,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    split_words,
)
from postflow.llm.corpus import read_corpus_table, coalesce_partitions, select_texts
from postflow.llm.ppm import ORDERS, compute_ngram_log_probs, extract_byte_ngrams
from postflow.session import materialize, shuffle_partitions, work_folder

CONTEXT_BYTES = 5
SMOOTHING = 0.1
BLOCK_BYTES = 64 * 2**20

# Words are hashed to negative keys, while n-grams are used directly as positive keys.
_WORD_BIT = np.uint64(1 << 63)
_END_TOKEN = -1

# Keys are sharded by their remainder; a prime modulus makes it depend on all of a key's bytes.
_SHARD_MODULUS = 1_000_003

_BLOCK_SCHEMA = (
    "block long, shard long, keys array<long>, counts array<int>, texts binary"
)
_LOOKUP_RESULT_SCHEMA = (
    "block long, shard long, word_counts array<long>, gram_logs array<float>"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"

# Sorted keys and their training counts.
type Tally = tuple[np.ndarray, np.ndarray]

_EMPTY_KEY_COUNTS: Tally = np.empty(0, np.int64), np.empty(0, np.int64)


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = CONTEXT_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the ``documents`` that are not ``held_out``, then score every document.

    By default 10% are held out, based on the checksum of the id. ``n_tokens`` counts a text's words
    (split on ASCII whitespace, with A-Z lowercased) plus one end token. ``score`` is the log10
    probability of the tokens, joined by single spaces, under a PPM model with contexts of up to
    ``order`` bytes; dividing it by ``-log10(2)`` gives the code length in bits. ``base_score`` is
    the log10 probability under a smoothed unigram model. ``n_known`` counts the text's tokens that
    were seen in training, and ``train_tokens`` is the total number of training tokens.

    Duplicate rows count in both training and scoring; a row with a null id is held out. A null or
    empty text has only the end token, long texts are never truncated, and other columns are
    ignored. Without any training text, all bytes are equally likely.
    """
    if order not in ORDERS:
        raise ValueError(f"the order must be between {ORDERS[0]} and {ORDERS[-1]}")
    spark = documents.sparkSession
    if held_out is None:
        held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    texts = select_texts(documents, F.coalesce(held_out, F.lit(True)).alias("held_out"))
    shards = 4 * shuffle_partitions(spark)
    build_blocks = partial(
        _build_blocks, order=order, shards=shards, block_bytes=block_bytes
    )
    blocks = materialize(map_batches(texts, build_blocks, _BLOCK_SCHEMA))
    key_lists = blocks.where(F.col("shard").isNotNull())

    counts = _aggregate_training_counts(key_lists)
    words = counts.where("key < 0 AND count > 0")
    ngrams = counts.where("key >= 0")
    train_tokens, vocab_size = words.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    model = compute_ngram_log_probs(ngrams, order).union(words)
    sharded_model = model.withColumn(
        "shard", F.pmod("key", F.lit(_SHARD_MODULUS)) % shards
    )
    lookup_results = (
        key_lists.select("block", "shard", "keys")
        .groupBy("shard")
        .cogroup(sharded_model.groupBy("shard"))
        .applyInArrow(_lookup_shard_keys, _LOOKUP_RESULT_SCHEMA)
    )
    scores = (
        blocks.where(F.col("shard").isNull())
        .select("block", "texts")
        .groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(
            lambda block_texts, results: _score_block(
                block_texts, results, order, shards
            ),
            _SCORE_SCHEMA,
        )
    )
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def report_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with models trained on the corpus, for use in perplexity filtering."""
    return score_documents(read_corpus_table(spark, data_dir))


def _aggregate_training_counts(lists: DataFrame) -> DataFrame:
    entries = lists.select(F.inline(F.arrays_zip("keys", "counts")))
    counts = entries.groupBy(F.col("keys").alias("key")).agg(
        F.sum("counts").alias("count")
    )
    counts_path = work_folder(lists.sparkSession, "language-model")
    coalesce_partitions(counts).write.parquet(counts_path)
    return lists.sparkSession.read.schema(counts.schema).parquet(counts_path)


def _extract_keys(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token keys of ``texts``, then the byte n-gram keys, each with per-text offsets."""
    words = split_words(texts)
    hashes, offsets = hash_words(words)
    tokens = np.insert((hashes | _WORD_BIT).view(np.int64), offsets[1:], _END_TOKEN)
    yield tokens, offsets + np.arange(len(offsets))
    yield extract_byte_ngrams(
        pc.binary_join(words, pa.scalar(" ", words.type.value_type)), order
    )


def _build_blocks(
    batches: Batches, order: int, shards: int, block_bytes: int
) -> Batches:
    """For each block, yield rows of compressed ``texts`` and one row of keys per ``shard``."""
    block_id = TaskContext.get().partitionId() << 24
    current_bytes = 0
    key_counts = _EMPTY_KEY_COUNTS
    for batch in slice_text_batches(batches, min(SLICE_BYTES, block_bytes)):
        yield _build_block_batch(block_id, texts=pa.array([_compress_batch(batch)]))
        key_counts = _update_key_counts(key_counts, batch, order)
        current_bytes += batch["text"].nbytes
        if current_bytes >= block_bytes:
            yield _partition_keys_by_shard(block_id, *key_counts, shards)
            block_id = block_id + 1
            current_bytes = 0
            key_counts = _EMPTY_KEY_COUNTS
    if key_counts is not _EMPTY_KEY_COUNTS:
        yield _partition_keys_by_shard(block_id, *key_counts, shards)


def _update_key_counts(so_far: Tally, rows: pa.RecordBatch, order: int) -> Tally:
    partial_counts = [so_far]
    for is_held_out in (False, True):
        texts = rows["text"].filter(pc.equal(rows["held_out"], is_held_out))
        for keys, _ in _extract_keys(texts, order):
            distinct_keys, counts = np.unique(keys, return_counts=True)
            partial_counts.append((distinct_keys, counts * (not is_held_out)))
    return _merge_key_counts(partial_counts)


def _merge_key_counts(partial_counts: list[Tally]) -> Tally:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[sort_indices], starts)


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys % _SHARD_MODULUS % shards


def _partition_keys_by_shard(
    block_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    shard_ids = _assign_shards(keys, shards)
    sort_indices = np.argsort(shard_ids, kind="stable")
    distinct_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
    offsets = lengths_to_offsets(shard_sizes).astype(np.int32)
    return _build_block_batch(
        block_id,
        shard=pa.array(distinct_shards),
        keys=pa.ListArray.from_arrays(offsets, keys[sort_indices]),
        counts=pa.ListArray.from_arrays(offsets, counts[sort_indices].astype(np.int32)),
    )


def _build_block_batch(block_id: int, **columns: pa.Array) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    defaults = {
        "block": np.full(n_rows, block_id),
        "shard": pa.nulls(n_rows, pa.int64()),
        "keys": pa.nulls(n_rows, pa.list_(pa.int64())),
        "counts": pa.nulls(n_rows, pa.list_(pa.int32())),
        "texts": pa.nulls(n_rows, pa.binary()),
    }
    return pa.record_batch(defaults | columns)


def _compress_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _decompress_batches(block_texts: pa.Table) -> Batches:
    for compressed in block_texts["texts"]:
        yield pa.ipc.open_stream(compressed.as_buffer()).read_next_batch()


def _lookup_shard_keys(lists: pa.Table, model: pa.Table) -> pa.Table:
    """Look up the model values for each key list in one shard; unknown words get a count of 0."""
    keys = pc.list_flatten(lists["keys"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(lists["keys"]).to_numpy())
    indices = pd.Index(model["key"].to_numpy()).get_indexer(keys)
    values = np.append(model["value"].to_numpy(), 0)[indices]

    def select_values(mask: np.ndarray, dtype: type) -> pa.ListArray:
        filtered_offsets = lengths_to_offsets(mask)[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(filtered_offsets, values[mask].astype(dtype))

    return (
        lists.select(["block", "shard"])
        .append_column("word_counts", select_values(keys < 0, np.int64))
        .append_column("gram_logs", select_values(keys >= 0, np.float32))
    )


def _score_block(
    block_texts: pa.Table, lookup_results: pa.Table, order: int, shards: int
) -> pa.Table:
    keys, _ = reduce(
        partial(_update_key_counts, order=order),
        _decompress_batches(block_texts),
        _EMPTY_KEY_COUNTS,
    )
    keys = keys[np.argsort(_assign_shards(keys, shards), kind="stable")]
    word_index = pd.Index(keys[keys < 0])
    ngram_index = pd.Index(keys[keys >= 0])
    lookup_results = lookup_results.sort_by("shard")
    word_counts = pc.list_flatten(lookup_results["word_counts"]).to_numpy()
    ngram_log_probs = (
        pc.list_flatten(lookup_results["gram_logs"]).to_numpy().astype(np.float64)
    )
    scored_batches = []
    for batch in _decompress_batches(block_texts):
        (tokens, token_offsets), (ngrams, ngram_offsets) = _extract_keys(
            batch["text"], order
        )
        counts = word_counts[word_index.get_indexer(tokens)]
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(counts > 0, token_offsets[:-1]),
            "log_counts": np.add.reduceat(
                np.log10(counts + SMOOTHING), token_offsets[:-1]
            ),
            "score": np.add.reduceat(
                ngram_log_probs[ngram_index.get_indexer(ngrams)], ngram_offsets[:-1]
            ),
        }
        scored_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(scored_batches)
