"""Helpers for tasks that process Arrow batches of text with NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from postflow.session import distribute_package

type Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package to workers so it also works from a checkout."""

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from function(batches)
        # Workers are reused across tasks and would otherwise retain this memory while idle.
        pa.default_memory_pool().release_unused()

    distribute_package(df.sparkSession)
    return df.mapInArrow(map_and_release_memory, schema)


def slice_text_batches(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text`` to bound memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            lengths_to_offsets(lengths)[:-1] // size, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``strings_to_buffers``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def hash_words(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the list offsets."""
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a hash for each n-gram of ``ngram_size`` consecutive ``hashes``."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count]
    for offset in range(1, ngram_size):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        )
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
