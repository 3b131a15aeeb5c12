"""Batch text encoding with a byte-level BPE tokenizer."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postflow.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    buffers_to_strings,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Word cache size limit. Lookups use several times this much memory per worker.
CACHE_BYTES = 4 * 2**20
WORDS_PER_CALL = 500


def broadcast_tokenizer(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the tokenizer JSON at ``path``, or ``default_name`` in ``$TOKENIZER_DIR``."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "BatchEncoder":
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return BatchEncoder(definition)


class BatchEncoder:
    """Tokenizer wrapper that produces identical token IDs but only encodes uncached words.

    No token spans a visible character and the whitespace after it, so a text can be split at those
    boundaries and each word encoded independently, together with its leading whitespace.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            config["normalizer"]
            or not expected.items() <= config["pre_tokenizer"].items()
        ):
            raise ValueError(
                "expected a byte-level tokenizer that does not alter the text"
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {
            added["id"]: len(added["content"].encode())
            for added in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all ``texts`` and each text's offset into it."""
        data, offsets = strings_to_buffers(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes <= CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each word.

        The overhead of a tokenizer call equals the cost of encoding several words, so adjacent
        words are concatenated into one call when no token can span them.
        """
        data, offsets = strings_to_buffers(words)
        is_boundary = ~_word_end_mask(data)[offsets]
        is_boundary[::WORDS_PER_CALL] = True
        chunks = buffers_to_strings(data, offsets[is_boundary]).to_pylist()
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offsets (0 to ``len(data)``) where ASCII whitespace follows a visible character."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = ((data[1:] == 0x20) | (data[1:] - 0x09 < 5)) & (data[:-1] > 0x20)
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes) or E1 to E3 (three bytes).
    is_end[2:-1] &= data[:-2] != 0xC2
    is_end[3:-1] &= data[:-3] - 0xE1 >= 3
    return is_end
