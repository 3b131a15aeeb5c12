"""Word shingle sets: construction, LSH sketches and exact Jaccard clustering within a block."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from postflow.llm.batches import hash_ngrams, hash_words, mix64, split_words

ROWS_PER_BAND = 5
MISS_PROBABILITY = 1e-6

_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_CELLS = 2**22


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words uses all of them as one shingle.
    """
    hashes, offsets = hash_words(split_words(texts))
    sets = []
    for start, end in pairwise(offsets.tolist()):
        shingles = np.sort(hash_ngrams(hashes[start:end], min(width, end - start)))
        sets.append(np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1])))
    return sets


def band_count(similarity: float) -> int:
    """Return the number of LSH bands needed to stay within ``MISS_PROBABILITY`` at ``similarity``."""
    band_miss_probability = max(1 - similarity**ROWS_PER_BAND, MISS_PROBABILITY)
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_probability))


def compute_similarity_sketches(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) for each set.

    In each of ``size`` passes every element is hashed to a bin and a value, and a bin keeps the
    minimum value of the earliest pass. Another ``size`` passes each send all elements to one bin,
    so that no bin stays empty. A set is skipped once its sketch is full, which takes one pass for a
    large set. Two sketches match in a bin with probability equal to the Jaccard similarity of their
    sets, and the number of matches obeys Chernoff bounds.
    """
    elements, set_ids = _flatten_sets(sets)
    sketches = np.full((len(sets), size), _EMPTY_BIN)
    for pass_index, salt in enumerate(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = mix64(elements ^ salt)
        bins = (
            ((hashes & 0xFFFFFF) * size >> 24).view(np.int64)
            if pass_index < size
            else pass_index - size
        )
        np.minimum.at(
            sketches.reshape(-1), set_ids * size + bins, pass_index << 40 | hashes >> 24
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
    return sketches


def compute_lsh_buckets(sets: Sequence[np.ndarray], bands: int) -> np.ndarray:
    """Return each set's LSH buckets: one hash per band of its sketch."""
    sketch_size = bands * ROWS_PER_BAND
    salted_sketches = compute_similarity_sketches(sets, sketch_size) ^ mix64(
        np.arange(sketch_size, dtype=np.uint64)
    )
    return mix64(salted_sketches).reshape(len(sets), bands, ROWS_PER_BAND).sum(axis=2)


def cluster_similar_sets(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Label each set with the smallest index in its connected component of similar sets.

    Two sets are similar if their Jaccard similarity is at least ``threshold_percent`` percent.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    labels = np.arange(len(sets))
    _, set_ids = _index_shared_elements(sets)
    candidates = np.flatnonzero(
        100 * np.bincount(set_ids, minlength=len(sets)) >= threshold_percent * sizes
    )
    if len(candidates) > 1:
        overlaps = _compute_intersection_sizes([sets[set_id] for set_id in candidates])
        is_similar = 100 * overlaps >= threshold_percent * (
            np.add.outer(sizes[candidates], sizes[candidates]) - overlaps
        )
        labels[candidates] = candidates[_find_connected_components(is_similar)]
    return labels


def _flatten_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )


def _index_shared_elements(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based element id and the set id for each occurrence of a shared element."""
    elements, set_ids = _flatten_sets(sets)
    _, element_ids, counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    return (np.cumsum(counts > 1) - 1)[element_ids[is_shared]], set_ids[is_shared]


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, a bounded number of columns at a time."""
    columns, set_ids = _index_shared_elements(sets)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
