"""License detection: find candidates by winnowed fingerprints and score them by banded alignment.

The index depends only on the templates, so it is broadcast and the documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postflow.llm.alignment import Alignment, align_in_band, winnow
from postflow.llm.batches import (
    Batches,
    strings_to_buffers,
    hash_ngrams,
    hash_words,
    map_batches,
    lengths_to_offsets,
    buffers_to_strings,
    slice_text_batches,
    split_words,
)
from postflow.llm.corpus import read_corpus_table, select_texts
from postflow.llm.license_templates import TEMPLATES, LicenseTemplate

GRAM_WORDS = 3
WINNOW_WINDOW = 4
BAND_WORDS = 16
MIN_COVERAGE = 0.8

# Templates up to this length must match exactly, since one word can distinguish two licenses.
VERBATIM_WORDS = 12

MAX_TEMPLATE_CHARS = 2**24

_SCHEMA = (
    "doc_id long, license string, form string, start long, end long, matched_words long, "
    "coverage double"
)
_FILTER_BITS = 22
_WORD_BYTES = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row for each occurrence of a license template in a document.

    Matching ignores case and punctuation. ``matched_words`` counts the template words found in
    order between code points ``start`` and ``end``, and ``coverage`` is their fraction of the
    template. Coverage must be at least ``min_coverage``, or 1 for templates of up to 12 words.
    Among overlapping matches, the one with the highest alignment score is kept; ties go to the more
    complete match, then the earlier template.

    Null and empty texts produce no rows. Duplicate rows and rows with a null ID each produce their
    own matches. Texts are never truncated, and other columns are ignored.
    """
    index = documents.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            if matches := list(index.value.search(batch["text"])):
                text_indices, *columns = map(pa.array, zip(*matches))
                names = [field.split()[0] for field in _SCHEMA.split(",")]
                yield pa.record_batch(
                    [batch["doc_id"].take(text_indices), *columns], names=names
                )

    return map_batches(select_texts(documents), scan_batches, _SCHEMA)


def report_license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license statements in the corpus, which determine eligibility for training."""
    return scan_licenses(read_corpus_table(spark, data_dir))


class TemplateIndex:
    """An inverted index over the winnowed word n-grams of license templates.

    A hit is guaranteed for any text that shares six consecutive words with a template, or contains
    a shorter template in full.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError("the templates are too large to be broadcast")
        self._templates = list(templates)
        self._min_coverage = min_coverage
        texts = pa.array([template.text for template in templates], pa.string())
        hashes, offsets = _hash_normalized_words(*strings_to_buffers(texts))
        self._words = np.split(hashes, offsets[1:])[:-1]
        self._postings = defaultdict(list)
        self._fingerprint_counts = []
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        for template_idx, words in enumerate(self._words):
            if len(words) < GRAM_WORDS:
                raise ValueError(
                    f"{templates[template_idx]} has fewer than {GRAM_WORDS} words"
                )
            ngrams = hash_ngrams(words, GRAM_WORDS)
            positions = winnow(ngrams, WINNOW_WINDOW)
            self._fingerprint_counts.append(len(positions))
            self._filter[ngrams[positions] >> 64 - _FILTER_BITS] = True
            for pos in positions.tolist():
                self._postings[int(ngrams[pos])].append((template_idx, pos))

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (text index, license, form, start, end, matched words, coverage) for each match."""
        data, byte_offsets = strings_to_buffers(texts)
        hashes, offsets = _hash_normalized_words(data, byte_offsets)
        for text_idx, hits in self._hits(hashes, offsets).items():
            matches = self._best_matches(
                hashes[offsets[text_idx] : offsets[text_idx + 1]], hits
            )
            if matches:
                starts, ends = _find_word_spans(
                    data[byte_offsets[text_idx] : byte_offsets[text_idx + 1]]
                )
            for match, template_idx in matches:
                spdx, form, _ = self._templates[template_idx]
                span = int(starts[match.start]), int(ends[match.end - 1])
                coverage = match.matched / len(self._words[template_idx])
                yield text_idx, spdx, form, *span, match.matched, coverage

    def _hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, list]]:
        """Return the (diagonal, template position) of each hit, grouped by text and template."""
        ngrams = hash_ngrams(hashes, GRAM_WORDS)
        positions = np.flatnonzero(self._filter[ngrams >> 64 - _FILTER_BITS])
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        hits = defaultdict(lambda: defaultdict(list))
        candidates = zip(
            text_indices.tolist(),
            (positions - offsets[text_indices]).tolist(),
            ngrams[positions].tolist(),
        )
        for text_idx, text_pos, ngram in candidates:
            for template_idx, template_pos in self._postings.get(ngram, ()):
                hits[text_idx][template_idx].append(
                    (text_pos - template_pos, template_pos)
                )
        return hits

    def _best_matches(
        self, words: np.ndarray, hits: dict
    ) -> list[tuple[Alignment, int]]:
        def sort_key(candidate: tuple[Alignment, int]) -> tuple:
            match, template_idx = candidate
            return (
                -match.score,
                len(self._words[template_idx]),
                template_idx,
                match.start,
            )

        candidates = [
            (alignment, idx)
            for idx in hits
            for alignment in self._align(idx, words, hits[idx])
        ]
        is_covered = np.zeros(len(words), bool)
        selected = []
        for match, template_idx in sorted(candidates, key=sort_key):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                selected.append((match, template_idx))
        return selected

    def _align(
        self, template_idx: int, words: np.ndarray, hits: list
    ) -> Iterator[Alignment]:
        """Align a template wherever enough of its fingerprints match on nearby diagonals."""
        template = self._words[template_idx]
        is_verbatim = len(template) <= VERBATIM_WORDS
        band, min_coverage = (0, 1) if is_verbatim else (BAND_WORDS, self._min_coverage)
        # Even scattered edits leave a fraction of about min_coverage**GRAM_WORDS of the n-grams
        # intact; require a quarter of that.
        min_hits = self._fingerprint_counts[template_idx] * min_coverage**GRAM_WORDS / 4
        for min_diagonal, max_diagonal, positions in _cluster_hits(
            hits, band, len(template) // 2
        ):
            if len(positions) >= min_hits:
                match = align_in_band(
                    template, words, min_diagonal - band, max_diagonal + band
                )
                if match.matched >= min_coverage * len(template):
                    yield match


def _cluster_hits(
    hits: list[tuple[int, int]], max_gap: int, max_width: int
) -> Iterator[tuple[int, int, set]]:
    """Cluster hits by diagonal and yield (min diagonal, max diagonal, template positions).

    A cluster spans at most ``max_width``, with consecutive diagonals at most ``max_gap`` apart.
    """
    sorted_hits = sorted(hits)
    min_diagonal = sorted_hits[0][0]
    max_diagonal = sorted_hits[0][0]
    positions = set()
    for diagonal, pos in sorted_hits:
        if diagonal - max_diagonal > max_gap or diagonal - min_diagonal > max_width:
            yield min_diagonal, max_diagonal, positions
            min_diagonal, positions = diagonal, set()
        max_diagonal = diagonal
        positions.add(pos)
    yield min_diagonal, max_diagonal, positions


def _replace_punctuation(data: np.ndarray) -> np.ndarray:
    """Replace non-alphanumeric ASCII, U+0080-U+00BF and U+2000-U+203F with spaces in UTF-8 data."""
    normalized = _WORD_BYTES[data]
    general_punct_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    for starts, size in (
        (np.flatnonzero(data[:-1] == 0xC2), 2),
        (general_punct_starts, 3),
    ):
        normalized[starts[:, None] + np.arange(size)] = 0x20
    return normalized


def _hash_normalized_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(
        split_words(buffers_to_strings(_replace_punctuation(data), offsets))
    )


def _find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of each word in a single text."""
    byte_offsets = np.flatnonzero(
        np.diff(_replace_punctuation(data) != 0x20, prepend=False, append=False)
    )
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)[byte_offsets]
    return char_offsets[::2], char_offsets[1::2]
