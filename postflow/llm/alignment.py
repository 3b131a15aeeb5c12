"""Winnowing and banded local alignment of sequences of word hashes."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -2, -1

# Each DP cell packs the score, match count and start position into one integer, ordered by score.
_FIELD_RADIX = 2**21
_PER_POINT = _FIELD_RADIX**2
_PER_MATCH = _FIELD_RADIX


class Alignment(NamedTuple):
    """A local alignment's score, matched word count and ``[start, end)`` word span in the text."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of each window's minimum hash (Schleimer, Wilkerson and Aiken, 2003)."""
    windows = np.lib.stride_tricks.sliding_window_view(
        hashes, min(window_size, len(hashes))
    )
    rightmost_min = windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(windows)) + rightmost_min)


def align_in_band(
    query: np.ndarray, text: np.ndarray, min_diag: int, max_diag: int
) -> Alignment:
    """Find the best local alignment with ``text`` offset by ``min_diag`` to ``max_diag`` words.

    Uses the Smith-Waterman recurrence with one row per word of ``query``. Each row stores only
    the diagonals within the band, and gaps along the text are scored with a running maximum.
    """
    band_width = max_diag - min_diag + 1
    positions = np.arange(min_diag, max_diag + len(query))
    in_bounds = (positions >= 0) & (positions < len(text))
    padded_text = np.where(in_bounds, text.take(positions, mode="clip"), 0)
    diagonals = np.arange(band_width)
    gap_penalties = GAP * _PER_POINT * diagonals

    row, best_cell, best_end = diagonals, 0, 0
    for i, word in enumerate(query):
        is_match = padded_text[i : i + band_width] == word
        increment = np.where(
            is_match, MATCH * _PER_POINT + _PER_MATCH, MISMATCH * _PER_POINT
        )
        cells = np.maximum(row, i + diagonals) + increment
        cells[:-1] = np.maximum(cells[:-1], row[1:] + GAP * _PER_POINT)
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        best_diag = int(row.argmax())
        if row[best_diag] > best_cell:
            best_cell = int(row[best_diag])
            best_end = i + best_diag + 1
    matched, start = divmod(best_cell % _PER_POINT, _PER_MATCH)
    return Alignment(
        best_cell // _PER_POINT, matched, min_diag + start, min_diag + best_end
    )
