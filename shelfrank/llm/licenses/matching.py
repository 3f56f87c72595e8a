"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) and banded local alignment, on sequences of terms."""

from typing import NamedTuple

import numpy as np

from shelfrank.llm.terms import hash_ngrams

# Alignment score for a matching term. Substitutions, insertions and deletions each cost 1.
_MATCH_SCORE = 2


class Alignment(NamedTuple):
    """An alignment ``score`` and the positions of the matching terms in the template and the text."""

    score: int
    in_template: list[int]
    in_text: list[int]


def winnow(
    terms: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, selecting the minimum n-gram hash per window (rightmost on ties).

    Two sequences that share ``ngram_size + window_size - 1`` consecutive terms share at least one fingerprint.
    """
    hashes = hash_ngrams(terms, ngram_size)
    num_windows = max(0, len(hashes) - window_size + 1)
    min_hashes = hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, window_size):
        shifted = hashes[offset : offset + num_windows]
        min_hashes, min_offsets = np.minimum(shifted, min_hashes), np.where(
            shifted <= min_hashes, offset, min_offsets
        )
    min_positions = np.arange(num_windows) + min_offsets
    positions = min_positions[np.diff(min_positions, prepend=-1) != 0]
    return positions, hashes[positions]


def align_in_band(
    template: np.ndarray, text: np.ndarray, diagonals: range
) -> Alignment:
    """Return the best Smith-Waterman local alignment whose template-to-text offsets stay within ``diagonals``.

    Row ``i + 1`` and column ``d`` of the score matrix pair template term ``i`` with text term ``i + diagonals[d]``.
    """
    columns = np.arange(len(diagonals))
    positions = np.arange(len(template))[:, None] + diagonals.start + columns
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text.take(positions, mode="clip") == template[:, None])
    )
    gains = np.where(is_match, _MATCH_SCORE, -1)
    matrix = np.zeros((len(template) + 1, len(columns) + 1), np.int64)
    for prev_row, row, gain in zip(matrix, matrix[1:], gains):
        best = np.maximum(np.maximum(prev_row[:-1] + gain, prev_row[1:] - 1), 0)
        row[:-1] = np.maximum.accumulate(best + columns) - columns

    row, column = map(int, np.unravel_index(matrix.argmax(), matrix.shape))
    alignment = Alignment(int(matrix[row, column]), [], [])
    while score := matrix[row, column]:
        if score == matrix[row - 1, column] + gains[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                alignment.in_template.insert(0, row)
                alignment.in_text.insert(0, int(positions[row, column]))
        elif score == matrix[row - 1, column + 1] - 1:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return alignment
