"""Banded local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
EDIT_PENALTY = 1

# Each DP cell packs its best path into one integer. From high to low bits: score, keyword matches, matches, start.
_START_BITS, _MATCHED_BITS, _KEY_BITS = 27, 15, 5
_MATCHED = 1 << _START_BITS
_KEY = 1 << _START_BITS + _MATCHED_BITS
_SCORE = _KEY << _KEY_BITS


class Alignment(NamedTuple):
    """A word span ``[start, stop)`` that matches ``matched`` template words, including ``key_matches`` keywords."""

    score: int
    key_matches: int
    matched: int
    start: int
    stop: int


def align(
    template: Sequence[int],
    is_keyword: Sequence[bool],
    word_ids: np.ndarray,
    band: range,
) -> Alignment:
    """Find the best local alignment, comparing ``template[i]`` only with ``word_ids[i + d]`` for d in ``band``.

    Words are encoded as non-negative integers. Each cell stores the match counts and start offset of its best path, so
    no traceback is needed. Each row is vectorized, with gaps that skip text words computed as a cumulative maximum.
    """
    diagonals = np.arange(len(band))
    if (
        len(template) >> _MATCHED_BITS
        or sum(is_keyword) >> _KEY_BITS
        or len(template) + len(band) >> _START_BITS
    ):
        raise ValueError(
            "The template has too many words or key words, or the band is too wide."
        )
    padded_ids = np.full(len(template) + len(band), -1)
    band_ids = word_ids[max(band.start, 0) : max(band.stop + len(template), 0)]
    padded_ids[max(-band.start, 0) :][: len(band_ids)] = band_ids
    gap_penalties = diagonals * (EDIT_PENALTY * _SCORE)
    cells = np.zeros(len(band) + 1, np.int64)
    best_cell = 0
    stop = 0
    for row, (template_id, keyword_flag) in enumerate(zip(template, is_keyword)):
        edit_cells = np.maximum(cells[:-1], cells[1:]) - EDIT_PENALTY * _SCORE
        match_cells = np.where(cells[:-1], cells[:-1], row + diagonals) + (
            MATCH_SCORE * _SCORE + keyword_flag * _KEY + _MATCHED
        )
        row_cells = np.where(
            padded_ids[row : row + len(band)] == template_id,
            np.maximum(match_cells, edit_cells),
            edit_cells,
        )
        if (
            int(row_cells[diagonal := row_cells.argmax()]) // _MATCHED
            > best_cell // _MATCHED
        ):
            best_cell = int(row_cells[diagonal])
            stop = row + int(diagonal) + 1
        row_cells = np.maximum.accumulate(row_cells + gap_penalties) - gap_penalties
        cells[:-1] = row_cells * (row_cells >= _SCORE)
    score_and_counts = (
        best_cell // _SCORE,
        best_cell % _SCORE // _KEY,
        best_cell % _KEY // _MATCHED,
    )
    return Alignment(
        *score_and_counts, band.start + best_cell % _MATCHED, band.start + stop
    )
