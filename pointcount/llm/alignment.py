"""Banded edit distance between sequences, using Myers' bit-parallel algorithm (1999)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np

_ROWS_PER_STRIP = 1024
_MIN_BAND_WIDTH = 256


def banded_distance(
    shorter: Sequence[Hashable],
    longer: Sequence[Hashable],
    band: int,
    strip: int = _ROWS_PER_STRIP,
) -> int:
    """Return the edit distance if it is at most ``band``, otherwise an upper bound.

    The matrix is computed in strips of rows, each limited to the columns that an alignment of that
    cost can reach. Each column of a strip is stored as two bit vectors marking the +1 and -1
    vertical deltas; ``deltas`` carries the horizontal deltas of its last row to the next strip.
    """
    length_diff = len(longer) - len(shorter)
    margin = max(band - length_diff, 0) // 2
    deltas = [1] * len(longer)
    corner_score = 0
    left = 0
    for top in range(0, len(shorter), strip):
        rows = shorter[top : top + strip]
        match_masks: dict[Hashable, int] = {}
        for row, symbol in enumerate(rows):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
        first_column = max(top - margin, 0)
        corner_score = corner_score + sum(deltas[left:first_column]) + len(rows)
        left = first_column
        high_bit = 1 << len(rows) - 1
        v_pos = full_mask = 2 * high_bit - 1
        v_neg = 0
        for column in range(
            first_column, min(top + len(rows) + length_diff + margin, len(longer))
        ):
            carry_in = deltas[column]
            matches = match_masks.get(longer[column], 0) | v_neg | (carry_in < 0)
            diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches
            h_pos = v_neg | (diag_zero | v_pos) ^ full_mask
            h_neg = v_pos & diag_zero
            deltas[column] = 1 if h_pos & high_bit else -1 if h_neg & high_bit else 0
            h_pos = h_pos << 1 | (carry_in > 0)
            h_neg = h_neg << 1 | (carry_in < 0)
            v_pos = (h_neg | (diag_zero | h_pos) ^ full_mask) & full_mask
            v_neg = h_pos & diag_zero & full_mask
    return corner_score + sum(deltas[left:])


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    mismatches = first != second[: len(first)]
    return int(mismatches.argmax()) if mismatches.any() else len(first)


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    shorter, longer = sorted((first, second), key=len)
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    shorter = shorter.tolist()
    longer = longer.tolist()
    lower_bound = len(longer) - sum(map(set(longer).__contains__, shorter))
    if lower_bound > max_edits:
        return False
    band = min(max(2 * lower_bound, _MIN_BAND_WIDTH), max_edits)
    while banded_distance(shorter, longer, band) > max_edits:
        if band == max_edits:
            return False
        band = min(4 * band, max_edits)
    return True
