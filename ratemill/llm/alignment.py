"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from collections.abc import Sequence
from typing import NamedTuple

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment's ``score``, number of ``matched`` words, and word span ``[start, end)`` in the text."""

    score: int = 0
    matched: int = 0
    start: int = 0
    end: int = 0


def banded_local_alignment(
    template: Sequence, text: Sequence, band_low: int, band_high: int
) -> Alignment:
    """Return the best local alignment within a band of diagonals.

    Template word ``i`` can only align with text words ``i + band_low`` to ``i + band_high``. Each cell stores its
    path's match count and start position, so no traceback is needed and only the previous row is retained.
    """
    best, empty_cell = Alignment(), (0, 0, 0)
    row = [empty_cell] * (band_high - band_low + 2)
    for template_pos, word in enumerate(template):
        prev_row, row = row, [empty_cell] * len(row)
        for text_pos in range(
            max(template_pos + band_low, 0),
            min(template_pos + band_high + 1, len(text)),
        ):
            band_index = text_pos - template_pos - band_low
            score, matched, start = prev_row[band_index]
            if word == text[text_pos]:
                row[band_index] = (
                    score + MATCH,
                    matched + 1,
                    start if score else text_pos,
                )
                if row[band_index][:2] > best[:2]:
                    best = Alignment(*row[band_index], text_pos + 1)
            else:
                gap_path = max(prev_row[band_index + 1], row[band_index - 1])
                path = max(
                    (score + MISMATCH, matched, start),
                    (gap_path[0] + GAP, *gap_path[1:]),
                )
                row[band_index] = path if path[0] > 0 else empty_cell
    return best
