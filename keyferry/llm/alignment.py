"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_CELLS_PER_ROW = 1 << 16
# Each cell packs its alignment's start position into this many low bits, and its score above them.
_START_BITS = 32


class HashSpans(NamedTuple):
    """Spans within a shared array of word hashes."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def padded(self, indices: np.ndarray, fill_value: int) -> np.ndarray:
        """Return the selected spans as matrix rows, right-padded with `fill_value`."""
        columns = np.arange(self.lengths[indices].max())
        matrix = self.hashes.take(self.starts[indices, None] + columns, mode="clip")
        matrix[columns >= self.lengths[indices, None]] = fill_value
        return matrix


def align_pairs(items: HashSpans, passages: HashSpans) -> np.ndarray:
    """Align each item with its passage. Neither may be empty.

    Returns:
        An array of shape (3, n_pairs): the best local score, and that alignment's start and end
        positions in the passage.
    """
    results = np.zeros((3, len(items.starts)), np.int64)
    length_buckets = (
        np.log2(np.maximum(items.lengths, passages.lengths)).astype(int) + 1
    )
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        batch_size = max(_CELLS_PER_ROW >> bucket, 1)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            results[:, batch] = _smith_waterman(
                items.padded(batch, 0), passages.padded(batch, 1)
            )
    return results


def _smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fill the scoring matrices row by row, using a cumulative maximum instead of an inner loop."""
    match, mismatch, gap = (
        np.int64(points) << _START_BITS for points in (MATCH, MISMATCH, GAP)
    )
    start_positions = np.arange(passages.shape[1] + 1)
    cumulative_gaps = gap * start_positions
    row = np.tile(start_positions, (len(items), 1))
    best = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        row[:, 1:] = np.maximum(diagonal, row[:, 1:] + gap)
        row = np.maximum.accumulate(
            np.maximum(row, start_positions) - cumulative_gaps, axis=1
        )
        row += cumulative_gaps
        np.maximum(best, row, out=best)
    score, start = np.divmod(best.max(axis=1), 1 << _START_BITS)
    return score, start, best.argmax(axis=1)
