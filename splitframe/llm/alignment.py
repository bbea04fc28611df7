"""Vectorized Smith-Waterman local alignment of token sequence pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_CELLS_PER_BATCH = 2**16
_START_BITS = 32
_SLOTS_PER_TOKEN = 16


@dataclass(frozen=True)
class AlignmentScoring:
    """Per-token match reward, mismatch penalty and gap (insertion or deletion) penalty."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1


class Stretches(NamedTuple):
    """Sequences defined by their ``starts`` and ``lengths`` in a flat ``tokens`` array."""

    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def only(self, indices: np.ndarray) -> "Stretches":
        """Return the sequences selected by ``indices``."""
        return Stretches(self.tokens, self.starts[indices], self.lengths[indices])

    def padded(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected sequences as rows of a padded matrix, and a mask of the non-padding cells."""
        columns = np.arange(self.lengths[indices].max())
        return (
            self.tokens.take(self.starts[indices, None] + columns, mode="clip"),
            columns < self.lengths[indices, None],
        )


def _align_batch(
    items: Stretches,
    passages: Stretches,
    indices: np.ndarray,
    scoring: AlignmentScoring,
) -> np.ndarray:
    """Align a batch. Cells pack the score (high bits) and path start (low bits), so one maximum propagates both."""
    (item, item_mask), (passage, passage_mask) = items.padded(indices), passages.padded(
        indices
    )
    match, mismatch, gap = (
        value << _START_BITS for value in (scoring.match, scoring.mismatch, scoring.gap)
    )
    positions = np.arange(passage.shape[1] + 1)
    pairs = np.arange(len(indices))
    row = np.tile(positions, (len(indices), 1))
    best, best_end = np.zeros((2, len(indices)), np.int64)
    for token, is_valid in zip(item.T, item_mask.T):
        is_match = (passage == token[:, None]) & passage_mask & is_valid[:, None]
        candidates = np.maximum(
            row[:, :-1] + np.where(is_match, match, -mismatch), row[:, 1:] - gap
        )
        row[:, 1:] = np.maximum(candidates, positions[1:])
        # With a linear gap penalty, the best gap along the row is a running maximum.
        row = np.maximum.accumulate(row + gap * positions, axis=1) - gap * positions
        end = (row >> _START_BITS).argmax(axis=1)
        is_better = row[pairs, end] >> _START_BITS > best >> _START_BITS
        best = np.where(is_better, row[pairs, end], best)
        best_end = np.where(is_better, end, best_end)
    return np.array([best >> _START_BITS, best % 2**_START_BITS, best_end])


def _score_upper_bounds(
    items: Stretches,
    passages: Stretches,
    indices: np.ndarray,
    scoring: AlignmentScoring,
) -> np.ndarray:
    """Bound each pair's score by its best passage span, counting every token that may be in the item as a match."""
    (item, item_mask), (passage, passage_mask) = items.padded(indices), passages.padded(
        indices
    )
    num_slots = 2 ** (_SLOTS_PER_TOKEN * item.shape[1]).bit_length()
    token_bitmap = np.zeros((len(indices), num_slots + 1), bool)
    np.put_along_axis(
        token_bitmap, np.where(item_mask, item & num_slots - 1, num_slots), True, axis=1
    )
    may_match = (
        np.take_along_axis(token_bitmap, passage & num_slots - 1, axis=1) & passage_mask
    )
    prefix_sums = np.where(
        may_match, scoring.match, -min(scoring.mismatch, scoring.gap)
    ).cumsum(axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1, initial=0)


def _batch_by_length(
    pair_indices: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``pair_indices`` in size-limited batches of similar sequence length."""
    remaining = pair_indices[np.argsort(-lengths[pair_indices], kind="stable")]
    while len(remaining):
        batch, remaining = np.split(
            remaining, [max(1, _MAX_CELLS_PER_BATCH // (lengths[remaining[0]] + 1))]
        )
        yield batch


def align(
    items: Stretches,
    passages: Stretches,
    scoring: AlignmentScoring = AlignmentScoring(),
    needed: np.ndarray | float = 0,
) -> np.ndarray:
    """Return three rows: each pair's best local alignment score, and its start and end in the passage.

    Pairs that cannot reach the minimum score ``needed`` may be skipped and reported as zeros.
    """
    results = np.zeros((3, len(items.starts)), np.int64)
    upper_bounds = np.zeros_like(results[0])
    lengths = np.maximum(items.lengths, passages.lengths)
    for indices in _batch_by_length(np.arange(len(lengths)), lengths):
        upper_bounds[indices] = _score_upper_bounds(items, passages, indices, scoring)
    for indices in _batch_by_length(np.flatnonzero(upper_bounds >= needed), lengths):
        results[:, indices] = _align_batch(items, passages, indices, scoring)
    return results
