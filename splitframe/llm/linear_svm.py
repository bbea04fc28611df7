"""Linear support vector machines (SVMs) over hashed byte n-gram features.

The SVMs have no intercept, so the predicted class depends only on the direction of a text's count vector. They are
fitted on unit vectors but applied to raw counts, as a sum of weights that needs no sorting or counting.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    parent_indices,
)

_FEATURE_HASH_BITS = 16
NUM_FEATURES = 2**_FEATURE_HASH_BITS
_NGRAM_SIZES = (1, 2, 3, 4, 6)
# Feature index for n-grams that would run past the end of their text. Its weight is always zero.
_NO_NGRAM = 0

_COST = 4.0
_MAX_EPOCHS = 40
_SETTLED_STEP = 0.02
_SLOPES = np.geomspace(0.01, 1000, 101)

# The distinct feature indices of one text and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ByteGrams:
    """Hashed byte n-grams for a batch of texts.

    ``slots`` holds feature indices, with one row per n-gram size and one column per byte position.
    ``lengths`` holds the byte length of each normalised text.
    """

    slots: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "ByteGrams":
        """Extract n-grams after lowercasing, padding with spaces and collapsing each run of non-letters to one space."""
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise("", lowercased, "", " ")
        )
        is_letter = (data - ord("a") < 26) | (data >= 0x80)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        windows = sliding_uint64(np.where(is_letter, data, ord(" "))[keep_mask]).copy()

        indices = np.empty((len(_NGRAM_SIZES), len(windows)), np.int64)
        ends = np.cumsum(lengths)
        for row, size in zip(indices, _NGRAM_SIZES):
            row[:] = (windows & 256**size - 1) * GOLDEN_GAMMA >> 64 - _FEATURE_HASH_BITS
            row[np.maximum(ends[:, None] - np.arange(1, size), 0)] = _NO_NGRAM
        return cls(indices, lengths)

    def only(self, mask: np.ndarray) -> "ByteGrams":
        """Return the n-grams of the texts selected by a boolean mask."""
        return ByteGrams(
            self.slots.compress(np.repeat(mask, self.lengths), axis=1),
            self.lengths[mask],
        )

    def margins(self, weight_matrix: np.ndarray) -> np.ndarray:
        """Sum the feature weights per text and classifier, and divide by sqrt(length), as evidence grows at that rate."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        sums = np.zeros((len(self.lengths), len(weight_matrix)))
        for index, weights in enumerate(weight_matrix):
            sums[:, index] = np.add.reduceat(
                weights.take(self.slots).sum(axis=0), starts, dtype=np.float64
            )
        return sums / np.sqrt(self.lengths)[:, None]

    def counts(self) -> Iterator[SparseVector]:
        """Return a sparse vector of feature counts for each text."""
        packed, counts = np.unique(
            parent_indices(self.lengths) << _FEATURE_HASH_BITS | self.slots,
            return_counts=True,
        )
        split_points = np.searchsorted(
            packed >> _FEATURE_HASH_BITS, np.arange(1, len(self.lengths))
        )
        return zip(
            np.split(packed.astype(np.uint16), split_points),
            np.split(counts.astype(np.float32), split_points),
        )


def solve_dual(
    vectors: Sequence[SparseVector], labels: np.ndarray, cost: float = _COST
) -> np.ndarray:
    """Return the weights that minimise |w|^2 / 2 + cost * sum of squared hinge losses. Requires unit vectors.

    Uses dual coordinate descent (Hsieh et al., 2008) with a deterministic update order.
    """
    weights = np.zeros(NUM_FEATURES)
    multipliers = [0.0] * len(vectors)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    label_list = labels.tolist()
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            (indices, values), label = vectors[i], label_list[i]
            gradient = (
                label * float(weights.take(indices) @ values)
                - 1
                + ridge * multipliers[i]
            )
            if step := max(-multipliers[i], -gradient / (1 + ridge)):
                multipliers[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _SETTLED_STEP:
            break
    return weights


def fit_svm(counts: Sequence[SparseVector], labels: np.ndarray) -> np.ndarray:
    """Fit SVM weights that apply to raw counts, with label 1 as the positive class. Rescales ``counts`` in place.

    Frequent features are downweighted first so that the most common letters do not dominate.
    """
    frequencies = np.zeros(NUM_FEATURES)
    for indices, values in counts:
        frequencies[indices] += values / values.sum() / len(counts)
    feature_scales = (1 + NUM_FEATURES * frequencies) ** -0.25
    feature_scales[_NO_NGRAM] = 0
    for indices, values in counts:
        values *= feature_scales[indices]
        values /= np.linalg.norm(values) or 1
    return solve_dual(counts, labels) * feature_scales


def fit_platt_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Fit the slope that maps margins to log odds using Platt's smoothed likelihood. Return 1 for empty input."""
    if not len(labels):
        return 1.0
    log_odds = np.outer(_SLOPES, margins * labels)
    smoothing = 1 / (len(labels) + 2)
    return float(
        _SLOPES[
            (np.logaddexp(0, -log_odds) + smoothing * log_odds).sum(axis=1).argmin()
        ]
    )
