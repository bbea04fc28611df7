"""Shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    mix64,
    parent_indices,
    is_run_start,
)
from splitframe.llm.words import Words, ngrams, hash_rows

EMPTY_BIN = np.iinfo(np.uint64).max
_MATMUL_BATCH_SIZE = 2**21


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, and the number of hashes per text."""
    words = Words.between_spaces(texts)
    shingles, counts = ngrams(
        words.hashes(), words.counts, words_per_shingle, pad_short=True
    )
    hashes = hash_rows(shingles)
    text_idx = parent_indices(counts)
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    is_first = is_run_start(hashes) | is_run_start(text_idx)
    return hashes[is_first], np.bincount(text_idx[is_first], minlength=len(counts))


def similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set.

    Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value larger than any from earlier rounds, and each bin
    keeps its minimum. Round ``n_bins + i`` assigns all elements to bin i, so every bin of a non-empty set is
    eventually filled. The fraction of matching bins satisfies the same Chernoff bounds as independent hashes.
    A sketch cannot change once its bins are full, so each set needs about ``size + n_bins * ln(n_bins)`` hashes.
    """
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN)
    set_idx, n_rounds = parent_indices(sizes), 0
    while len(elements):
        rounds = np.arange(
            n_rounds, min(n_rounds + 1 + n_rounds // 2, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_GAMMA)
        bins = np.where(
            rounds < n_bins, (hashes >> 40) * n_bins >> 24, rounds - n_bins
        ).view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            (set_idx * n_bins + bins).ravel(),
            (rounds << 40 | hashes & 2**40 - 1).ravel(),
        )

        has_empty_bin = np.zeros(len(sizes), bool)
        active_sets = set_idx[is_run_start(set_idx)]
        has_empty_bin[active_sets] = sketches[active_sets].max(axis=1) == EMPTY_BIN
        elements = elements[has_empty_bin[set_idx]]
        set_idx = set_idx[has_empty_bin[set_idx]]
        n_rounds = n_rounds + len(rounds)
    return sketches


def band_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH bucket key per sketch and band. Sketches that match in every bin of a band share its key."""
    banded = sketches.reshape(len(sketches), n_bands, sketches.shape[1] // n_bands)
    return (
        hash_rows(banded) + np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)


def intersection_sizes(texts: pa.Array, words_per_shingle: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts in a small batch, comparing words rather than hashes."""
    words = Words.between_spaces(texts)
    shingles, counts = ngrams(
        words.numbers(), words.counts, words_per_shingle, pad_short=True
    )
    shingle_bytes = to_binary_array(
        shingles.ravel(), np.arange(len(shingles) + 1) * words_per_shingle
    )
    codes = shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    shingle_ids, text_idx = np.divmod(
        distinct(codes * len(texts) + parent_indices(counts)), len(texts)
    )

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    intersections = np.diag(np.bincount(text_idx[~is_shared], minlength=len(texts)))
    shingle_ids = np.cumsum(is_run_start(shingle_ids[is_shared])) - 1
    text_idx = text_idx[is_shared]
    batch_size = max(1, _MATMUL_BATCH_SIZE // len(texts))
    for first_id in range(0, shingle_ids.max(initial=-1) + 1, batch_size):
        start, stop = np.searchsorted(shingle_ids, [first_id, first_id + batch_size])
        incidence = np.zeros(
            (shingle_ids[stop - 1] + 1 - first_id, len(texts)), np.float32
        )
        incidence[shingle_ids[start:stop] - first_id, text_idx[start:stop]] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections
