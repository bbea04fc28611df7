"""Suffix sorting with logarithmic-time comparisons.

To compare two suffixes, a binary search over polynomial prefix hashes finds their longest common
prefix (LCP), and the next byte determines the order. A bottom-up merge sort vectorizes the comparisons
of each pass. The order is verified against the bytes, so hash collisions cannot affect the result.
"""

from collections.abc import Callable

import numpy as np

from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

# Returns the LCP length (longest common extension) for each pair of suffixes.
_ExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Suffixes truncated to a common depth. Row i of ``data`` holds the first ``lengths[i]`` bytes of suffix i."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, base: int = GOLDEN_GAMMA):
        n_suffixes, self._depth = data.shape
        self._lengths = lengths.astype(np.int64)
        # Add 1 to each byte so that the end-of-suffix sentinel, 0, sorts first.
        self._symbols = np.zeros((n_suffixes, self._depth + 1), np.uint16)
        self._symbols[:, :-1] = (data + np.uint16(1)) * (
            np.arange(self._depth) < lengths[:, None]
        )
        hashes = np.zeros(self._symbols.shape, np.uint64)
        np.multiply(
            self._symbols[:, :-1],
            np.cumprod(np.full(self._depth, base, np.uint64)),
            out=hashes[:, 1:],
        )
        self._prefix_hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def hashed_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCP lengths by binary search over prefix hashes. A collision can cause an overestimate."""
        hashes = self._prefix_hashes
        stride = self._depth + 1
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        mismatch_idx = np.flatnonzero(
            hashes[left * stride + lcp] != hashes[right * stride + lcp]
        )
        left = left[mismatch_idx] * stride
        right = right[mismatch_idx] * stride
        max_len = lcp[mismatch_idx]
        matched_len = np.zeros(len(mismatch_idx), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            probe = np.minimum(matched_len + (1 << bit), max_len)
            matched_len = np.where(
                hashes[left + probe] == hashes[right + probe], probe, matched_len
            )
        lcp[mismatch_idx] = matched_len
        return lcp

    def exact_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact LCP lengths by comparing bytes."""
        symbols = self._symbols[left]
        return ((symbols != self._symbols[right]) | (symbols == 0)).argmax(axis=1)

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each run of equal ``groups`` and return the suffix array and LCP array.

        Each LCP is relative to the previous entry, or -1 for the first entry of a group. The sort is stable.
        """
        is_group_start = is_run_start(groups)
        group_sizes = np.diff(np.append(np.flatnonzero(is_group_start), len(groups)))
        for lcp_fn in (self.hashed_extensions, self.exact_extensions):
            order = self._merge_sort(group_sizes, lcp_fn)
            previous = np.roll(order, 1)
            lcp = self.exact_extensions(previous, order)
            if np.all(
                is_group_start
                | (self._symbols[previous, lcp] <= self._symbols[order, lcp])
            ):
                break
        return order, np.where(is_group_start, -1, lcp)

    def _merge_sort(self, group_sizes: np.ndarray, lcp_fn: _ExtensionFn) -> np.ndarray:
        def is_ordered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            lcp = lcp_fn(left, right)
            return self._symbols[left, lcp] <= self._symbols[right, lcp]

        offsets = lengths_to_offsets(group_sizes)
        order, width = np.arange(offsets[-1]), 1
        while width < group_sizes.max(initial=0):
            n_merges = (group_sizes + width - 1) // (2 * width)
            middle = (
                np.repeat(offsets[:-1], n_merges)
                + (2 * concat_ranges(0, n_merges) + 1) * width
            )
            right_sizes = np.minimum(np.repeat(offsets[1:], n_merges) - middle, width)
            needs_merge = ~is_ordered(order[middle - 1], order[middle])
            middle = middle[needs_merge]
            right_sizes = right_sizes[needs_merge]

            # Binary search the left run for the insertion point of each suffix in the right run.
            right_idx = concat_ranges(middle, right_sizes)
            left_start = np.repeat(middle - width, right_sizes)
            right_suffixes = order[right_idx]
            insert_pos = np.zeros(len(right_idx), np.int64)
            for bit in reversed(range(width.bit_length())):
                probe = np.minimum(insert_pos + (1 << bit), width)
                insert_pos = np.where(
                    is_ordered(order[left_start + probe - 1], right_suffixes),
                    probe,
                    insert_pos,
                )

            # Hash collisions can make comparisons inconsistent. Monotonic insertion points guarantee a permutation.
            insert_pos = np.maximum.accumulate(left_start + insert_pos) - left_start
            merged = np.full(len(order), -1)
            merged[right_idx - width + insert_pos] = right_suffixes
            merged[merged < 0] = np.delete(order, right_idx)
            order, width = merged, 2 * width
        return order
