"""Vectorized word tokenization and n-gram extraction for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
)

# Matches a character from a script written without spaces, or non-ASCII punctuation and symbols.
_WORD_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"


@dataclass(frozen=True)
class Words:
    """Word spans (``starts`` and ``lengths``) in the UTF-8 buffer ``data``, with per-text word ``counts``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        return cls._runs(
            data,
            offsets,
            (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t")),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric runs. Each Chinese or Japanese character is a separate word."""
        data, offsets = flatten_bytes(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _WORD_BOUNDARY_PATTERN, r" \1 "
            )
        )
        return cls._runs(
            data,
            offsets,
            (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80),
        )

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data, starts, ends + 1 - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = sliding_uint64(self.data)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                (windows[starts] << 8 * (8 - np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            ),
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free, 1-based ids that are valid only within this batch."""
        offsets = np.append(
            np.column_stack((self.starts, self.starts + self.lengths)), len(self.data)
        )
        words = to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy() + 1


def ngrams(
    tokens: np.ndarray, counts: np.ndarray, size: int, pad_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-grams of ``size`` tokens, one per row, and the n-gram count per text.

    With ``pad_short``, a non-empty text with fewer than ``size`` tokens yields a single zero-padded row.
    """
    ngram_counts = np.maximum(counts - size + 1, (counts > 0) & pad_short)
    text_starts = lengths_to_offsets(counts + size)
    padded = np.zeros(text_starts[-1] + size, tokens.dtype)
    padded[np.arange(len(tokens)) + size * parent_indices(counts)] = tokens
    return (
        sliding_window_view(padded, size)[
            concat_ranges(text_starts[:-1], ngram_counts)
        ],
        ngram_counts,
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of 64-bit values along the last axis."""
    hashes = np.zeros(rows.shape[:-1], np.uint64)
    for index in range(rows.shape[-1]):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + rows[..., index]
    return mix64(hashes)
