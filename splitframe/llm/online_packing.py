"""Online bin packing of documents into context windows with the Sum-of-Squares algorithm (Csirik et al., 2006).

Documents are placed one at a time, in arrival order. Each task packs its own partition in token runs of
bounded size, so no shuffle is needed.
"""

from collections import deque
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from splitframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from splitframe.llm.corpus import require_positive
from splitframe.llm.tokenizing import RUN_TOKENS, TokenRun, Vocabulary, map_token_runs

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_WINDOWS_PER_BATCH = 256
_INFINITE_COST = np.iinfo(np.int32).max


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer that balances the number of partially filled windows across fill levels.

    ``counts[level]`` is the number of windows that hold exactly ``level`` tokens. Empty and full
    windows are not counted.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.windows: list[list[Piece]] = []
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squared counts (highest on ties, 0 for a new window)."""
        max_level = self.capacity - size
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[size:]
        cost_delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, _INFINITE_COST
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[max_level] -= 1
        return max_level - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> None:
        level = self.best_level(piece.length)
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        else:
            self.windows.append(window := [])
        window.append(piece)
        if (level := level + piece.length) < self.capacity:
            self._at_level[level].append(window)
            self.counts[level] += 1

    def finish(self, max_padding: float) -> list[list[Piece]]:
        """Finalize packing and return the non-empty windows.

        The algorithm leaves windows partially filled at the end of the stream. While the padding ratio exceeds
        ``max_padding``, the emptiest window is removed and its pieces are split across the largest remaining gaps.
        """
        open_windows = deque(
            (level, window)
            for level, windows in enumerate(self._at_level)
            for window in windows
        )
        padding = sum(self.capacity - level for level, _ in open_windows)
        total_capacity = self.capacity * len(self.windows)
        while padding >= self.capacity and padding > max_padding * total_capacity:
            _, source_window = open_windows.popleft()
            while source_window:
                (level, window), (document, start, length) = (
                    open_windows.popleft(),
                    source_window.pop(),
                )
                n_moved = min(length, self.capacity - level)
                window.append(Piece(document, start, n_moved))
                if n_moved < length:
                    source_window.append(
                        Piece(document, start + n_moved, length - n_moved)
                    )
                if level + n_moved < self.capacity:
                    open_windows.appendleft((level + n_moved, window))
            padding = padding - self.capacity
            total_capacity = total_capacity - self.capacity
        return [window for window in self.windows if window]


def _build_piece_batch(
    run: TokenRun, windows: tuple[list[Piece], ...], first_sequence_id: int
) -> pa.RecordBatch:
    doc_idx, start, length = np.array(
        [piece for window in windows for piece in window]
    ).T
    pieces_per_window = np.array([len(window) for window in windows])
    window_idx = parent_indices(pieces_per_window)
    offsets = lengths_to_offsets(length)
    return pa.record_batch(
        {
            "doc_id": run.doc_ids[doc_idx],
            "start": start,
            "length": length,
            "doc_tokens": run.bounds[doc_idx + 1] - run.bounds[doc_idx],
            "sequence_id": first_sequence_id + window_idx,
            "offset": offsets[:-1]
            - offsets[lengths_to_offsets(pieces_per_window)[window_idx]],
            "ids": to_binary_array(
                run.ids[concat_ranges(run.bounds[doc_idx] + start, length)], offsets
            ),
        }
    )


def pack_online(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_padding: float = 0.002,
    run_tokens: int = RUN_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens and return one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as little-endian
    32-bit ``ids``, and is placed at ``offset`` in its sequence. Every token is in exactly one piece. The pieces
    of a sequence are adjacent rows without gaps; ``sequence_id`` is unique but not consecutive. Documents
    are split if they exceed ``capacity``, and at the end of a run to reduce its padding ratio to
    ``max_padding``; a value of 1 disables the latter.

    An empty or null text produces only the end-of-document token. Rows with duplicate ids are packed
    separately. Ties between fill levels go to the highest. Rows with a null id and extra columns are
    ignored, and empty input returns no rows.
    """
    require_positive(capacity=capacity, run_tokens=run_tokens)

    def pack_partition(runs: Iterator[TokenRun]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for run in runs:
            packer = SumOfSquaresPacker(capacity)
            for fields in np.column_stack(run.pieces(capacity)).tolist():
                packer.place(Piece(*fields))
            for windows in batched(packer.finish(max_padding), _WINDOWS_PER_BATCH):
                yield _build_piece_batch(run, windows, next_sequence_id)
                next_sequence_id += len(windows)

    return map_token_runs(docs, vocabulary, run_tokens, pack_partition, PIECE_SCHEMA)
