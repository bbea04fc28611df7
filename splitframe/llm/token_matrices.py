"""Training-ready token matrices, built with best-fit decreasing bin packing (Ding et al., 2024).

Documents are split only when longer than a row, and no tokens are dropped. Each task packs its own
partition in runs of bounded size, so no shuffle is needed.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from splitframe.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from splitframe.llm.corpus import require_positive
from splitframe.llm.tokenizing import RUN_TOKENS, TokenRun, Vocabulary, map_token_runs

MATRIX_SCHEMA = (
    "matrix_id bigint, n_rows bigint, n_tokens bigint, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)
SEGMENT_SCHEMA = "matrix_id bigint, row_no bigint, offset bigint, doc_id bigint, start bigint, ids array<bigint>"
_PADDING = -1
_ROW_GROUP_BYTES = 2**24


class CapacityTree:
    """An index of open rows by free space, backed by a segment tree of the maximum free space in each range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (row, free_space) with the least space that fits ``size``, or None if no row fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= size else 2 * node + 1
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into rows and return each row's indices into ``sizes``. Ties are placed in input order."""
    rows: list[list[int]] = []
    tree = CapacityTree(capacity)
    order = np.argsort(-sizes, kind="stable")
    for index, size in zip(order.tolist(), sizes[order].tolist()):
        row, free_space = tree.take_tightest(size) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(index)
        if free_space > size:
            tree.add(row, free_space - size)
    return rows


def _to_npy_bytes(values: np.ndarray, upper_bound: int, width: int) -> bytes:
    buffer = io.BytesIO()
    np.save(
        buffer,
        values.astype("<u2" if upper_bound <= 2**16 else "<u4").reshape(-1, width),
    )
    return buffer.getvalue()


def pack_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    width: int = 2048,
    matrix_rows: int = 32,
    pad_id: int = 0,
    run_tokens: int = RUN_TOKENS,
) -> DataFrame:
    """Pack all documents into matrices of up to ``matrix_rows`` rows of ``width`` tokens, one matrix per output row.

    ``input_ids`` and ``position_ids`` are ``.npy`` files of 16-bit integers, or 32-bit when required.
    Positions restart at 0 for each segment. ``cu_seqlens`` holds the segment offsets in the flattened
    matrix, as expected by variable-length attention. ``doc_ids`` and ``doc_starts`` identify each
    segment's source document and start offset; both are null for a row's padding, which is a separate
    segment. ``matrix_id`` values are unique but not consecutive.

    An empty or null text produces only the end-of-document token. Rows with duplicate ids are all packed.
    Chunks of equal length are placed in ascending ``doc_id`` order. Rows with a null id and extra
    columns are ignored, and empty input produces no matrices.
    """
    require_positive(width=width, matrix_rows=matrix_rows, run_tokens=run_tokens)

    def pack_partition(runs: Iterator[TokenRun]) -> Iterator[pa.RecordBatch]:
        matrix_ids = count(TaskContext.get().partitionId() << 32)
        for run in runs:
            doc_idx, starts, lengths = run.pieces(width)
            for rows in batched(best_fit_decreasing(lengths, width), matrix_rows):
                chunk_idx = np.array(
                    [index for row in rows for index in (*row, _PADDING)]
                )
                sizes = lengths[chunk_idx]
                sizes[chunk_idx == _PADDING] = [
                    width - lengths[row].sum() for row in rows
                ]
                chunk_idx = chunk_idx[sizes > 0]
                sizes = sizes[sizes > 0]

                is_padding = chunk_idx == _PADDING
                offsets = lengths_to_offsets(sizes)
                non_pad_idx = chunk_idx[~is_padding]
                input_ids = np.full(offsets[-1], pad_id, run.ids.dtype)
                source_idx = concat_ranges(
                    run.bounds[doc_idx[non_pad_idx]] + starts[non_pad_idx],
                    lengths[non_pad_idx],
                )
                input_ids[np.repeat(~is_padding, sizes)] = run.ids[source_idx]
                list_offsets = np.array([0, len(chunk_idx)])
                yield pa.record_batch(
                    {
                        "matrix_id": [next(matrix_ids)],
                        "n_rows": [len(rows)],
                        "n_tokens": [lengths[non_pad_idx].sum()],
                        "input_ids": [
                            _to_npy_bytes(
                                input_ids, max(vocabulary.size, pad_id + 1), width
                            )
                        ],
                        "position_ids": [
                            _to_npy_bytes(concat_ranges(0, sizes), width, width)
                        ],
                        "cu_seqlens": [offsets.astype(np.int32)],
                        "doc_ids": to_list_array(
                            pa.array(run.doc_ids[doc_idx[chunk_idx]], mask=is_padding),
                            list_offsets,
                        ),
                        "doc_starts": to_list_array(
                            pa.array(starts[chunk_idx], mask=is_padding), list_offsets
                        ),
                    }
                )

    return map_token_runs(docs, vocabulary, run_tokens, pack_partition, MATRIX_SCHEMA)


def write_matrices(matrices: DataFrame, path: str) -> DataFrame:
    """Write matrices to a new Parquet directory, in row groups small enough to stream, and return the written table."""
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    matrices.write.options(**options).parquet(path, compression="zstd")
    return matrices.sparkSession.read.schema(MATRIX_SCHEMA).parquet(path)


def unpack_matrices(matrices: DataFrame) -> DataFrame:
    """Return one row per non-padding segment. Concatenate a document's segments in ``start`` order to recover its tokens."""

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in batch.to_struct_array():
                input_ids = np.load(io.BytesIO(matrix["input_ids"].as_py()))
                cu_seqlens = matrix["cu_seqlens"].values.to_numpy().astype(np.int64)
                row_no, offset = np.divmod(cu_seqlens[:-1], input_ids.shape[1])
                columns = {
                    "matrix_id": pa.repeat(matrix["matrix_id"], len(offset)),
                    "row_no": row_no,
                    "offset": offset,
                    "doc_id": matrix["doc_ids"].values,
                    "start": matrix["doc_starts"].values,
                    "ids": to_list_array(
                        input_ids.ravel().astype(np.int64), cu_seqlens
                    ),
                }
                yield pa.record_batch(columns).drop_null()

    return matrices.select(
        "matrix_id", "input_ids", "cu_seqlens", "doc_ids", "doc_starts"
    ).mapInArrow(unpack_partition, SEGMENT_SCHEMA)
