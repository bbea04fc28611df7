"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is any ``min_length`` consecutive bytes of a text. Its *anchor* (minimizer) is the substring of a
third of that length with the lowest hash, so equal windows have equal anchors at the same offset (Schleimer
et al., 2003). Adjacent windows usually share an anchor, and together form its *context*.

Only suffixes that start at an anchor are sorted, and only if the anchor occurs more than once in the corpus.
Those with equal anchors are shuffled to one task, which sorts them forwards and backwards from the anchor with
``suffix_sort``. Two windows are equal if and only if they fall in the same common-prefix run in both sort orders.

Each context is sorted up to three times, and is dropped as soon as all its windows are known repeats:

1. within its own block, which deduplicates repetitive text before the shuffle;
2. with all contexts of its anchor, or with one salt bucket of them if the anchor is a hot key;
3. for hot anchors only, window by window, to deduplicate across salt buckets.

This limits each task to roughly the square root of a hot anchor's occurrence count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from splitframe.errors import InputError
from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    mix64,
    is_run_start,
)
from splitframe.llm.blocks import (
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    unpack_responses,
    build_requests,
    choose_shard_count,
    pack_blocks,
    pack_messages,
    unpack_messages,
    build_responses,
    cogroup_blocks,
    shard_for_keys,
)
from splitframe.llm.corpus import pack_extra_columns, unpack_extra_columns, select_texts
from splitframe.llm.suffix_sort import Suffixes
from splitframe.llm.words import hash_rows

_BLOCK_BYTES = 2**23
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**14
_MAX_WINDOW_SIZE = 2**12

_QUERY_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])
# A message holds either spans routed to a block, or contexts routed to a shard.
_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, is_spans boolean"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes."""
    hashes, covered = (
        (sliding_uint64(data)[: len(data) - 7].copy(), 8)
        if size >= 8
        else (data.astype(np.uint64), 1)
    )
    while covered < size:
        step = min(covered, size - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes * GOLDEN_GAMMA


def _sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_messages(records: np.ndarray, routes: np.ndarray) -> pa.Table:
    messages = pack_messages(records, routes)
    return messages.append_column(
        "is_spans", pa.repeat(records.dtype == _SPAN_DTYPE, len(messages))
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side stages of a repeated span search. Positions are byte offsets from the start of a block."""

    length: int
    group_size: int
    shards: int

    @property
    def anchor_length(self) -> int:
        return max(1, self.length // 3)

    @property
    def reach(self) -> int:
        """The maximum byte offset of an anchor within its window."""
        return self.length - self.anchor_length

    @property
    def context_type(self) -> np.dtype:
        header = [
            ("key", "<u8"),
            ("doc_id", "<i8"),
            ("block", "<i8"),
            ("position", "<i4"),
            ("is_salted", "?"),
        ]
        return np.dtype(
            [
                *header,
                ("before", "<i2"),
                ("after", "<i2"),
                ("bytes", "u1", (self.reach + self.length,)),
            ]
        )

    def anchors(
        self, data: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each context's anchor hash and position, and its byte counts before and from that position."""
        batches = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
        for start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            hashes = _substring_hashes(
                data[start : start + _HASH_BATCH_SIZE + self.length - 1],
                self.anchor_length,
            )
            minimizers = _sliding_minima(
                hashes >> 16 << 16 | np.arange(len(hashes), dtype=np.uint64),
                self.reach + 1,
            )
            first = np.flatnonzero(is_run_start(minimizers))
            position, last = (minimizers[first] & 0xFFFF).astype(np.int64), np.append(
                first[1:], len(minimizers)
            ) - 1
            batches.append(
                (hashes[position], start + position, start + first, start + last)
            )
        keys, position, first, last = map(np.concatenate, zip(*batches))

        # Keep only windows that lie entirely within the anchor's document.
        doc_idx = np.searchsorted(doc_offsets, position, "right") - 1
        first, last = np.maximum(first, doc_offsets[doc_idx]), np.minimum(
            last, doc_offsets[doc_idx + 1] - self.length
        )
        before = position - first
        after = last + self.length - position
        return tuple(
            values[first <= last] for values in (keys, position, before, after)
        )

    def count_anchors(self, rows: pa.RecordBatch) -> np.ndarray:
        keys, counts = np.unique(
            self.anchors(*flatten_bytes(rows["text"]))[0], return_counts=True
        )
        return np.rec.fromarrays((keys, counts), _QUERY_DTYPE)

    def count_shares(self, requests: pa.Table) -> pa.Table:
        """Respond to each block with the number of salt buckets per anchor, or 0 if the anchor occurs only once."""
        anchor_counts = unpack_messages(requests, _QUERY_DTYPE)
        _, anchor_idx = np.unique(anchor_counts["key"], return_inverse=True)
        total = np.bincount(anchor_idx, anchor_counts["count"])
        n_buckets = np.ceil(np.minimum(total / self.group_size, np.sqrt(total))) * (
            total > 1
        )
        return build_responses(requests, n_buckets.astype(np.uint32)[anchor_idx])

    def sort_in_block(
        self, block: int, rows: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        data, doc_offsets = flatten_bytes(rows["text"])
        keys, position, before, after = self.anchors(data, doc_offsets)
        unique_keys, anchor_idx = np.unique(keys, return_inverse=True)
        n_buckets = unpack_responses(unique_keys, responses, np.uint32, self.shards)[
            anchor_idx
        ]
        context_bytes = sliding_window_view(
            np.pad(data, (self.reach, self.length)), self.reach + self.length
        )

        repeated = np.flatnonzero(n_buckets)
        repeated = repeated[np.argsort(anchor_idx[repeated], kind="stable")]
        messages, pending_contexts = [], []
        for indices in np.array_split(repeated, len(repeated) // _SORT_BATCH_SIZE + 1):
            contexts = np.zeros(len(indices), self.context_type)
            salt = (
                mix64(position[indices].astype(np.uint64) + block) % n_buckets[indices]
            )
            contexts["key"], contexts["is_salted"] = (
                keys[indices] + salt * GOLDEN_GAMMA,
                n_buckets[indices] > 1,
            )
            contexts["doc_id"] = rows["doc_id"].to_numpy()[
                np.searchsorted(doc_offsets, position[indices], "right") - 1
            ]
            contexts["block"], contexts["position"] = block, position[indices]
            contexts["before"], contexts["after"] = before[indices], after[indices]
            offset = np.arange(-self.reach, self.length, dtype=np.int16)
            in_context = (offset >= -contexts["before"][:, None]) & (
                offset < contexts["after"][:, None]
            )
            contexts["bytes"] = context_bytes[position[indices]] * in_context
            for spans, unresolved, _ in self._sift(contexts):
                messages.append(spans)
                pending_contexts.append(unresolved)
        return self._with_contexts(messages, pending_contexts)

    def sort_in_shard(self, incoming_messages: pa.Table) -> pa.Table:
        if incoming_messages["is_spans"][0].as_py():
            return incoming_messages
        messages, pending_contexts = [], []
        for spans, unresolved, is_first in self._sift(
            unpack_messages(incoming_messages, self.context_type)
        ):
            messages.append(spans)
            pending_contexts.append(
                self._single_windows(
                    unresolved, is_first & unresolved["is_salted"][:, None]
                )
            )
        return self._with_contexts(messages, pending_contexts)

    def _with_contexts(
        self, messages: list[pa.Table], contexts: list[np.ndarray]
    ) -> pa.Table:
        combined = np.concatenate([np.zeros(0, self.context_type), *contexts])
        return pa.concat_tables(
            [
                *messages,
                _build_messages(combined, shard_for_keys(combined["key"], self.shards)),
            ]
        )

    def _single_windows(
        self, contexts: np.ndarray, window_mask: np.ndarray
    ) -> np.ndarray:
        """Explode the selected windows into one context each, keyed by a hash of the whole window."""
        context_idx, anchor_offset = np.nonzero(window_mask)
        content = sliding_window_view(contexts["bytes"], self.length, axis=1)[
            context_idx, self.reach - anchor_offset
        ]
        windows = np.zeros(len(context_idx), self.context_type)
        windows["key"] = hash_rows(
            np.pad(content, ((0, 0), (0, -self.length % 8))).view(np.uint64)
        )
        windows["doc_id"], windows["block"] = (
            contexts["doc_id"][context_idx],
            contexts["block"][context_idx],
        )
        windows["position"], windows["after"] = (
            contexts["position"][context_idx] - anchor_offset,
            self.length,
        )
        windows["bytes"][:, self.reach :] = content
        return windows

    def _sift(
        self, contexts: np.ndarray
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield repeated spans, unresolved contexts and a mask of their first-seen windows, per batch of key groups."""
        order = np.lexsort(
            [contexts[field] for field in ("position", "block", "doc_id", "key")]
        )
        keys = contexts["key"][order]
        batch_offsets = distinct(
            np.append(np.searchsorted(keys, keys[::_SORT_BATCH_SIZE]), len(keys))
        )
        anchor_offset = np.arange(self.reach + 1, dtype=np.int16)
        for start, stop in pairwise(batch_offsets):
            batch = contexts[order[start:stop]]
            in_context = (anchor_offset <= batch["before"][:, None]) & (
                anchor_offset >= self.length - batch["after"][:, None]
            )
            is_group_start = is_run_start(batch["key"])
            has_duplicate_key = ~(is_group_start & np.roll(is_group_start, -1))
            is_repeat = np.zeros_like(in_context)
            is_repeat[has_duplicate_key] = self._repeats(
                batch[has_duplicate_key], in_context[has_duplicate_key]
            )

            # A span is a run of repeated windows. Windows with larger anchor offsets start earlier in the text.
            context_idx, edge = np.nonzero(
                np.diff(is_repeat, axis=1, prepend=False, append=False)
            )
            position = batch["position"][context_idx[::2]]
            spans = np.rec.fromarrays(
                (position - edge[1::2] + 1, position - edge[::2] + self.length),
                _SPAN_DTYPE,
            )
            is_first = in_context & ~is_repeat
            is_unresolved = is_first.any(axis=1)
            yield _build_messages(spans, batch["block"][context_idx[::2]]), batch[
                is_unresolved
            ], is_first[is_unresolved]

    def _repeats(self, contexts: np.ndarray, in_context: np.ndarray) -> np.ndarray:
        """Return a mask, indexed by context and anchor offset, of windows that also occur in an earlier context."""
        forwards = Suffixes(contexts["bytes"][:, self.reach :], contexts["after"]).sort(
            contexts["key"]
        )
        backwards = Suffixes(
            contexts["bytes"][:, : self.reach][:, ::-1], contexts["before"]
        ).sort(contexts["key"])
        forward_rank = np.argsort(forwards[0])
        backward_rank = np.argsort(backwards[0])

        is_repeat = in_context.T.copy()
        for anchor_offset, flags in enumerate(is_repeat):
            context_idx = np.flatnonzero(flags)
            suffix_group = np.cumsum(forwards[1] < self.length - anchor_offset)[
                forward_rank[context_idx]
            ]
            prefix_group = np.cumsum(backwards[1] < anchor_offset)[
                backward_rank[context_idx]
            ]
            flags[
                context_idx[
                    np.unique(suffix_group << 32 | prefix_group, return_index=True)[1]
                ]
            ] = False
        return is_repeat.T


def _remove_spans(
    rows: pa.RecordBatch, spans: np.ndarray, whole_characters: bool
) -> pa.Table:
    """Replace the text in a block's rows with its byte count, merged spans and remaining bytes."""
    data, doc_offsets = flatten_bytes(rows["text"])
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    ends = np.maximum.accumulate(spans["end"]).astype(np.int64)
    if whole_characters:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    is_span_start = is_run_start(doc_idx) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_idx = doc_idx[is_span_start]
    list_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(rows)))
    run_lengths = np.diff(
        np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]

    doc_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_idx], ends - doc_offsets[doc_idx]], ["start", "end"]
    )
    columns = {name: rows[name] for name in rows.column_names if name != "text"}
    kept_bytes = to_binary_array(
        kept_bytes, doc_offsets - lengths_to_offsets(ends - starts)[list_offsets]
    )
    return pa.table(
        columns
        | {
            "n_bytes": np.diff(doc_offsets),
            "spans": to_list_array(doc_spans, list_offsets),
            "kept": kept_bytes,
        }
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, group_size: int, whole_characters: bool
) -> DataFrame:
    if not 1 <= min_length <= _MAX_WINDOW_SIZE or group_size < 1:
        raise InputError(
            f"min_length must lie between 1 and {_MAX_WINDOW_SIZE}, and group_size must be positive."
        )
    finder = _RepeatFinder(
        min_length, group_size, choose_shard_count(texts, _BLOCK_BYTES)
    )
    blocks = pack_blocks(texts, _BLOCK_BYTES)
    requests = build_requests(blocks, finder.count_anchors, finder.shards)
    responses = requests.groupBy("route").applyInArrow(
        lambda table: finder.count_shares(table), REQUEST_SCHEMA
    )

    messages = cogroup_blocks(blocks, responses, finder.sort_in_block, _MESSAGE_SCHEMA)
    for _ in ("by anchor", "by window"):
        messages = messages.groupBy("route", "is_spans").applyInArrow(
            lambda table: finder.sort_in_shard(table), _MESSAGE_SCHEMA
        )

    def remove_block_spans(
        block: int, rows: pa.RecordBatch, span_messages: pa.Table
    ) -> pa.Table:
        return _remove_spans(
            rows, unpack_messages(span_messages, _SPAN_DTYPE), whole_characters
        )

    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return cogroup_blocks(
        blocks,
        messages.select(col("route").alias("block"), "payload"),
        remove_block_spans,
        schema,
    )


def find_repeats(
    docs: DataFrame, min_length: int = 100, group_size: int = 2048
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and the ``kept`` bytes outside them.

    A byte is repeated if it is part of a ``min_length``-byte substring that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. Matches may overlap, never cross
    documents, and are all evaluated against the original input. Spans are maximal, end-exclusive byte ranges
    and may split a multi-byte character. Anchors with more than ``group_size`` occurrences are salted across
    tasks, which does not affect the result.

    Empty, null and short texts have no spans. Rows with duplicate ids are treated as separate documents in a
    deterministic order, so exactly one of a set of identical rows keeps its text. Rows with a null id and
    extra columns are ignored, and empty input returns no rows.
    """
    return _find_repeated_spans(
        select_texts(docs), min_length, group_size, whole_characters=False
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 100, group_size: int = 2048
) -> DataFrame:
    """Remove every character that overlaps a ``find_repeats`` span, preserving the input columns.

    Documents whose text is removed entirely are dropped; those that had no text are left unchanged.
    """
    deduplicated = _find_repeated_spans(
        pack_extra_columns(docs), min_length, group_size, whole_characters=True
    )
    remaining = deduplicated.filter((F.length("kept") > 0) | (col("n_bytes") == 0))
    return remaining.withColumn("text", col("kept").cast("string")).select(
        unpack_extra_columns(docs.columns)
    )
