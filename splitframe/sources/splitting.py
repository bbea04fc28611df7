"""Split very large text files into records in parallel, when record boundaries depend on quotes or brackets.

Spark's text reader splits a file into *chunks* at a delimiter, which may also occur inside a record. A chunk's quote
state and nesting depth depend on all preceding text, so two passes are needed. The first evaluates each input split
from both possible quote states and emits one summary row. A prefix scan over the summaries gives each split's actual
start state. The second pass then assembles chunks into records locally within each split. Only fragments of records
that cross split boundaries are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from splitframe.distributed.checkpoints import materialize, materialize_as_parquet
from splitframe.distributed.skew import estimate_size_bytes
from splitframe.distributed.workers import register_modules_by_value
from splitframe.session import BROADCAST_BYTES, overridden

_SPLIT_KEY_COLUMNS = ["file", "block"]
# State transition of a chunk or split: its final quote state and depth change, starting outside or inside quotes.
_TRANSITION_COLUMNS = [
    "quoted_from_outside",
    "quoted_from_inside",
    "change_from_outside",
    "change_from_inside",
]
# Assembled text is a complete record, the start of a cross-split record, or a continuation from an earlier split.
_WHOLE, _OPENING, _CONTINUATION = range(3)
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class Grammar:
    """Record boundary rules: a record ends at an unquoted ``delimiter`` nested at most ``record_depth`` deep.

    ``step`` maps a chunk's text to its final quote state when starting outside and inside quotes, followed by its
    depth change in those two cases. ``is_finished`` checks a file's final ``quoted`` and ``depth`` for completeness.
    """

    delimiter: str
    step: Callable[[Column], list[Column]]
    is_finished: Column
    record_depth: int = 0


def _apply_transitions(
    transitions: pa.RecordBatch | pa.Table, quoted: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state and nesting depth after each transition.

    A transition preserves, toggles or resets the quote state, so the state is the last reset value plus later toggles.
    """
    from_outside, from_inside, *depth_deltas = (
        transitions[name].to_numpy() for name in _TRANSITION_COLUMNS
    )
    toggles = np.cumsum(from_outside > from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggles)), -1)
    )
    quote_states = (
        np.where(last_reset < 0, quoted, (from_outside - toggles)[last_reset]) + toggles
    ) % 2
    return quote_states, depth + np.cumsum(
        np.choose(np.append(quoted, quote_states[:-1]), depth_deltas)
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a task's consecutive chunks by input split."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEY_COLUMNS
                )
            )
            boundaries = [
                0,
                *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(),
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return groupby(
        slice_batches(),
        lambda batch: tuple(batch[name][0].as_py() for name in _SPLIT_KEY_COLUMNS),
    )


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split_key, split_batches in _group_by_split(batches):
        end_states, n_bytes = [(0, 0), (1, 0)], 0
        for batch in split_batches:
            end_states = [
                tuple(int(values[-1]) for values in _apply_transitions(batch, *state))
                for state in end_states
            ]
            n_bytes += pc.sum(batch["n_bytes"]).as_py()
        quoted, depth_deltas = zip(*end_states)
        row = (*split_key, batch["size"][0].as_py(), n_bytes, *quoted, *depth_deltas)
        yield pa.record_batch([[value] for value in row], schema=batch.schema)


def _propagate_split_states(splits: pa.Table) -> pa.Table:
    splits = splits.sort_by("block")
    quoted, depth = _apply_transitions(splits, 0, 0)
    start_states = {
        "starts_quoted": np.append(0, quoted[:-1]),
        "start_depth": np.append(0, depth[:-1]),
    }
    unread_bytes = splits["size"][0].as_py() - pc.sum(splits["n_bytes"]).as_py()
    final_state = {
        "quoted": quoted[-1],
        "depth": depth[-1],
        "unread_bytes": unread_bytes,
    }
    final_state_columns = {
        name: np.full(len(splits), value) for name, value in final_state.items()
    }
    return pa.table(
        {name: splits[name] for name in _SPLIT_KEY_COLUMNS}
        | start_states
        | final_state_columns
    )


def _compute_split_start_states(
    transitions_df: DataFrame, grammar: Grammar
) -> DataFrame:
    """First pass: compute each split's start state and whether its file ``is_finished``."""
    n_bytes = (
        (octet_length("text") + len(grammar.delimiter)).cast("bigint").alias("n_bytes")
    )
    chunk_stats = transitions_df.select(
        *_SPLIT_KEY_COLUMNS, "size", n_bytes, *_TRANSITION_COLUMNS
    )
    bigint_columns = (
        "block",
        "starts_quoted",
        "start_depth",
        "quoted",
        "depth",
        "unread_bytes",
    )
    schema = ", ".join(["file string", *(f"{name} bigint" for name in bigint_columns)])
    split_states = (
        chunk_stats.mapInArrow(_summarize_splits, chunk_stats.schema)
        .groupBy("file")
        .applyInArrow(_propagate_split_states, schema)
    )
    return materialize(
        split_states.select(
            *_SPLIT_KEY_COLUMNS,
            *bigint_columns[1:3],
            grammar.is_finished.alias("is_finished"),
        )
    )


def _assemble_split_records(
    transitions_df: DataFrame, start_states: DataFrame, grammar: Grammar
) -> DataFrame:
    """Second pass: assemble each split's complete records and boundary fragments, in order."""
    delimiter = grammar.delimiter.encode()
    record_depth = grammar.record_depth

    def build_batch(
        split_key: tuple,
        chunks: list[pa.Array],
        end_offsets: np.ndarray,
        depth: np.ndarray,
        first_part_type: int,
    ) -> pa.RecordBatch:
        record_chunks = pa.ListArray.from_arrays(
            pa.array(np.append(0, end_offsets), pa.int32()), pa.concat_arrays(chunks)
        )
        part_types = np.append(first_part_type, np.full(len(end_offsets) - 1, _WHOLE))
        key_columns = {
            name: pa.repeat(value, len(end_offsets))
            for name, value in zip(_SPLIT_KEY_COLUMNS, split_key)
        }
        return pa.record_batch(
            key_columns
            | {
                "text": pc.binary_join(record_chunks, delimiter),
                "depth": depth,
                "part": part_types,
            }
        )

    def assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_key, split_batches in _group_by_split(batches):
            state, buffer, n_buffered = None, [], 0
            for batch in split_batches:
                if state is None:
                    state = (
                        batch["starts_quoted"][0].as_py(),
                        batch["start_depth"][0].as_py(),
                    )
                    part_type = (
                        _CONTINUATION if state[0] or state[1] > record_depth else _WHOLE
                    )
                quoted, depth = _apply_transitions(batch, *state)
                state = (quoted[-1], depth[-1])
                chunks = batch["text"]
                if len(
                    end_offsets := np.flatnonzero(
                        (quoted == 0) & (depth <= record_depth)
                    )
                    + 1
                ):
                    yield build_batch(
                        split_key,
                        [*buffer, chunks],
                        n_buffered + end_offsets,
                        depth[end_offsets - 1],
                        part_type,
                    )
                    buffer = []
                    n_buffered = 0
                    part_type = _WHOLE
                    chunks = chunks[end_offsets[-1] :]
                buffer.append(chunks)
                n_buffered += len(chunks)
            if n_buffered:
                yield build_batch(
                    split_key,
                    buffer,
                    np.array([n_buffered]),
                    depth[-1:],
                    _OPENING if part_type == _WHOLE else part_type,
                )

    chunks = transitions_df.withColumn("text", col("text").cast("binary"))
    if estimate_size_bytes(start_states) <= BROADCAST_BYTES.of(start_states):
        chunks_with_state = chunks.join(broadcast(start_states), _SPLIT_KEY_COLUMNS)
    else:
        chunks_with_state = (
            chunks.repartition(*_SPLIT_KEY_COLUMNS)
            .join(start_states, _SPLIT_KEY_COLUMNS)
            .sortWithinPartitions(*_SPLIT_KEY_COLUMNS, "row_no")
        )
    schema = "file string, block bigint, text binary, depth bigint, part bigint"
    return (
        chunks_with_state.drop("size", "row_no")
        .mapInArrow(assemble_records, schema)
        .withColumn("text", col("text").cast("string"))
    )


def _stitched(fragments: DataFrame, delimiter: str) -> DataFrame:
    """Reassemble cross-split records, each at its first fragment's position. A split has at most two fragments."""
    record_id = count_if(col("part") == _OPENING).over(
        Window.partitionBy("file").orderBy("block", "row_no")
    )
    sorted_fragments = sort_array(
        collect_list(struct("block", "row_no", "depth", "fragment"))
    ).alias("parts")
    return (
        fragments.withColumn("record", record_id)
        .groupBy("file", "record")
        .agg(sorted_fragments)
        .select(
            "file",
            *(col("parts")[0][name].alias(name) for name in ("block", "row_no")),
            array_join("parts.fragment", delimiter).alias("text"),
            element_at("parts.depth", -1).alias("depth"),
        )
    )


def split_records(
    chunks: DataFrame,
    grammar: Grammar,
    is_blank: Column,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assemble the chunks from ``read_text_chunks`` into records, then parse and materialize them once.

    ``parse`` receives rows with ``file``, ``block``, a ``row_no`` that is consecutive within each block, the record's
    ``text`` without its trailing delimiter, and the ``depth`` after it; it must pass other columns through.
    Records matching ``is_blank`` are dropped. An incomplete file is not assembled, since its last record could
    span the rest of the file. It produces a single row with null text instead.
    """
    register_modules_by_value(__name__)
    spark = chunks.sparkSession
    text = col("text")
    is_complete = col("part") == _WHOLE
    transitions_df = chunks.withColumns(
        {
            name: value.cast("bigint")
            for name, value in zip(_TRANSITION_COLUMNS, grammar.step(text))
        }
    )
    # Both passes must use identical input splits, even if the cluster scales down in between.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with overridden(spark, {_MIN_PARTITIONS_KEY: min_partitions}):
        splits = _compute_split_start_states(transitions_df, grammar)
        assembled = _assemble_split_records(
            transitions_df, splits.filter("is_finished").drop("is_finished"), grammar
        )
        text_columns = {
            "text": when(is_complete, text),
            "fragment": when(~is_complete, text),
        }
        numbered = assembled.filter(~(is_complete & is_blank)).withColumns(
            {"row_no": monotonically_increasing_id(), **text_columns}
        )
        parsed = materialize_as_parquet(parse(numbered))

    incomplete_files = splits.filter("not is_finished and block = 0").select(
        *_SPLIT_KEY_COLUMNS, lit(0).cast("bigint").alias("row_no")
    )
    unparsed = _stitched(parsed.filter(~is_complete), grammar.delimiter).unionByName(
        incomplete_files, allowMissingColumns=True
    )
    return (
        parsed.filter(is_complete)
        .drop("part", "fragment")
        .unionByName(materialize(parse(unparsed)))
        .drop("depth")
    )
