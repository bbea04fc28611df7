"""Join every position in a corpus against a table of any size, without exploding to one row per position.

The corpus is packed into compressed *blocks*, which are shuffled once. Each block sends its distinct
lookup keys to the *shards* that own them, as one *message* of packed records per shard, and is cogrouped
with the shards' responses in a later pass. A block requests each key only once, however frequent it is.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from splitframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    rebatch_by_size,
    is_run_start,
)
from splitframe.session import parallelism

MESSAGE_SCHEMA = "route bigint, payload binary"
REQUEST_SCHEMA = f"{MESSAGE_SCHEMA}, block bigint"
_HASH_PRIME = 1_000_000_007


def choose_shard_count(texts: DataFrame, bytes_per_shard: int) -> int:
    """Return enough shards to keep all tasks busy, with at least one per ``bytes_per_shard`` of text."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(2 * parallelism(texts), math.ceil(total_bytes / bytes_per_shard))


def shard_for_keys[Keys: (np.ndarray, Column)](keys: Keys, num_shards: int) -> Keys:
    """Map each non-negative key to its shard. NumPy and Spark inputs give the same result."""
    return keys % _HASH_PRIME % num_shards


def pack_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack documents into (``block``, ``content``) rows of about ``block_bytes`` of text each.

    All passes over the blocks reuse the same shuffle. A block ID is a hash of the block's position and
    content, so a block recomputed after executor loss can never receive another block's responses.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for position, batch in enumerate(
            rebatch_by_size(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            content = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {
                    "block": [xxhash.xxh3_64_intdigest(content, position) >> 1],
                    "content": [content],
                }
            )

    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, "block bigint, content binary"
    )
    return packed.repartition(parallelism(texts), "block")


def _deserialize_block(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def pack_messages(records: np.ndarray, routes: np.ndarray) -> pa.Table:
    """Pack records into one message per distinct route, preserving their order within each route."""
    order = np.argsort(routes, kind="stable")
    routes = routes[order].astype(np.int64)
    starts = np.flatnonzero(is_run_start(routes))
    return pa.table(
        {
            "route": routes[starts],
            "payload": to_binary_array(records[order], np.append(starts, len(order))),
        }
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    """Concatenate the message payloads into one array of records."""
    return flatten_bytes(messages["payload"])[0].view(dtype)


def build_requests(
    blocks: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    num_shards: int,
) -> DataFrame:
    """Apply ``extract_records`` to each block and return ``REQUEST_SCHEMA`` rows, routed by each record's ``key``."""

    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"]):
                records = extract_records(_deserialize_block(content))
                messages = pack_messages(
                    records, shard_for_keys(records["key"], num_shards)
                )
                yield from messages.append_column(
                    "block", pa.repeat(block_id, len(messages))
                ).to_batches()

    return blocks.mapInArrow(generate_requests, REQUEST_SCHEMA)


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build a shard's responses by replacing each request record with its value."""
    data, offsets = flatten_bytes(requests["payload"])
    record_bytes = len(data) // len(values) if len(values) else 1
    return requests.set_column(
        1, "payload", to_binary_array(values, offsets // record_bytes)
    )


def unpack_responses(
    keys: np.ndarray, responses: pa.Table, dtype: np.dtype | type, num_shards: int
) -> np.ndarray:
    """Return a block's response values in the order of its requested keys."""
    received = unpack_messages(responses.sort_by("route"), dtype)
    if len(received) != len(keys):
        raise RuntimeError(
            "The corpus changed between two passes; write it to a table first."
        )
    values = np.empty_like(received)
    values[np.argsort(shard_for_keys(keys, num_shards), kind="stable")] = received
    return values


def cogroup_blocks(
    blocks: DataFrame,
    messages: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup blocks with ``messages`` on ``block`` and call ``func(block_id, rows, block_messages)`` for each."""

    def process_block(packed: pa.Table, block_messages: pa.Table) -> pa.Table:
        if len(packed) != 1:
            raise RuntimeError(
                "The corpus changed between two passes; write it to a table first."
            )
        return func(
            packed["block"][0].as_py(),
            _deserialize_block(packed["content"][0]),
            block_messages,
        )

    grouped_messages = messages.withColumnRenamed("block", "addressee").groupBy(
        "addressee"
    )
    return (
        blocks.groupBy("block")
        .cogroup(grouped_messages)
        .applyInArrow(process_block, schema)
    )
