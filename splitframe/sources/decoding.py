"""Run a Python decoder over files in formats that Spark's built-in functions cannot parse exactly."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullifzero
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from splitframe.distributed.checkpoints import materialize_as_parquet
from splitframe.distributed.workers import register_modules_by_value
from splitframe.session import jointly_overridden
from splitframe.sources.records import expand_record_runs

_CELL_SCHEMA = "kinds array<string>, texts array<string>"
_RECORD_SCHEMA = f"reason string, layout string, header array<string>, row_no long, n_records long, {_CELL_SCHEMA}"
_CELLS_PER_BATCH = 50_000
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

# A cell's type and its text.
Cell = tuple[str | None, str | None]
NULL_CELL: Cell = (None, None)


class DecodedTable(NamedTuple):
    """A table decoded from one file. Each row maps column offsets to cells; ``rows`` may be iterated only once."""

    layout: str
    header: list[str]
    rows: Iterable[Mapping[int, Cell]]

    def with_numbered_names(self) -> "DecodedTable":
        """Return a copy with columns renamed to ``<occurrence>:<name>`` to disambiguate duplicate names."""
        counts, numbered_names = Counter(), []
        for name in self.header:
            counts[name] += 1
            numbered_names.append(f"{counts[name]}:{name}")
        return self._replace(header=numbered_names)


# A decoder rejects a file by raising ValueError with the reason.
Decoder = Callable[[bytes], DecodedTable]
# Takes one record per line and yields each record's cells by column name, or its rejection reason.
LineDecoder = Callable[[Iterable[bytes]], Iterator[Mapping[str, Cell] | str]]


def _unzip_cells(cells: Iterable[Cell]) -> tuple[tuple, tuple]:
    return tuple(zip(*cells)) or ((), ())


def _decode_records(
    key: object, content: bytes | None, decoder: Decoder, is_sparse: bool
) -> Iterator[tuple]:
    try:
        if not content:
            raise ValueError("no content")
        layout, header, rows = decoder(content)
    except ValueError as error:
        yield key, str(error), None, None, 0, 1, (), ()
        return
    yield key, None, layout, header, 0, 1, (), ()
    row_no = 0
    for has_cells, run in groupby(rows, bool):
        for row, n_records in (
            ((row, 1) for row in run) if has_cells else [({}, sum(1 for _ in run))]
        ):
            names = [header[offset] for offset in row] if is_sparse else header
            cells = (
                row.values()
                if is_sparse
                else [row.get(offset, NULL_CELL) for offset in range(len(header))]
            )
            row_no += n_records
            yield key, None, layout, names, row_no, n_records, *_unzip_cells(cells)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to one large file, or about 1 MiB of small files, for jobs run in this context.

    By default Spark puts many files in a batch, and a worker must hold them all in memory while decoding each one.
    """
    return jointly_overridden(spark, _SMALL_BATCH_CONF)


def decode_files(
    files: DataFrame, key_col: str, content_col: str, decoder: Decoder
) -> DataFrame:
    """Decode files into the ``splitframe.sources.records`` schema, in parallel and without a shuffle."""
    return decode_mixed_files(files, key_col, content_col, [decoder], lit(0))


def decode_files_sparse(
    files: DataFrame, content_col: str, decoder: Decoder
) -> DataFrame:
    """Decode whole files, keyed by ``file``, into sparse records for ``build_typed_table``."""
    decoded = decode_mixed_files(
        files, "file", content_col, [decoder], lit(0), is_sparse=True
    )
    with limit_arrow_batch_size(files.sparkSession):
        return as_single_block(materialize_as_parquet(decoded))


def as_single_block(records: DataFrame) -> DataFrame:
    """Convert materialized sparse records, numbered per ``file``, to the input schema of ``build_typed_table``."""
    position_columns = {"block": lit(0).cast("bigint"), "row_no": nullifzero("row_no")}
    return expand_record_runs(records).drop("n_records").withColumns(position_columns)


def decode_mixed_files(
    files: DataFrame,
    key_col: str,
    content_col: str,
    decoders: Sequence[Decoder],
    decoder_index: Column,
    is_sparse: bool = False,
) -> DataFrame:
    """Like ``decode_files``, but decode several formats in one scan. ``decoder_index`` selects each file's decoder."""
    register_modules_by_value(__name__, *(decoder.__module__ for decoder in decoders))
    schema = StructType([files.schema[key_col], *StructType.fromDDL(_RECORD_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_cells = [], 0
        for batch in batches:
            for file_key, file_bytes, index in zip(
                batch[0].to_pylist(), batch[1], batch[2].to_pylist()
            ):
                for record in _decode_records(
                    file_key, file_bytes.as_py(), decoders[index], is_sparse
                ):
                    buffer.append(record)
                    n_cells += 1 + len(record[-1])
                    if n_cells >= _CELLS_PER_BATCH:
                        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                        buffer, n_cells = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return files.select(
        key_col, files[content_col].cast("binary"), decoder_index.alias("choice")
    ).mapInArrow(decode_batches, schema)


def decode_lines(lines: DataFrame, content_col: str, decoder: LineDecoder) -> DataFrame:
    """Replace each row's raw record with its ``header``, ``kinds`` and ``texts``, or a rejection ``reason``."""
    register_modules_by_value(__name__, decoder.__module__)
    passthrough_schema = lines.drop(content_col).schema
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(f"reason string, header array<string>, {_CELL_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def build_record(cells: Mapping[str, Cell] | str) -> tuple:
        if isinstance(cells, str):
            return cells, None, (), ()
        return None, list(cells), *_unzip_cells(cells.values())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *passthrough, texts in (batch.columns for batch in filter(len, batches)):
            yield pa.record_batch(
                [*passthrough, *zip(*map(build_record, decoder(texts.to_pylist())))],
                schema=arrow_schema,
            )

    return lines.select(
        *passthrough_schema.names, lines[content_col].cast("binary")
    ).mapInArrow(decode_batches, schema)
