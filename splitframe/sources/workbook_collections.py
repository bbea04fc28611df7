"""Read large workbooks by splitting each one across multiple tasks.

A compressed part can only be decompressed sequentially, so one task per file decompresses the sheet and shared
strings XML and splits it into blocks. Parsing is far more expensive and is distributed across all tasks. Spark then
converts block-local numbers to global ones, joins cells to their shared strings and computes the table's bounding
box. No task holds an entire sheet or shared string table in memory, even when rows are out of order.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from splitframe.distributed.checkpoints import materialize, materialize_as_parquet
from splitframe.distributed.skew import lookup_join
from splitframe.distributed.workers import register_modules_by_value
from splitframe.session import WHOLE_FILE_BYTES, parallelism
from splitframe.sources import decoding, workbooks, xml_blocks
from splitframe.sources.file_sets import FilePredicate, read_files
from splitframe.sources.storage import Location
from splitframe.sources.workbooks import (
    SHARED_STRING_KIND,
    UNREADABLE_REASON,
    CellReader,
)

# Minimum per-byte parsing cost of a workbook relative to a text file.
_COST_FACTOR = 4
# Approximate cost of splitting a workbook across tasks relative to reading it in a single task.
_SPLIT_OVERHEAD = 4
_BLOCK_BYTES = 2**21
_ITEMS_PER_BATCH = 1024

_ROWS, _STRINGS = "rows", "strings"
_BLOCK_KEYS = ["file", "part", "block"]
_BLOCK_SCHEMA = "file string, part string, block bigint, reason string"
_XML_BLOCK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, xml binary, date_styles array<int>, counts_from_1904 boolean"
)
_CELLS_TYPE = "array<struct<column: int, kind: string, text: string>>"
_ITEM_SCHEMA = f"{_BLOCK_SCHEMA}, place bigint, number bigint, is_anchored boolean, cells {_CELLS_TYPE}"


def get_workbook_split_threshold(location: Location) -> int:
    """Return the size in bytes above which a workbook is split across tasks.

    Splitting does not pay off if the workbook is small or other files already keep the cores busy.
    """
    bytes_per_core = location.size() // location.spark.sparkContext.defaultParallelism
    return max(
        int(WHOLE_FILE_BYTES.in_session(location.spark)) // _COST_FACTOR,
        _SPLIT_OVERHEAD * bytes_per_core,
    )


def _blocks(file: str, content: bytes) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_part, strings_part, reader = workbooks.find_first_sheet(archive)
        for part, name, *tags in (
            (_STRINGS, strings_part, b"sst", b"si"),
            (_ROWS, sheet_part, b"sheetData", b"row"),
        ):
            if name in archive.namelist():
                with archive.open(name) as stream:
                    for block, xml in enumerate(
                        xml_blocks.split_into_blocks(stream, *tags, _BLOCK_BYTES)
                    ):
                        yield file, part, block, None, xml, sorted(
                            reader.date_styles
                        ), reader.counts_from_1904
    except MemoryError:
        raise
    except Exception as error:
        yield file, None, None, f"{UNREADABLE_REASON}: {error}", None, None, None


def _parse_shared_strings(xml: bytes) -> Iterator[tuple]:
    for number, item in enumerate(
        workbooks.iter_children(io.BytesIO(xml), workbooks.STRINGS_PATH), start=1
    ):
        yield number, False, [
            (1, *workbooks.parse_text_cell(workbooks.extract_rich_text(item)))
        ]


def _parse_sheet_rows(xml: bytes, reader: CellReader) -> Iterator[tuple]:
    row_no, is_anchored = 0, False
    for row in workbooks.iter_children(io.BytesIO(xml), workbooks.ROWS_PATH):
        (row_no, cells), is_anchored = (
            reader.read_row(row, row_no),
            is_anchored or "r" in row.attrib,
        )
        # A row without cells may declare any number. Clamp it, since values far outside the sheet are equivalent.
        yield max(min(row_no, 2**40), -(2**40)), is_anchored, [
            (column, *cell) for column, cell in cells.items()
        ]


def _items(
    file: str,
    part: str,
    block: int,
    reason: str,
    xml: bytes,
    styles: list,
    from_1904: bool,
) -> Iterator[tuple]:
    """Parse a block into rows or shared strings.

    ``number`` is relative to the block start until an explicit row number makes it absolute (``is_anchored``).
    """
    try:
        if reason is None:
            items = (
                _parse_shared_strings(xml)
                if part == _STRINGS
                else _parse_sheet_rows(xml, CellReader(set(styles), from_1904))
            )
            yield from (
                (file, part, block, None, index, *item)
                for index, item in enumerate(items)
            )
    except MemoryError:
        raise
    except Exception as error:
        reason = f"{UNREADABLE_REASON}: {error}"
    if reason is not None:
        yield file, None, block, reason, None, None, None, None


def _flat_map_rows(
    table: DataFrame,
    func: Callable[..., Iterable[tuple]],
    columns: str,
    batch_size: int,
) -> DataFrame:
    """Call ``func`` with the values of each row and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(columns))

    def flat_map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            (value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for rows in batched(
            (output_row for row in input_rows for output_row in func(*row)), batch_size
        ):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return table.mapInArrow(flat_map_batches, columns)


def _parse_workbooks(workbook_files: DataFrame) -> DataFrame:
    register_modules_by_value(
        __name__, decoding.__name__, workbooks.__name__, xml_blocks.__name__
    )
    blocks = _flat_map_rows(workbook_files, _blocks, _XML_BLOCK_SCHEMA, 1).repartition(
        2 * parallelism(workbook_files), *_BLOCK_KEYS
    )
    with decoding.limit_arrow_batch_size(workbook_files.sparkSession):
        return materialize_as_parquet(
            _flat_map_rows(blocks, _items, _ITEM_SCHEMA, _ITEMS_PER_BATCH)
        )


def _assign_global_numbers(items: DataFrame) -> DataFrame:
    """Make each item's ``number`` global within its part. Only the per-block aggregates are sorted."""
    block_ends = items.groupBy(*_BLOCK_KEYS).agg(
        max_by("number", "place").alias("last"), F.max("is_anchored").alias("resets")
    )
    part_window = Window.partitionBy("file", "part").orderBy("block")
    runs = block_ends.withColumn("run", count_if("resets").over(part_window))
    cumulative_ends = runs.withColumn(
        "last",
        F.sum("last").over(Window.partitionBy("file", "part", "run").orderBy("block")),
    )
    block_offsets = materialize(
        cumulative_ends.select(
            *_BLOCK_KEYS, lag("last", default=0).over(part_window).alias("start")
        )
    )
    global_number = col("number") + when(col("is_anchored"), 0).otherwise(col("start"))
    return lookup_join(items, block_offsets, _BLOCK_KEYS, "inner").withColumn(
        "number", global_number
    )


def _build_cell_struct(column: Column, kind: Column, text: Column) -> Column:
    return struct(
        column.alias("column"), "block", "place", kind.alias("kind"), text.alias("text")
    )


def _resolve_shared_strings(rows: DataFrame, strings: DataFrame) -> DataFrame:
    """Resolve shared string references, returning one row per cell. The join handles skew from frequent strings."""
    shared_cells = rows.select(
        "file",
        "number",
        "block",
        "place",
        inline(F.filter("cells", lambda c: c.kind == SHARED_STRING_KIND)),
    )
    references = shared_cells.withColumn("index", col("text").try_cast("bigint")).drop(
        "kind", "text"
    )
    string_lookup = strings.selectExpr(
        "file", "number - 1 as index", "true as is_known", "inline(cells)"
    ).drop("column")
    cells = array(_build_cell_struct(*map(col, ("column", "kind", "text")))).alias(
        "cells"
    )
    return lookup_join(references, string_lookup, ["file", "index"]).select(
        "file", "number", cells, isnull("is_known")
    )


def _build_non_empty_rows(items: DataFrame) -> DataFrame:
    """Return each non-empty row with its cells in column order and its rejection ``reason``, if any.

    Cells with the same row and column are deduplicated, keeping the last occurrence.
    """
    rows = items.where((col("part") == _ROWS) & (size("cells") > 0))
    inline_cells = F.filter(
        "cells", lambda cell: ~cell.kind.eqNullSafe(SHARED_STRING_KIND)
    )
    cells = transform(
        inline_cells, lambda cell: _build_cell_struct(cell.column, cell.kind, cell.text)
    ).alias("cells")
    partial_rows = rows.select("file", "number", cells, lit(False).alias("is_unknown"))
    merged_rows = (
        partial_rows.union(
            _resolve_shared_strings(rows, items.where(col("part") == _STRINGS))
        )
        .groupBy("file", "number")
        .agg(
            sort_array(flatten(collect_list("cells"))).alias("cells"),
            F.max("is_unknown").alias("is_unknown"),
        )
    )
    deduplicated_cells = F.filter(
        "cells",
        lambda cell, index: ~cell.column.eqNullSafe(get("cells", index + 1).column),
    )
    error_message = when(col("is_unknown"), workbooks.UNKNOWN_STRING).when(
        ~col("number").between(1, workbooks.MOST_ROWS), workbooks.OUTSIDE_SHEET
    )
    return merged_rows.withColumn("cells", deduplicated_cells).select(
        "file",
        "number",
        *(
            col(f"cells.{name}").alias(f"{name}s")
            for name in ("column", "kind", "text")
        ),
        concat(lit(f"{UNREADABLE_REASON}: "), error_message).alias("reason"),
    )


def _build_headers(extents: DataFrame, is_numbered: bool) -> DataFrame:
    """Build each file's header for columns ``left`` through ``right``, using the same names as ``DecodedTable``."""
    header_map = map_from_arrays("top_row.columns", "top_row.texts").alias("written")
    column_ranges = extents.select(
        "file", header_map, sequence("left", "right").alias("columns")
    )
    name = coalesce(try_element_at("written", col("column")), lit("")).alias("name")
    column_names = column_ranges.withColumn("column", explode("columns")).select(
        "file", "column", name
    )
    if is_numbered:
        occurrence = row_number().over(
            Window.partitionBy("file", "name").orderBy("column")
        )
        column_names = column_names.withColumn(
            "name", concat_ws(":", occurrence, "name")
        )
    return column_names.groupBy("file").agg(
        sort_array(collect_list(struct("column", "name")))["name"].alias("header")
    )


def _validate_files(
    file_names: DataFrame, rows: DataFrame, parse_errors: DataFrame, is_numbered: bool
) -> DataFrame:
    """Return each file's rejection ``reason`` or, if it is valid, its ``top`` row, column bounds and ``header``."""
    extents = rows.groupBy("file").agg(
        F.min("number").alias("top"),
        F.min(array_min("columns")).alias("left"),
        F.max(array_max("columns")).alias("right"),
        min_by(struct("columns", "texts"), "number").alias("top_row"),
        F.min("reason").alias("bad_cell"),
    )
    first_errors = parse_errors.groupBy("file").agg(
        F.min(struct("block", "reason"))["reason"].alias("damage")
    )
    file_metadata = materialize(
        file_names.join(extents, "file", "left").join(first_errors, "file", "left")
    )
    is_readable = isnull(reason := coalesce("damage", "bad_cell"))
    return file_metadata.join(
        _build_headers(file_metadata, is_numbered), "file", "left"
    ).select(
        "file",
        reason.alias("reason"),
        when(is_readable, workbooks.SHEET_PART).alias("layout"),
        when(is_readable, coalesce("header", array())).alias("header"),
        "top",
        "left",
        "right",
    )


def _add_gap_rows(rows: DataFrame) -> DataFrame:
    """Add a placeholder row for each run of empty rows. Only row numbers are sorted, at most about a million per file."""
    gap_size = (
        col("number")
        - lag("number").over(Window.partitionBy("file").orderBy("number"))
        - 1
    )
    gaps = rows.select(
        "file", (col("number") - 1).alias("number"), gap_size.alias("n_records")
    ).where("n_records > 0")
    gap_rows = gaps.withColumns(
        {name: array() for name in ("columns", "kinds", "texts")}
    )
    return rows.drop("reason").withColumn("n_records", lit(1)).unionByName(gap_rows)


def _densify_values(values: str) -> Column:
    def get_value(column: Column) -> Column:
        return get(values, array_position("columns", column).cast("int") - 1)

    dense_values = transform(sequence("left", "right"), get_value)
    return when(size("columns") == size("header"), col(values)).otherwise(dense_values)


def split_workbooks(
    location: Location, chosen: FilePredicate, is_sparse: bool = False
) -> DataFrame | None:
    """Read the files matching ``chosen`` into the ``splitframe.sources.records`` schema, keyed by ``file``.

    Returns None if no files match. Records are the same as those of ``decode_workbook``. An error anywhere in a
    file rejects that entire file without affecting the others. With ``is_sparse``, each record contains only its
    non-empty cells and uses the column names of ``decode_numbered_workbook``.
    """
    workbook_files = read_files(location, chosen).withColumnRenamed("name", "file")
    if workbook_files.select("file").isEmpty():
        return None
    items = _parse_workbooks(workbook_files)
    rows = materialize_as_parquet(
        _build_non_empty_rows(_assign_global_numbers(items.where("reason is null")))
    )
    file_metadata = materialize(
        _validate_files(
            workbook_files.select("file"),
            rows,
            items.dropna(subset="reason"),
            is_sparse,
        )
    )

    if is_sparse:
        cell_exprs = {
            "header": transform(
                "columns", lambda column: get("header", column - col("left"))
            )
        }
    else:
        cell_exprs = {name: _densify_values(name) for name in ("kinds", "texts")}
    valid_rows = lookup_join(
        _add_gap_rows(rows),
        file_metadata.where("reason is null"),
        ["file"],
        "inner",
        like=rows,
    )
    data_rows = (
        valid_rows.withColumn("row_no", col("number") - col("top"))
        .where("row_no > 0")
        .withColumns(cell_exprs)
    )
    header_rows = file_metadata.withColumns(
        {"row_no": lit(0), "n_records": lit(1), "kinds": array(), "texts": array()}
    )
    columns = (
        "file",
        "reason",
        "layout",
        "header",
        "row_no",
        "n_records",
        "kinds",
        "texts",
    )
    return data_rows.select(*columns).union(header_rows.select(*columns))
