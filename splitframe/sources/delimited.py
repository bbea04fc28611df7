"""Parse many small delimited files that each have their own header.

Spark's CSV reader needs one schema for all files. Here every file is a row, and JVM expressions
split it into records and cells, so a collection is read in parallel without a shuffle and a
malformed file does not affect the others.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    get,
    is_valid_utf8,
    lit,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from splitframe.functions.columns import with_columns_evaluated_once
from splitframe.functions.text import null_as_empty, remove_prefix
from splitframe.sources.cell_types import TEXT, infer_column_type
from splitframe.vocabulary import MISSING_TEXT

_BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'


def _split_record_lines(text: Column, separator: str) -> Column:
    """Split text into non-empty records. Quotes open only at the start of a cell; unclosed ones extend to EOF."""
    cell_pattern = rf'(?:{_OPEN_QUOTE}"?+)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'
    record_pattern = (
        rf"\G(?:\r?\n)*+(?!\z)({cell_pattern}(?:{separator}{cell_pattern})*+)"
    )
    return regexp_extract_all(
        remove_prefix(text, _BYTE_ORDER_MARK), lit(record_pattern)
    )


def _cell_pattern(separator: str) -> str:
    return rf'(?:{_OPEN_QUOTE}"?+)?+[^{separator}]*+'


def split_cells(line: Column, separator: str) -> Column:
    """Split one record into cells and unquote them."""

    def unquote(cell: Column) -> Column:
        stripped = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1")
        return when(
            cell.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(cell)

    pattern = rf"\G{separator}({_cell_pattern(separator)})"
    raw_cells = regexp_extract_all(concat(lit(separator), line), lit(pattern))
    return when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, separator)
    )


def ends_in_open_quote(line: Column, separator: str) -> Column:
    """Return whether a record's last cell has an unclosed quote."""
    return line.rlike(rf"\A(?:{_cell_pattern(separator)}{separator})*+{_OPEN_QUOTE}\z")


def parse_delimited_files(
    files: DataFrame, content_col: str, separator: str | Mapping[str, Column] = ","
) -> DataFrame:
    """Replace ``content_col`` (string or binary) with each file's parsed ``header``, ``rows`` and ``reason``.

    ``reason`` is the rejection reason, or null for a readable file. For files with different separators,
    ``separator`` maps each separator to a boolean column indicating whether a file uses it.
    """

    def apply_with_separator(
        func: Callable[[Column, str], Column], value: Column
    ) -> Column:
        if isinstance(separator, str):
            return func(value, separator)
        return coalesce(
            *(when(condition, func(value, sep)) for sep, condition in separator.items())
        )

    def parse_records(records: Column, sep: str) -> Column:
        return transform(records, lambda line: split_cells(line, sep))

    text = col(content_col).cast("string")
    lines = col("lines")
    cells = col("cells")
    parsed = with_columns_evaluated_once(
        files, lines=apply_with_separator(_split_record_lines, text)
    )
    parsed = with_columns_evaluated_once(
        parsed, cells=apply_with_separator(parse_records, lines)
    )
    header = get(cells, 0)
    reason = (
        when(text.isNull(), "no content")
        .when(~is_valid_utf8(text), "not UTF-8")
        .when(header.isNull(), "no header")
        .when(
            apply_with_separator(ends_in_open_quote, try_element_at(lines, lit(-1))),
            "unclosed quote",
        )
        .when(
            array_max(transform(cells, size)) > size(header), "more cells than headers"
        )
    )
    tables = with_columns_evaluated_once(
        parsed, header=header, rows=F.slice(cells, 2, array_size(cells)), reason=reason
    )
    return tables.drop(content_col, "lines", "cells")


def header_position(names: Sequence[str]) -> Column:
    """Return the 0-based header index of the first of ``names`` present in a parsed file, or null if none is."""
    return (
        coalesce(*(nullifzero(array_position("header", name)) for name in names)).cast(
            "int"
        )
        - 1
    )


def extract_named_records(
    tables: DataFrame,
    header_aliases: Mapping[str, Sequence[str]],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode the readable files from ``parse_csv_collection`` into one row per record, with a 1-based ``record_no``.

    Each column in ``header_aliases`` is read from the first of its aliases present in the file. If none
    is present, the column takes its value from ``defaults``, falling back to an empty string. Missing
    cells in a short record are also empty strings. ``NA`` cells become null.
    """
    positions = array(*map(header_position, header_aliases.values()))
    readable_tables = with_columns_evaluated_once(
        tables.filter(col("reason").isNull()), positions=positions
    )
    passthrough_cols = [
        name
        for name in tables.columns
        if name not in ("header", "rows", "rows_before", "reason")
    ]
    records = readable_tables.select(
        *passthrough_cols,
        "positions",
        "rows_before",
        posexplode("rows").alias("offset", "cells"),
    )

    def extract_cell(index: int, name: str) -> Column:
        position = col("positions")[index]
        text = nullif(null_as_empty(get("cells", position)), lit(MISSING_TEXT))
        return (
            when(position.isNull(), (defaults or {}).get(name, ""))
            .otherwise(text)
            .alias(name)
        )

    record_no = (col("rows_before") + col("offset") + 1).alias("record_no")
    return records.select(
        *passthrough_cols,
        record_no,
        *(extract_cell(*entry) for entry in enumerate(header_aliases)),
    )


def as_records(rows: DataFrame, key_col: str) -> DataFrame:
    """Convert rows of ``reason``, ``header``, ``kinds``, ``row_no`` and ``cells`` to the ``sources.records`` schema."""

    def normalize_cell(kind: Column, cell: Column) -> Column:
        text = null_as_empty(cell)
        return when((text != MISSING_TEXT) & ((text != "") | (kind == TEXT)), text)

    is_readable = col("reason").isNull()
    return rows.select(
        key_col,
        "reason",
        when(is_readable, "delimited").alias("layout"),
        when(is_readable, col("header")).alias("header"),
        col("row_no").cast("bigint"),
        lit(1).cast("bigint").alias("n_records"),
        "kinds",
        zip_with("kinds", "cells", normalize_cell).alias("texts"),
    )


def to_typed_records(tables: DataFrame, key_col: str) -> DataFrame:
    """Infer column types and convert parsed files to the ``splitframe.sources.records`` schema."""

    def infer_type(_: Column, index: Column) -> Column:
        return infer_column_type(
            lambda predicate: forall("rows", lambda row: predicate(get(row, index)))
        )

    is_readable = col("reason").isNull()
    typed = with_columns_evaluated_once(
        tables, kinds=when(is_readable, transform("header", infer_type))
    )
    metadata_row = array(lit(None).cast("array<string>"))
    rows = when(is_readable, concat(metadata_row, "rows")).otherwise(metadata_row)
    return as_records(
        typed.select(
            key_col,
            "reason",
            "header",
            "kinds",
            posexplode(rows).alias("row_no", "cells"),
        ),
        key_col,
    )
