"""Read the first sheet of a single .xlsx workbook (Office Open XML, ECMA-376).

The sheet is streamed: apart from the compressed file and its shared strings, a task holds a bounded number of cells
in memory regardless of sheet length. Only non-empty cells are decoded; Spark fills in the empty ones.
"""

import datetime
import io
import math
import posixpath
import re
import zipfile
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import repeat
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from splitframe.sources.cell_types import BOOLEAN, DATE, DOUBLE, TEXT
from splitframe.sources.decoding import NULL_CELL, Cell, DecodedTable

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
MOST_ROWS, _MOST_COLUMNS = 2**20, 2**14
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

SHEET_PART = "sheet"
# Paths to the parent elements of the rows and shared strings within their respective parts.
ROWS_PATH, STRINGS_PATH = "*/{*}sheetData", "*"
# The type of a cell whose text is an unresolved shared string index.
SHARED_STRING_KIND = "shared"
UNREADABLE_REASON = "unreadable workbook"
OUTSIDE_SHEET = "a cell lies outside the sheet"
UNKNOWN_STRING = "no such shared string"

_XML_CHUNK_BYTES = 2**15
# Sheets with at most this many cells are cached during the validation and bounds scan to avoid a second pass.
_KEPT_CELLS = 200_000

# A row number and the row's non-empty cells, keyed by column number.
_SheetRow = tuple[int, dict[int, Cell]]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        targets[relationship.get("Id")] = targets[
            relationship.get("Type").rpartition("/")[2]
        ] = target
    return targets


def iter_children(stream: IO[bytes], path: str) -> Iterator[Element]:
    """Stream the children of the element at ``path``, removing each from the tree once it is fully parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := stream.read(_XML_CHUNK_BYTES):
        parser.feed(chunk)
        for parent in document.findall(path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _iter_part_children(
    archive: zipfile.ZipFile, part: str | None, path: str
) -> Iterator[Element]:
    if part in archive.namelist():
        with archive.open(part) as stream:
            yield from iter_children(stream, path)


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def extract_rich_text(item: Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic guides."""
    parts = (child for child in item if _get_local_name(child) in ("r", "t"))
    return "".join(
        extract_rich_text(part) if len(part) else part.text or "" for part in parts
    )


def parse_text_cell(raw_value: str) -> Cell:
    """Unescape the text and strip surrounding spaces and tabs. Return ``NULL_CELL`` if the result is empty."""
    text = _ESCAPED_CHARACTER.sub(
        lambda escape: chr(int(escape[1], 16)), raw_value
    ).strip(" \t")
    return (TEXT, text) if text else NULL_CELL


class _SharedStrings:
    """A workbook's shared string table, stored in a contiguous buffer."""

    def __init__(self, items: Iterable[Element]):
        self._data = bytearray()
        self._bounds = array("Q", [0])
        for item in items:
            self._data += extract_rich_text(item).encode()
            self._bounds.append(len(self._data))

    def __getitem__(self, index: int) -> str:
        if not 0 <= index < len(self._bounds) - 1:
            raise IndexError(UNKNOWN_STRING)
        return self._data[self._bounds[index] : self._bounds[index + 1]].decode()


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[int]:
    format_codes = {
        int(f.get("numFmtId")): f.get("formatCode")
        for f in _iter_part_children(archive, part, "*/{*}numFmts")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id not in format_codes:
            return format_id in _DATE_FORMAT_IDS
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_codes[format_id]
        )
        return bool(re.search("[dmyhs]", without_literals, re.IGNORECASE))

    styles = _iter_part_children(archive, part, "*/{*}cellXfs")
    return {
        index
        for index, style in enumerate(styles)
        if is_date_format(int(style.get("numFmtId", 0)))
    }


@dataclass(frozen=True)
class CellReader:
    """Decoder for a workbook's cells. Without ``strings``, shared string references have type ``SHARED_STRING_KIND``."""

    date_styles: set[int]
    counts_from_1904: bool
    strings: _SharedStrings | None = None
    _column_numbers: dict[str, int] = field(default_factory=dict)

    def read_row(self, row: Element, previous_row_no: int) -> _SheetRow:
        """Return the row's number and non-empty cells. The number defaults to ``previous_row_no + 1`` if omitted."""
        row_no = int(row.get("r", previous_row_no + 1))
        column_no = 0
        cells = {}
        column_cache = self._column_numbers
        for element in row:
            if (
                letters := element.get("r", "").rstrip("0123456789")
            ) not in column_cache:
                column_cache[letters] = reduce(
                    lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0
                )
            column_no = column_cache[letters] or column_no + 1
            if not (0 < row_no <= MOST_ROWS and 0 < column_no <= _MOST_COLUMNS):
                raise ValueError(OUTSIDE_SHEET)
            if (cell := self._read(element)) is not None:
                cells[column_no] = cell
        return row_no, cells

    def _read(self, cell: Element) -> Cell | None:
        """Decode a cell's stored value. Return ``NULL_CELL`` for an error or empty text, and None if it has no value."""
        cell_type, raw_value = cell.get("t", "n"), None
        for child in cell:
            if (name := _get_local_name(child)) in ("v", "is"):
                raw_value = (
                    child.text or "" if name == "v" else extract_rich_text(child)
                )
        if raw_value is None or (not raw_value and cell_type == "n"):
            return None
        match cell_type:
            case "e":
                return NULL_CELL
            case "b":
                return BOOLEAN, "true" if raw_value in ("1", "true") else "false"
            case "d":
                return DATE, raw_value.partition("T")[0]
            case "n":
                return self._number(
                    raw_value, int(cell.get("s", 0)) in self.date_styles
                )
            case "s":
                return (
                    (SHARED_STRING_KIND, str(int(raw_value)))
                    if self.strings is None
                    else parse_text_cell(self.strings[int(raw_value)])
                )
        return parse_text_cell(raw_value)

    def _number(self, raw_value: str, is_date: bool) -> Cell:
        serial = float(raw_value)
        if not is_date:
            return DOUBLE, raw_value
        if self.counts_from_1904:
            epoch = datetime.date(1904, 1, 1)
        else:
            # Account for Excel's leap year bug: serial 60 is the nonexistent 29 February 1900.
            epoch = datetime.date(1899, 12, 31 if serial < 60 else 30)
        if 0 <= serial <= (datetime.date.max - epoch).days:
            return (
                DATE,
                (epoch + datetime.timedelta(days=math.floor(serial))).isoformat(),
            )
        return DOUBLE, raw_value


def find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, str | None, CellReader]:
    """Return the part names of the first sheet (in workbook order) and the shared strings, plus a ``CellReader``."""
    main_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(main_part))
    relationships = _read_relationships(archive, main_part)
    reader = CellReader(
        _read_date_styles(archive, relationships.get("styles")),
        any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        ),
    )
    relationship_id = next(
        value
        for name, value in workbook.find("{*}sheets/{*}sheet").items()
        if name.endswith("}id")
    )
    return (
        archive.getinfo(relationships[relationship_id]).filename,
        relationships.get("sharedStrings"),
        reader,
    )


class _FirstSheet:
    """A reusable iterable that streams the non-empty rows of a workbook's first sheet."""

    def __init__(self, archive: zipfile.ZipFile):
        self._part, strings_part, reader = find_first_sheet(archive)
        self._book = archive
        self._reader = replace(
            reader,
            strings=_SharedStrings(
                _iter_part_children(archive, strings_part, STRINGS_PATH)
            ),
        )

    def __iter__(self) -> Iterator[_SheetRow]:
        row_no = 0
        for row in _iter_part_children(self._book, self._part, ROWS_PATH):
            row_no, cells = self._reader.read_row(row, row_no)
            if cells:
                yield row_no, cells


def _sort_rows(rows: Iterable[_SheetRow]) -> list[_SheetRow]:
    cells_by_row: dict[int, dict[int, Cell]] = {}
    for row_no, cells in rows:
        cells_by_row.setdefault(row_no, {}).update(cells)
    return sorted(cells_by_row.items())


def _scan_sheet(sheet: _FirstSheet) -> tuple[range, Iterable[_SheetRow]]:
    """Return the used column range and the non-empty rows in order. Parse errors are raised before any row is returned."""
    left = _MOST_COLUMNS + 1
    right = 0
    previous_row_no = 0
    is_sorted = True
    cached_rows = []
    n_cells = 0
    for row_no, cells in sheet:
        left = min(left, *cells)
        right = max(right, *cells)
        is_sorted = is_sorted and row_no > previous_row_no
        previous_row_no = row_no
        n_cells = n_cells + len(cells)
        if n_cells <= _KEPT_CELLS:
            cached_rows.append((row_no, cells))
    rows = cached_rows if n_cells <= _KEPT_CELLS else sheet
    # The standard requires ascending row order. Only sheets that violate it must be fully loaded into memory.
    return range(left, right + 1), rows if is_sorted else _sort_rows(rows)


def _insert_empty_rows(
    rows: Iterable[_SheetRow], left: int
) -> Iterator[dict[int, Cell]]:
    previous_row_no = MOST_ROWS
    for row_no, cells in rows:
        yield from repeat({}, row_no - previous_row_no - 1)
        yield {column_no - left: cell for column_no, cell in cells.items()}
        previous_row_no = row_no


def decode_workbook(content: bytes) -> DecodedTable:
    """Decode the bounding box of the first sheet's non-empty cells, using its top row as the header."""
    try:
        columns, non_empty_rows = _scan_sheet(
            _FirstSheet(zipfile.ZipFile(io.BytesIO(content)))
        )
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: corruption can surface in the archive, the compression, the XML or any value in it.
        raise ValueError(f"{UNREADABLE_REASON}: {error}") from error
    rows = _insert_empty_rows(non_empty_rows, columns.start)
    header_cells = next(rows, {})
    header = [
        header_cells.get(offset, NULL_CELL)[1] or "" for offset in range(len(columns))
    ]
    return DecodedTable(
        SHEET_PART, header, list(rows) if isinstance(non_empty_rows, list) else rows
    )


def decode_numbered_workbook(content: bytes) -> DecodedTable:
    """Like ``decode_workbook``, but number the column names to disambiguate duplicate or empty ones."""
    return decode_workbook(content).with_numbered_names()
