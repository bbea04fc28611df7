"""Helpers for building input files and reading output files without Spark."""

import csv
import io
import zipfile
from pathlib import Path

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _read_csv_parts(path: Path) -> list[list[tuple]]:
    texts = (
        part.read_bytes().decode()
        for part in (sorted(path.glob("part-*")) if path.is_dir() else [path])
    )
    return [
        list(map(tuple, csv.reader(io.StringIO(text, newline="")))) for text in texts
    ]


def read_csv_header(path: Path) -> list[str]:
    """Return the CSV header, which must be identical in every part file."""
    (header,) = {part[0] for part in _read_csv_parts(path)}
    return list(header)


def read_csv_rows(path: Path) -> list[tuple]:
    return [row for part in _read_csv_parts(path) for row in part[1:]]


def parse_csv(
    content: bytes | str | None, separator: str = ","
) -> tuple[list[str], list[list[str]]] | None:
    """Return the header and the records padded to its length, or None if the content cannot be parsed."""
    try:
        text = content.decode() if isinstance(content, bytes) else content or ""
        reader = csv.reader(
            io.StringIO(text.removeprefix("\ufeff"), newline=""),
            delimiter=separator,
            strict=True,
        )
        header, *records = filter(None, reader)
    except (ValueError, csv.Error):
        return None
    if any(len(record) > len(header) for record in records):
        return None
    return header, [record + [""] * (len(header) - len(record)) for record in records]


def build_workbook(sheet_rows: str, shared: str = "", properties: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet, stored as sheet2.xml, has the given XML rows. Styles 1 and 2 are dates."""

    def build_relationships(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(a=("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships(
            a=("worksheet", "sheet1.xml"),
            b=("worksheet", "/xl/sheet2.xml"),
            c=("sharedStrings", "strings.xml"),
            d=("styles", "styles.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/styles.xml": f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="d mmm"/>
            <numFmt numFmtId="165" formatCode='0 "days"'/></numFmts><cellXfs><xf numFmtId="0"/>
            <xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>',
        "xl/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
