"""Tests for reading and cleaning uploads. The malformed files defined here are synthetic."""

import csv
import io
import json
import random
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import expr

from splitframe.functions.names import base_name, sanitize_headers
from splitframe.plans.uploads import ingest_uploads, prepare_uploads
from splitframe.queries import uploads as queries
from splitframe.queries.inputs import load
from splitframe.sources import text_files
from splitframe.sources.delimited import parse_delimited_files
from splitframe.sources.json_tables import decode_json
from splitframe.sources.records import cells, rejected_files
from splitframe.sources.uploads import extract_upload_records
from splitframe.sources.workbooks import decode_workbook
from tests.compare import assert_same_rows, rows
from tests.files import read_csv_header, read_csv_rows, parse_csv, build_workbook


@pytest.fixture(scope="module")
def uploaded(spark, data_dir):
    files = load(spark, data_dir, "upload_files").collect()
    return lambda *suffixes: {
        f.upload_id: f.file_bytes
        for f in files
        if f.file_name.lower().endswith(suffixes)
    }


@pytest.fixture
def csv_records(table):
    def read(contents):
        files = [(index, "a.CSV", content) for index, content in enumerate(contents)]
        return extract_upload_records(
            table("upload_id int, file_name string, file_bytes binary", files), "csv"
        )

    return read


def column_type(column: list[str]) -> str:
    non_missing = [cell for cell in column if cell not in ("", "NA")]
    if set(non_missing) <= {
        "T",
        "F",
        "TRUE",
        "FALSE",
        "True",
        "False",
        "true",
        "false",
    }:
        return "boolean"
    if all(
        re.fullmatch(r" *[+-]?[0-9]+ *", cell) and -(2**31) <= int(cell) < 2**31
        for cell in non_missing
    ):
        return "integer"
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return (
        "double"
        if all(re.fullmatch(decimal_pattern, cell) for cell in non_missing)
        else "text"
    )


def parse_typed_csv_files(contents: dict, separator: str = ","):
    for upload_id, content in contents.items():
        if parsed := parse_csv(content, separator):
            header, records = parsed
            types = [
                column_type([record[i] for record in records])
                for i in range(len(header))
            ]
            na_values = [("NA",) if dtype == "text" else ("NA", "") for dtype in types]
            yield upload_id, header, types, [
                [None if c in na else c for c, na in zip(r, na_values)] for r in records
            ]


def as_grid(decoded) -> list[list]:
    offsets = range(len(decoded.header))
    return [
        decoded.header,
        *(
            [row.get(offset, (None, None))[1] for offset in offsets]
            for row in decoded.rows
        ),
    ]


def records_to_table(records: list) -> list[list]:
    """Convert JSON records to a header row followed by data rows."""
    objects = [record if isinstance(record, dict) else {} for record in records]
    keys = list(dict.fromkeys(key for obj in objects for key in obj))
    if keys or not records:
        return [keys, *([obj.get(key) for key in keys] for obj in objects)]
    return [["value"], *([record] for record in records)]


def members(value) -> list | None:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else None


def iter_candidate_tables(value):
    """Yield the candidate tables for a JSON value in priority order."""
    children = members(value)
    if children is None:
        yield records_to_table([value])
    if isinstance(value, dict):
        yield from (
            records_to_table(members(m))
            for m in children
            if members(m) and None not in map(members, members(m))
        )
        if children and all(m is not None and members(m) is None for m in children):
            yield records_to_table([value])
    if None not in map(members, children):
        yield records_to_table(children)
    nested_tables = [
        candidate for m in children if (candidate := next(iter_candidate_tables(m)))[0]
    ]
    largest = sorted(
        nested_tables, key=lambda candidate: -sum(map(len, candidate[1:]))
    )[0]
    if len(largest) > 2 or len(nested_tables) == 1:
        yield largest
    yield (
        records_to_table([value])
        if isinstance(value, dict)
        else [["value"], *([m] for m in children)]
    )


def iter_expected_cells(upload_id: int, grid: list[list]):
    for row_no, row in enumerate(grid[1:], start=1):
        for column_no, (key, value) in enumerate(zip(grid[0], row), start=1):
            number = float(value) if type(value) in (int, float) else None
            if isinstance(value, bool | list | dict):
                value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            yield upload_id, row_no, column_no, key, number, (
                value if isinstance(value, str) else None
            )


def read_largest_sheet(content: bytes) -> list[list]:
    """Return the header and rows of a simple workbook's largest sheet, assuming its data starts at A1."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    sheet_xml = max(
        (archive.read(name) for name in archive.namelist() if "worksheets/" in name),
        key=len,
    )
    shared_strings = [
        "".join(item.itertext())
        for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    ]
    parsers = {
        "s": lambda raw: shared_strings[int(raw)].strip(" \t") or None,
        "inlineStr": lambda raw: raw.strip(" \t") or None,
        "b": lambda raw: raw == "1",
        "e": lambda raw: None,
        "date": lambda raw: str(date(1899, 12, 30) + timedelta(int(raw))),
        "n": float,
    }
    grid = {}
    for cell in ElementTree.fromstring(sheet_xml).findall(".//{*}c"):
        parse = parsers[cell.get("t", "date" if cell.get("s") else "n")]
        grid[int(cell.get("r")[1:]), ord(cell.get("r")[0])] = parse(
            "".join(cell[-1].itertext())
        )
    last_row, last_column = map(max, zip(*grid))
    return [
        [grid.get((row, col)) for col in range(ord("A"), last_column + 1)]
        for row in range(1, last_row + 1)
    ]


def try_parse_json(content: bytes | None) -> list:
    try:
        return [json.loads((content or b"").decode())]
    except ValueError:
        return []


@pytest.mark.parametrize(
    ("query", "endings", "separator"),
    [
        (queries.read_csv_uploads, [".csv"], ","),
        (queries.read_tsv_uploads, [".tsv", ".txt"], "\t"),
    ],
)
def test_delimited_uploads_match_python_csv_reader(
    spark, data_dir, uploaded, query, endings, separator
):
    expected = [
        (upload_id, row_no, column_no, *cell)
        for upload_id, header, types, records in parse_typed_csv_files(
            uploaded(*endings), separator
        )
        for row_no, record in enumerate(records, start=1)
        for column_no, cell in enumerate(zip(header, types, record), start=1)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_upload_headers_are_sanitized(spark, data_dir, uploaded):
    expected = [
        (upload_id, column_no, raw, base_name(raw), sanitized)
        for upload_id, header, _, _ in parse_typed_csv_files(uploaded(".csv"))
        for column_no, (raw, sanitized) in enumerate(
            zip(header, sanitize_headers(header)), start=1
        )
    ]
    assert_same_rows(queries.standardize_column_names(spark, data_dir), expected)


def test_prepare_uploads_deduplicates_and_imputes_per_upload(spark, data_dir, uploaded):
    parsers = {
        "text": lambda c: c.strip(" \t\r\n"),
        "boolean": lambda c: str(c[0] in "Tt").lower(),
    }
    expected = []
    for upload_id, _, types, records in parse_typed_csv_files(uploaded(".csv")):
        unique_records = {}
        for row_no, record in enumerate(records, start=1):
            typed = (
                None if cell is None else parsers.get(dtype, float)(cell)
                for cell, dtype in zip(record, types)
            )
            unique_records.setdefault(tuple(typed), row_no)
        for i, dtype in enumerate(types):
            non_null_values = [
                record[i] for record in unique_records if record[i] is not None
            ]
            for record, row_no in unique_records.items():
                if dtype in parsers:
                    value = None, record[i] or ("Missing" if dtype == "text" else None)
                else:
                    value = (
                        statistics.median(non_null_values)
                        if record[i] is None
                        else record[i]
                    ), None
                expected.append((upload_id, row_no, i + 1, *value))
    assert_same_rows(queries.prepare_uploads(spark, data_dir), expected)


def test_json_uploads_match_reference_parser(spark, data_dir, uploaded):
    array_cells = []
    ndjson_cells = []
    document_cells = []
    for upload_id, content in uploaded(".json").items():
        if parsed := try_parse_json(content):
            document_cells += iter_expected_cells(
                upload_id, next(iter_candidate_tables(parsed[0]))
            )
            if isinstance(parsed[0], list) and all(
                isinstance(item, dict) for item in parsed[0]
            ):
                array_cells += iter_expected_cells(
                    upload_id, records_to_table(parsed[0])
                )
            continue
        parsed_lines = [
            try_parse_json(line)
            for line in (content or b"").split(b"\n")
            if line.strip()
        ]
        if all(result and isinstance(result[0], dict) for result in parsed_lines):
            ndjson_cells += iter_expected_cells(
                upload_id, records_to_table([result[0] for result in parsed_lines])
            )
    assert_same_rows(queries.read_json_records(spark, data_dir), array_cells)
    assert_same_rows(queries.read_ndjson_uploads(spark, data_dir), ndjson_cells)
    assert_same_rows(queries.find_json_tables(spark, data_dir), document_cells)


def test_xlsx_uploads_match_reference_parser(spark, data_dir, uploaded):
    expected = []
    for upload_id, content in uploaded(".xlsx").items():
        if zipfile.is_zipfile(io.BytesIO(content or b"")):
            header, *body = read_largest_sheet(content)
            expected += iter_expected_cells(
                upload_id, [[name or "" for name in header], *body]
            )
    assert_same_rows(queries.read_xlsx_uploads(spark, data_dir), expected)


def test_ingest_report_matches_reader_cell_counts(spark, data_dir):
    readers = (
        "read_csv_uploads",
        "read_tsv_uploads",
        "read_xlsx_uploads",
        "read_ndjson_uploads",
        "find_json_tables",
    )
    counts_by_upload = defaultdict(Counter)
    for reader in readers:
        cells_df = getattr(queries, reader)(spark, data_dir)
        null_expr = (
            "cell is null"
            if "cell" in cells_df.columns
            else "number_value is null and text_value is null"
        )
        for upload_id, is_null in cells_df.select(
            "upload_id", expr(null_expr)
        ).collect():
            counts_by_upload[upload_id].update(cells=1, gaps=is_null)
    report = queries.ingest_uploads(spark, data_dir).collect()
    assert len(report) == load(spark, data_dir, "upload_files").count()
    for file in report:
        counts = counts_by_upload[file.upload_id]
        assert (file.status == "unsupported") == (file.file_format is None)
        if file.status == "loaded":
            assert (file.n_rows * file.n_columns, file.n_missing) == (
                counts["cells"],
                counts["gaps"],
            )
        else:
            assert not counts and (file.n_rows, file.n_columns, file.n_missing) == (
                None,
                None,
                None,
            )


def test_parses_quotes_line_endings_and_short_records(csv_records):
    content = b'\xef\xbb\xbf\r\n"a,1",\r\n"say ""hi""\r\n\nthere",5" pipe\n\n""\nx\ry,"NA"\n"$1\\"z,""""'
    cells_df = cells(csv_records([content]), "upload_id").select(
        "row_no", "column_name", "cell"
    )
    first = ['say "hi"\r\n\nthere', "", "x\ry", "$1\\z"]
    second = ['5" pipe', "", None, '"']
    expected = [
        (i, name, cell)
        for name, col in (("a,1", first), ("", second))
        for i, cell in enumerate(col, start=1)
    ]
    assert_same_rows(cells_df, expected)


def test_csv_writer_output_round_trips(table):
    rng = random.Random(5)

    def make_random_grid() -> list[list[str]]:
        width = rng.randint(1, 4)
        return [
            [
                "".join(rng.choices('a,"\r\n $\\é', k=rng.randrange(4)))
                for _ in range(width)
            ]
            for _ in range(4)
        ]

    def to_csv(grid: list[list[str]]) -> str:
        csv.writer(buffer := io.StringIO()).writerows(grid)
        return buffer.getvalue()

    grids = [make_random_grid() for _ in range(1_000)]
    parsed_df = parse_delimited_files(table("text string", map(to_csv, grids)), "text")
    assert rows(parsed_df) == [(header, body, None) for header, *body in grids]


def test_large_quoted_cell_is_not_truncated(csv_records):
    cells_df = cells(csv_records([b'a\n"' + b'x"",\n' * 200_000 + b'"']), "upload_id")
    assert rows(cells_df.select("cell")) == [('x",\n' * 200_000,)]


def test_infers_column_types(csv_records):
    content = b"a,b,c,d,e,f\nT, 1 ,2147483648,1e3,1,NA\nfalse,-2147483648,1,.5, ,"
    types_df = (
        cells(csv_records([content]), "upload_id")
        .filter("row_no = 1")
        .select("cell_type")
    )
    assert [dtype for (dtype,) in rows(types_df)] == [
        "boolean",
        "integer",
        "double",
        "double",
        "text",
        "boolean",
    ]


def test_unreadable_files_report_rejection_reason(csv_records):
    reasons = {
        None: "no content",
        b"\n\r\n": "no header",
        b"a\n\xff": "not UTF-8",
        b'a,b\n1,"cut ""off""\n2,3': "unclosed quote",
        b"a\n1,": "more cells than headers",
    }
    records = csv_records([*reasons, b"only,a,header"])
    assert sorted(rows(rejected_files(records, "upload_id"))) == list(
        enumerate(reasons.values())
    )
    assert cells(records, "upload_id").isEmpty()


@pytest.mark.parametrize(
    ("document", "expected"),
    [
        ("null", [["value"], [None]]),
        ("{}", [[]]),
        ("[{}, {}]", [["value"], ["{}"], ["{}"]]),
        (
            '[{"a": 1, "a": 2}, [], {"b": true}]',
            [["a", "b"], ["1", None], [None, None], [None, "true"]],
        ),
        (
            '[{"a": {"z": 1.50, "y": ["\\u00fc", null, 1E3]}}]',
            [["a"], ['{"z":1.50,"y":["ü",null,1E3]}']],
        ),
        ('{"a": 1, "b": "x"}', [["a", "b"], ["1", "x"]]),
        ('{"a": 1, "b": null}', [["a", "b"], ["1", None]]),
        (
            '{"tags": ["x"], "first": [{"a": 1}], "second": [{"b": 1}, {"b": 2}]}',
            [["a"], ["1"]],
        ),
        ('{"a": [1, 2], "b": [3, 4]}', [["value"], ["[1,2]"], ["[3,4]"]]),
        (
            '{"m": "x", "d": {"n": 2, "rows": [{"a": 1}, {"a": 2}]}}',
            [["a"], ["1"], ["2"]],
        ),
        ('{"n": 0, "rows": []}', [["value"], ["0"]]),
        ('[1, {"a": 2}]', [["value"], ["1"], ['{"a":2}']]),
        ('"\\ud800"', [["value"], ["\ufffd"]]),
        (
            ' \r\n{"b": 1}\r\n\n{"a": "\u2028"}',
            [["b", "a"], ["1", None], [None, "\u2028"]],
        ),
    ],
)
def test_decode_json_extracts_table(document, expected):
    assert as_grid(decode_json(document.encode())) == expected


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b" \n", "no content"),
        (b'{"a": 1}\n2', "line 2 is not a JSON object"),
        (b'[{"a": NaN}]', "line 1 is not valid JSON"),
        (b'"\xff"', "not UTF-8"),
        pytest.param(b"[" * 100_000 + b"]" * 100_000, "nested too deeply", id="deep"),
    ],
)
def test_decode_json_rejects_invalid_input(content, reason):
    with pytest.raises(ValueError, match=reason):
        decode_json(content)


def test_sheet_is_trimmed_to_bounding_box_of_non_empty_cells():
    sheet = """
        <row r="1"><c r="A1" s="1"/></row>
        <row r="2"><c r="Z2" t="s"><v>0</v></c><c r="AB2"><v>7</v></c></row>
        <row><c r="Z3" s="1"><v>45694.75</v></c><c t="b"><v>0</v></c><c s="3"><f>1+1</f><v>2</v></c></row>
        <row r="5"><c r="Z5" s="2"><v>1</v></c><c t="inlineStr"><is><t>\t007 </t></is></c></row>
        <row r="6"><c r="AA6" t="e"><v>#N/A</v></c></row>"""
    decoded = decode_workbook(
        build_workbook(sheet, shared="<si><r><t> se</t></r><r><t>en</t></r></si>")
    )
    body = [
        ["2025-02-06", "false", "2"],
        [None] * 3,
        ["1900-01-01", "007", None],
        [None] * 3,
    ]
    assert as_grid(decoded) == [["seen", "", "7"], *body]
    assert (decoded.rows[0][2][0], decoded.rows[2][1][0]) == ("double", "text")


def test_decode_workbook_handles_1904_dates_empty_sheets_and_corrupt_files():
    sheet = '<row><c><v>1</v></c></row><row><c s="1"><v>1</v></c></row>'
    assert as_grid(
        decode_workbook(build_workbook(sheet, properties='<workbookPr date1904="1"/>'))
    )[1] == ["1904-01-02"]
    assert as_grid(decode_workbook(build_workbook(""))) == [[]]
    for corrupt in (
        build_workbook(sheet)[:200],
        build_workbook("<row>"),
        build_workbook('<row><c t="s"><v>9</v></c></row>'),
    ):
        with pytest.raises(ValueError, match="unreadable workbook"):
            decode_workbook(corrupt)


def test_ingest_directory_writes_cells_and_file_report(spark, tmp_path):
    files = {
        "a.csv": b"x,y\n1,NA",
        "b.JSON": b"[]",
        "c é+.xlsx": b"cut",
        "d.parquet": b"?",
        "e.txt": b"",
        "csv": b"x",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    result = ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert result.report() == {"loaded": 2, "rejected": 2, "unsupported": 2}
    assert spark.read.parquet(str(tmp_path / "out" / "cells")).count() == 2
    reasons = {row[1]: row[-1] for row in read_csv_rows(tmp_path / "out" / "files")}
    assert (
        reasons["c é+.xlsx"].startswith("unreadable workbook")
        and reasons["d.parquet"] == "unsupported file type"
    )


def test_cleaned_output_uses_partition_directories_on_hadoop_only_filesystems(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "_arrow_uri", lambda folder: None)
    (tmp_path / "a.csv").write_text("n\n" + "\n".join(map(str, range(50))))
    prepare_uploads(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    assert read_csv_rows(tmp_path / "out" / "cleaned" / "name=a.csv.cleaned.csv") == [
        (str(n),) for n in range(50)
    ]


def test_prepare_uploads_overwrites_cleaned_file_on_rerun(spark, tmp_path, either_plan):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bad.csv").write_text("a\n1,2")
    for content in ("old\n1", 'n (m),N.m\n3,"a,""b"""\n3.0," a,""b"""\nNA,\n4,z'):
        (tmp_path / "in" / "good.csv").write_text(content)
        prepare_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    (cleaned_path,) = (tmp_path / "out" / "cleaned").iterdir()
    assert read_csv_header(cleaned_path) == ["n_m", "N_m__2"]
    assert read_csv_rows(cleaned_path) == [
        ("3", 'a,"b"'),
        ("3.5", "Missing"),
        ("4", "z"),
    ]
    assert read_csv_rows(tmp_path / "out" / "rejected") == [
        ("bad.csv", "more cells than headers")
    ]


def test_ingest_reports_hidden_and_nested_files_and_skips_marker_files(spark, tmp_path):
    for name in ("_sales.csv", "old/_2024/.q1.csv", "part-3.parquet", "_SUCCESS"):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("a\n1\n")
    files_df = ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out")).files
    expected = [
        ("_sales.csv", "loaded"),
        ("old/_2024/.q1.csv", "loaded"),
        ("part-3.parquet", "unsupported"),
    ]
    assert_same_rows(files_df.select("file_name", "status"), expected)


def test_deeply_nested_value_is_preserved_as_json_string():
    nested_json = '[{"a":' * 600 + '1.50,"b":[]' + "}]" * 600
    assert decode_json(f'[{{"x": {nested_json}}}]'.encode()).rows == [
        {0: ("text", nested_json)}
    ]
